"""Column expressions and small operators."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adreg.functions.expressions import (canonical_guid, house_label, squeeze_spaces, tidy_separators, valid_at,
                                         xml_escape, xml_unescape)
from adreg.operators.lists import ordered_list
from adreg.operators.lookup import update_from
from adreg.sources.records import ENTITIES, attributes, typed_row


def _one(spark, expr, schema="s string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


def test_squeeze_spaces_four_passes(spark):
    assert _one(spark, squeeze_spaces(F.col("s")), value="a" + " " * 16 + "b") == "a b"
    assert _one(spark, squeeze_spaces(F.col("s")), value="a" + " " * 17 + "b") == "a  b"
    assert _one(spark, squeeze_spaces(F.col("s")), value="  lead and trail  ") == " lead and trail "


def test_house_label_keeps_five_separators(spark):
    cols = [F.lit(v).cast("string") for v in ("10", "Дом", "Корпус", "А", None, None)]
    assert _one(spark, house_label(*cols), value="") == "10 Дом Корпус А "
    empty = [F.lit(None).cast("string")] * 6
    assert _one(spark, house_label(*empty), value="") == " "


def test_tidy_separators(spark):
    assert _one(spark, tidy_separators(F.col("s")), value="1 Дом ,2 Дом ") == "1 Дом , 2 Дом ".replace(" , ", ", ")


def test_canonical_guid(spark):
    cases = {
        "0A1B2C3D-0000-4000-8000-00000000ABCD": "0a1b2c3d-0000-4000-8000-00000000abcd",
        "{0a1b2c3d-0000-4000-8000-00000000abcd}": "0a1b2c3d-0000-4000-8000-00000000abcd",
        "{{0a1b2c3d-0000-4000-8000-00000000abcd}}": None,
        "0a1b2c3d-0000-4000-8000-00000000abc": None,
        "0a1b2c3d000040008000000000000abcd": None,
        None: None,
    }
    for raw, want in cases.items():
        assert _one(spark, canonical_guid(F.col("s")), value=raw) == want, raw


def test_valid_at_both_ends_inclusive_and_null_bounds(spark):
    df = spark.createDataFrame([(dt.date(2024, 10, 30), dt.date(2024, 10, 30)), (None, dt.date(2030, 1, 1)),
                                (dt.date(2024, 1, 1), None)], "startdate date, enddate date")
    assert df.where(valid_at(dt.date(2024, 10, 30))).count() == 1


def test_xml_round_trip(spark):
    text = 'Тест "кавычки" & <скобки> \t\n'
    assert _one(spark, xml_unescape(xml_escape(F.col("s"))), value=text) == text
    assert _one(spark, xml_unescape(F.col("s")), value="&#1040;&amp;&lt;") == "А&<"


def test_update_from_takes_null_on_match(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    source = spark.createDataFrame([(1, None), (2, "B")], "k int, v string")
    got = {r.k: r.v for r in update_from(target, source, ["k"], ["v"]).collect()}
    assert got == {1: None, 2: "B", 3: "c"}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.text("12аб ", max_size=4))), max_size=40))
def test_spread_list_equals_single_step(spark, rows):
    df = spark.createDataFrame(rows or [(0, None)], "g int, v string")
    order = ["`v` ASC NULLS LAST"]
    plain = {r.g: r.out for r in ordered_list(df, ["g"], "v", order, ",", "out").collect()}
    spread = {r.g: r.out for r in ordered_list(df, ["g"], "v", order, ",", "out",
                                               spread=F.substring("v", 1, 1)).collect()}
    assert plain == spread


def test_records_are_typed_without_a_walk_over_their_attributes_for_each_column(spark):
    # All records are made up for the test: attributes repeated, unknown, in both kinds of quotes, escaped and not convertible.
    records = {
        ''' ID="1" VALUE='say "a"' STARTDATE="2020-02-29"''': (1, 'say "a"', dt.date(2020, 2, 29), None),
        ''' ID = "2" VALUE="a &amp; 'b'" OTHER="x" ENDDATE=""''': (2, "a & 'b'", None, "ENDDATE"),
        ''' ID="3" ID="x" VALUE=""''': (3, "", None, "ID"),
        ''' ID="4" ID="5" OTHER="x"''': (4, None, None, None),
        ''' STARTDATE="2023-02-29" ID="+6"''': (None, None, None, "STARTDATE"),
        ''' ID="99999999999999999999"''': (None, None, None, "ID"),
        "": (None, None, None, None),
    }
    row, reason = typed_row("attrs", ENTITIES["houses_params"])
    assert "filter" not in str(row)
    typed = spark.createDataFrame([(r,) for r in records], "body string").select("body", attributes(F.col("body")).alias("attrs"))
    found = typed.select("body", row.alias("r"), reason.alias("reason")).collect()
    assert {f.body: (f.r.id, f.r.value, f.r.startdate, f.reason) for f in found} == records
