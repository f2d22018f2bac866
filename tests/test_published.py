"""Published lists and checks on the small register, whose results are known."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adreg import schemas
from adreg.plans import directory, settlement
from adreg.sources.records import attributes
from comparison import sf_dir
from register_fixture import Register


@pytest.fixture(scope="module")
def reg(spark):
    return Register(spark)


def _directory(reg):
    return directory.house_directory(reg.houses, reg.houses_params, reg.mun_hierarchy, reg.addressobjects,
                                     reg.housetypes, reg.addhousetypes)


def test_house_counts(reg):
    postcodes = settlement.house_postcodes(reg.houses_params).where("objectid != 102")
    rows = settlement.settlement_house_counts(reg.houses, postcodes, reg.adm_hierarchy, reg.addressobjects).collect()
    assert {(r.region, r.objectid): (r.houses, r.with_postcode, r.without_postcode) for r in rows} == {
        (1, 10): (5, 4, 1), (1, 20): (5, 4, 1), (1, 30): (4, 3, 1), (1, 32): (1, 1, 0), (2, 10): (1, 1, 0)}


def test_street_renames(reg):
    street = reg.addressobjects.where("region = 1 AND objectid = 40")
    change = F.lit(dt.date(2020, 1, 1))
    versions = street.withColumns({"name": F.lit("Труда"), "enddate": change}).union(street.withColumn("startdate", change))
    unchanged = reg.addressobjects.where("objectid = 41")
    rows = directory.street_renames(versions.union(unchanged), _directory(reg)).collect()
    assert [tuple(r) for r in rows] == [(1, 40, "ул", "Труда", "ул", "Мира", ["101000", "101001"])]


def test_refresh_changes_only_codes_with_a_valid_value(spark, reg):
    stored = spark.createDataFrame([(1, "1", "с", "Сосновка", 6, 30, None, "a", "b", "c"),
                                    (1, "2", "д", "Ёлкино", 6, 32, None, "a", "b", "c")], schemas.SETTLEMENT_REGISTER)
    rows = settlement.refresh_codes(stored, reg.addressobjects, reg.addr_obj_params).collect()
    assert {r.objectid: (r.zip_code, r.okato, r.kladr, r.oktmo) for r in rows} == {
        30: ("1", "01201", "0100100", "01601"), 32: ("2", "a", "b", "c")}


def test_key_check_and_reports(spark, tmp_path):
    rows = {r.table_name: r for r in settlement.published_key_check_job(spark, sf_dir("odd"), out=str(tmp_path)).collect()}
    assert rows["house_postcodes"].n_rows == rows["house_postcodes"].n_keys > 0
    report = spark.read.parquet(f"{tmp_path}/report_multiple_rows")
    assert report.count() == rows["settlement_postcodes"].repeated_keys
    assert spark.read.parquet(f"{tmp_path}/repeated_settlement_postcodes").count() == (report.agg(F.sum("rows")).first()[0] or 0)


def test_attributes_in_either_quotes(spark):
    line = spark.createDataFrame([("""<ITEM ID = '1' NAME="o'k" NOTE='a"b' />""",)], "line string")
    found = line.select(attributes(F.col("line")).alias("a")).first().a
    assert [tuple(x) for x in found] == [("ID", "1"), ("NAME", "o'k"), ("NOTE", 'a"b')]
