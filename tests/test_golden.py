"""Roll-up, enrichment and directory rules on the hand-made register, with known results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adreg.operators.hierarchy import (KEYS, active_edges, cut_lineage, nearest_ancestor)
from adreg.plans import directory as DIR
from adreg.plans import settlement as S
from adreg.sources.sinks import read_back
from register_fixture import ACTIVE_EDGES, HOUSE_PARAMS, INACTIVE_EDGES, OBJECTS, Register


@pytest.fixture(scope="module")
def reg(spark):
    return Register(spark)


def _rollup(reg):
    return S.settlement_postcodes(S.house_postcodes(reg.houses_params), reg.adm_hierarchy, reg.addressobjects)


def test_house_postcodes(reg):
    got = {(r.region, r.objectid): r.value for r in S.house_postcodes(reg.houses_params).collect()}
    assert len(got) == 8
    assert got[(1, 101)] == "101000"  # valid on its last day
    assert got[(1, 102)] == "101001"  # valid from its first day
    assert got[(2, 100)] == "020000"  # leading zero kept


def test_strict_postcodes_raise_on_shared_boundary(reg):
    with pytest.raises(PySparkException):
        S.house_postcodes(reg.houses_params, dt.date(2020, 1, 1), strict=True).collect()
    assert S.postcode_conflicts(reg.houses_params, dt.date(2020, 1, 1)).count() == 1


def test_settlement_postcodes(reg):
    got = {(r.region, r.objectid): r.zip_code for r in _rollup(reg).collect()}
    assert got == {(1, 10): "100900", (1, 20): "100900", (1, 30): "100900", (1, 32): "102000", (2, 10): "020000"}


def test_locality_postcodes(reg):
    got = {(r.region, r.objectid): r.zip_code for r in
           S.locality_postcodes(S.house_postcodes(reg.houses_params), reg.adm_hierarchy, reg.addressobjects).collect()}
    assert got == {(1, 30): "100900", (1, 32): "102000"}


def test_enrichment(reg):
    rows = {r.objectid if r.region == 1 else -r.objectid: r for r in
            S.enrich(_rollup(reg), reg.addressobjects, reg.addr_obj_params).collect()}
    assert (rows[30].okato, rows[30].oktmo, rows[30].kladr) == ("01201", "01601", "0100100")
    assert (rows[32].okato, rows[32].oktmo, rows[32].kladr) == (None, None, None)
    assert rows[30].objectguid == "0000001e-0000-4000-8000-000000000001"


def test_two_active_versions_reported(spark):
    objects = [o if o[3] != "Старое" else (1, 30, "с", "Старое", 6, 1) for o in OBJECTS]
    reg = Register(spark, objects=objects)
    result = _rollup(reg)
    assert result.where(F.col("objectid") == 30).count() == 2
    assert [r.objectid for r in S.multiple_result_rows(result).collect()] == [30]


def _cities(reg):
    return DIR.normalize_city_index(reg.city_indexes)


def _directory(reg, **kw):
    return DIR.house_directory(reg.houses, reg.houses_params, reg.mun_hierarchy, reg.addressobjects,
                               reg.housetypes, reg.addhousetypes, **kw)


def test_house_directory(reg):
    rows = _directory(reg).collect()
    assert len(rows) == 6
    assert {(r.region, r.h_objectid) for r in rows} == {(1, 100), (1, 101), (1, 102), (1, 104), (1, 106), (2, 100)}
    assert {r.housetype for r in rows if r.h_objectid == 102} == {None}  # code 9 is unknown


def test_directory_follows_municipal_tree_only(spark):
    mun = {1: [(c, 41 if c == 100 else p) for c, p in ACTIVE_EDGES[1]], 2: ACTIVE_EDGES[2]}
    moved = Register(spark, mun=(mun, INACTIVE_EDGES))
    assert {r.addr_objectid for r in _directory(moved).where((F.col("h_objectid") == 100) & (F.col("region") == 1)).collect()} == {41}
    assert {(r.objectid, r.zip_code) for r in _rollup(moved).collect()} == \
        {(r.objectid, r.zip_code) for r in _rollup(Register(spark)).collect()}


def test_streets_by_postcode(reg):
    cities = _cities(reg)
    streets = DIR.street_postcodes(_directory(reg), cities)
    got = {(r.region, r.zip_code): (r.city_name, r.name) for r in DIR.streets_by_postcode(streets, cities).collect()}
    assert got[(1, "101001")] == ("Сосновка", "Мира, Мира")
    assert got[(2, "020000")] == (None, "Южный")


def test_house_lists(reg):
    cities = _cities(reg)
    final = {(r.region, r.zip_code, r.typename, r.name): (r.city_name, r.housenum)
             for r in DIR.houses_by_street(_directory(reg), cities).collect()}
    assert final == {
        (1, "101000", "ул", "Мира"): ("Сосновка", "1 Дом "),
        (1, "101001", "пер", "Мира"): ("Сосновка", "5 "),
        (1, "101001", "ул", "Мира"): ("Сосновка", "10 Дом Корпус А, 2 Дом "),
        (1, "102000", "д", "Ёлкино"): (None, "3 Дом Корпус 1 Строение 4"),
        (2, "020000", "г", "Южный"): (None, "1 Дом "),
    }
    raw = {(r.zip_code, r.typename): r.housenum for r in DIR.houses_by_street_raw(_directory(reg), cities).collect()}
    assert raw[("101001", "ул")] == "10 Дом Корпус А ,2 Дом "


def test_duplicate_city_stops_only_when_used(spark):
    used = Register(spark, cities=[(101000, None, "Сосновка"), (101000, None, "Другая"), (20000, None, "Южный")])
    with pytest.raises(PySparkException):
        DIR.attach_city(_directory(used), _cities(used)).collect()
    unused = Register(spark, cities=[(101000, None, "Сосновка"), (555555, None, "А"), (555555, None, "Б")])
    assert DIR.attach_city(_directory(unused), _cities(unused)).count() == 6


def test_street_directory_by_settlement(spark):
    # Street 43 sits in a quarter (level 7) inside settlement 30; street 44 hangs straight off
    # the district, so no city or settlement lies above it; its only house has an empty postcode.
    objects = OBJECTS + [(1, 43, "ул", "Лесная", 8, 1), (1, 44, "ул", "Полевая", 8, 1), (1, 50, "кв-л", "Северный", 7, 1)]
    moved = {103: 43, 104: 44}
    mun = {1: [(c, moved.get(c, p)) for c, p in ACTIVE_EDGES[1]] + [(43, 50), (50, 30), (44, 20)],
           2: ACTIVE_EDGES[2]}
    params = [(r, o, t, "" if o == 104 else v, s, e) for r, o, t, v, s, e in HOUSE_PARAMS]
    reg = Register(spark, objects=objects, mun=(mun, INACTIVE_EDGES), house_params=params)
    got = {r.street_objectid: (r.settlement_objectid, r.settlement_typename, r.settlement_name, r.settlement_level,
                               r.street_typename, r.street_name, r.postcodes, r.houses)
           for r in DIR.street_directory_by_settlement(_directory(reg), reg.mun_hierarchy,
                                                       reg.addressobjects).collect()}
    assert got == {
        40: (30, "с", "Сосновка", 6, "ул", "Мира", "101000, 101001", 3),
        41: (30, "с", "Сосновка", 6, "пер", "Мира", "101001", 1),
        43: (30, "с", "Сосновка", 6, "ул", "Лесная", "100000", 1),
        44: (None, None, None, None, "ул", "Полевая", None, 1),
    }


def test_nearest_ancestor_on_a_cycle(spark):
    edges = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (1, 3, 2)], "region bigint, objectid bigint, parentobjid bigint")
    seeds = spark.createDataFrame([(1, 1)], "region bigint, objectid bigint")
    targets = spark.createDataFrame([(1, 9)], "region bigint, objectid bigint")
    assert nearest_ancestor(edges, seeds, targets).count() == 0
    found = nearest_ancestor(edges, seeds, spark.createDataFrame([(1, 3)], "region bigint, objectid bigint"))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 3, 2)]


def test_reused_walk_table_is_read_in_place(spark, tmp_path):
    rows = [(1, i, i + 1, 1) for i in range(200)] + [(1, 5, 6, 1)]
    path = str(tmp_path / "edges")
    spark.createDataFrame(rows, "region bigint, objectid bigint, parentobjid bigint, isactive bigint") \
        .write.parquet(path)
    edges = read_back(spark, path, spark.read.parquet(path).schema)
    reused = cut_lineage(active_edges(edges), KEYS)
    other = (spark.createDataFrame([(1, i, i) for i in range(200)], "region bigint, objectid bigint, v bigint")
             .groupBy(*KEYS).agg(F.min("v").alias("v")))
    # Broadcast joins are switched off here: at this size the join would otherwise broadcast
    # and no side would be shuffled, whatever the partitioning.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = other.join(reused, KEYS)
        assert joined.count() == 200
        joined.write.format("noop").mode("overwrite").save()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 1, plan
