"""Matching of written addresses against a version that compares every line with every house."""

from __future__ import annotations

import datetime as dt

from adreg import schemas
from adreg.plans import postcodes
from comparison import sf_dir
from register_fixture import Register


def _edits(a: str, b: str) -> int:
    """0, 1, or 2 for more than one edit."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if a[start + (len(a) == len(b)):] == b[start + 1:] else 2


def _directory(spark, rows):
    columns = [f.name for f in schemas.HOUSE_DIRECTORY.fields]
    named = [dict(region=1, h_objectid=h, zip_code=z, name=n, housenum=num) for h, z, n, num in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in named], schemas.HOUSE_DIRECTORY)


def test_ranges_skip_missing_numbers_and_end_at_other_postcodes(spark):
    rows = [(1, "a", "м", "2"), (2, "a", "м", " 8/1"), (3, "b", "м", "10"), (4, "a", "м", "12А"), (5, "a", "м", "3"), (6, "b", "м", "8"),
            (7, "a", "м", "б/н"), (8, "a", "м", "1234567890"), (9, "", "м", "4"), (10, "a", "м", None)]
    directory = _directory(spark, rows).fillna({"addr_objectid": 40})
    numbered = postcodes.numbered_houses(directory)
    assert sorted(r.h_objectid for r in numbered.where("number IS NULL").collect()) == [7, 8, 10]
    found = postcodes.postcode_number_ranges(numbered, Register(spark).addressobjects).collect()
    assert sorted((r.name, r.side, r.zip_code, r.number_from, r.number_to, r.houses) for r in found) == [
        ("Мира", "even", "a", 2, 8, 2), ("Мира", "even", "a", 12, 12, 1), ("Мира", "even", "b", 8, 10, 2), ("Мира", "odd", "a", 3, 3, 1)]


def test_a_house_that_alone_decides_is_named(spark):
    reg = Register(spark)
    values = postcodes.house_postcodes(reg.houses_params)
    rows = postcodes.settlement_postcode_evidence(reg.houses, values, reg.adm_hierarchy, reg.addressobjects).collect()
    found = {(r.region, r.objectid): tuple(r[2:]) for r in rows}
    # House 105 no longer stands, and its postcode is the smallest of the region.
    assert found[1, 30] == ("100900", 5, 3, 1, 0, "101001", 3, 105)
    assert found[1, 32] == ("102000", 1, 1, 1, 1, "102000", 1, 104)


def test_proposals_come_from_the_nearest_houses(spark):
    reg = Register(spark)
    values = postcodes.house_postcodes(reg.houses_params).where("NOT (region = 1 AND objectid IN (102, 104))")
    rows = postcodes.propose_missing_postcodes(reg.houses, values, reg.adm_hierarchy, reg.addressobjects).collect()
    # Street 41 has no other house, so its settlement decides; 104 is the only house of its settlement, so the district does.
    assert {r.objectid: tuple(r[2:]) for r in rows} == {102: ("101001", 30, 2, 3, 2), 104: ("101001", 20, 2, 3, 2)}


def test_completed_lookup_replaces_the_external_one(spark, tmp_path):
    found = postcodes.complete_city_lookup_job(spark, sf_dir("odd"), out=str(tmp_path)).collect()
    table = spark.read.schema(schemas.CITY_INDEXES).parquet(f"{tmp_path}/city_indexes")
    again = postcodes.normalize_city_index(table).collect()
    assert {(r.zip_code, r.city_name) for r in again} == {(r.zip_code, r.city_name) for r in found}
