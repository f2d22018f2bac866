"""Version histories, postcode version gaps and settlement postcode changes, with known results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adreg import schemas
from adreg.plans import profile as PR
from adreg.plans import settlement as S
from register_fixture import Register

D = dt.date
OPEN = D(2079, 6, 6)


@pytest.fixture(scope="module")
def reg(spark):
    return Register(spark)


def _changes(reg, before, after=S.AS_OF):
    rows = S.settlement_postcode_changes(reg.houses_params, reg.adm_hierarchy, reg.addressobjects, before, after)
    return {(r.region, r.objectid): (r.zip_before, r.zip_after) for r in rows.collect()}


def test_settlement_changes_known(reg):
    # In mid-2015 only house 100 had a postcode (100001), reaching its street's settlement and above.
    assert _changes(reg, D(2015, 6, 1)) == {
        (1, 10): ("100001", "100900"), (1, 20): ("100001", "100900"), (1, 30): ("100001", "100900"),
        (1, 32): (None, "102000"), (2, 10): (None, "020000")}


def test_settlement_changes_same_date_is_empty(reg):
    assert _changes(reg, S.AS_OF) == {}


@pytest.mark.parametrize("before", [D(2015, 6, 1), D(2020, 1, 1), D(2024, 10, 29)])
def test_one_walk_equals_two_rollups(reg, before):
    def rolled(day, name):
        return (S.settlement_postcodes(S.house_postcodes(reg.houses_params, day), reg.adm_hierarchy,
                                       reg.addressobjects).withColumnRenamed("zip_code", name))
    keys = ["region", "objectid", "typename", "name", "level"]
    both = rolled(before, "zip_before").join(rolled(S.AS_OF, "zip_after"), keys, "full")
    expected = {(r.region, r.objectid): (r.zip_before, r.zip_after) for r in both.collect()
                if r.zip_before != r.zip_after}
    assert _changes(reg, before) == expected


def _params(spark, rows):
    ids = iter(range(1, 1000))
    full = [dict(region=r, id=i if i is not None else next(ids), objectid=o, typeid=t, value=v,
                 startdate=s, enddate=e) for r, o, i, t, v, s, e in rows]
    schema = schemas.HOUSES_PARAMS
    return spark.createDataFrame([tuple(x.get(f.name) for f in schema.fields) for x in full], schema)


def test_postcode_history_runs(spark):
    rows = [  # region, objectid, id, typeid, value, start, end
        (1, 7, 1, 5, "100", D(2010, 1, 1), D(2012, 1, 1)),
        (1, 7, 2, 5, "100", D(2012, 1, 1), D(2014, 1, 1)),
        (1, 7, 2, 5, "100", D(2012, 1, 1), D(2014, 1, 1)),  # an exact repeat counts once
        (1, 7, 3, 5, "200", D(2014, 1, 1), D(2016, 1, 1)),
        (1, 7, 4, 5, "100", D(2016, 1, 1), D(2018, 1, 1)),  # back to an earlier value: a new run
        (1, 7, 5, 5, None, D(2018, 1, 1), D(2019, 1, 1)),
        (1, 7, 6, 5, None, D(2019, 1, 1), OPEN),  # two nulls in a row merge
        (1, 7, 7, 5, "999", None, OPEN),  # no start date: left out
        (1, 7, 8, 6, "okato", D(2010, 1, 1), OPEN),  # another attribute type
        (2, 7, 9, 5, "300", D(2020, 1, 1), None),  # same object id in another region, open end unknown
    ]
    got = sorted(tuple(r) for r in PR.postcode_history(_params(spark, rows)).collect())
    assert got == [
        (1, 7, 1, "100", D(2010, 1, 1), D(2014, 1, 1), 2),
        (1, 7, 2, "200", D(2014, 1, 1), D(2016, 1, 1), 1),
        (1, 7, 3, "100", D(2016, 1, 1), D(2018, 1, 1), 1),
        (1, 7, 4, None, D(2018, 1, 1), OPEN, 2),
        (2, 7, 1, "300", D(2020, 1, 1), None, 1),
    ]


def test_postcode_history_brute_force(reg, spark):
    # A plain Python reading of the same versions: order, then merge equal neighbours.
    hp = reg.houses_params.where((F.col("typeid") == 5) & F.col("startdate").isNotNull())
    by_house = {}
    for r in {tuple(x) for x in hp.select("region", "objectid", "id", "value", "startdate", "enddate").collect()}:
        by_house.setdefault(r[:2], []).append(r)
    expected = []
    for key, versions in by_house.items():
        versions.sort(key=lambda v: (v[4], v[2], v[3] is not None, v[3] or "", v[5] is not None, v[5] or D.min))
        runs = []
        for v in versions:
            if runs and runs[-1][0] == v[3]:
                runs[-1][2] = max(d for d in (runs[-1][2], v[5]) if d is not None) if (runs[-1][2] or v[5]) else None
                runs[-1][3] += 1
            else:
                runs.append([v[3], v[4], v[5], 1])
        expected += [(*key, i + 1, *run) for i, run in enumerate(runs)]
    got = [tuple(r) for r in PR.postcode_history(reg.houses_params).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_object_name_history(spark):
    # Made-up names: a rename, a change of type, two equal versions in a row, an undated version.
    rows = [  # region, objectid, id, typename, name, level, start, end, isactive
        (1, 30, 1, "д", "Сосновка", 6, D(2000, 1, 1), D(2010, 1, 1), 0),
        (1, 30, 2, "д", "Сосновый", 6, D(2010, 1, 1), D(2015, 1, 1), 0),
        (1, 30, 3, "пгт", "Сосновый", 6, D(2015, 1, 1), D(2020, 1, 1), 0),
        (1, 30, 4, "пгт", "Сосновый", 6, D(2020, 1, 1), D(2022, 1, 1), 0),
        (1, 30, 4, "пгт", "Сосновый", 6, D(2020, 1, 1), D(2022, 1, 1), 0),  # an exact repeat
        (1, 30, 5, "пгт", "Сосновый", 6, D(2022, 1, 1), OPEN, 1),
        (1, 30, 6, "г", "Сосновый", 5, None, OPEN, 1),
        (2, 30, 7, "ул", None, 8, D(2020, 1, 1), OPEN, 1),
    ]
    schema = schemas.ADDRESSOBJECTS
    full = [dict(region=r, id=i, objectid=o, typename=t, name=n, level=lv, startdate=s, enddate=e, isactive=a)
            for r, o, i, t, n, lv, s, e, a in rows]
    objects = spark.createDataFrame([tuple(x.get(f.name) for f in schema.fields) for x in full], schema)
    got = sorted(tuple(r) for r in PR.object_name_history(objects).collect())
    assert got == [
        (1, 30, 1, "д", "Сосновка", 6, D(2000, 1, 1), D(2010, 1, 1), 1),
        (1, 30, 2, "д", "Сосновый", 6, D(2010, 1, 1), D(2015, 1, 1), 1),
        (1, 30, 3, "пгт", "Сосновый", 6, D(2015, 1, 1), OPEN, 3),
        (2, 30, 1, "ул", None, 8, D(2020, 1, 1), OPEN, 1),
    ]
