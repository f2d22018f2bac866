"""One parent that holds most children: the same rows as a plain join, from several tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from adreg.operators import hierarchy, skew

EDGE = "region bigint, objectid bigint, parentobjid bigint"


@pytest.fixture
def tasks_kept(spark):
    """Neither broadcasts nor adaptive execution, so that rows stay in the tasks that joined them."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_dominant_key_is_split(tasks_kept):
    left = tasks_kept.createDataFrame([(1, i, 7 if i % 10 else i) for i in range(1, 1000)], EDGE)
    right = tasks_kept.createDataFrame([(1, 7, "a"), (1, 7, "b"), (1, 10, "c")], "region bigint, parentobjid bigint, name string")
    keys = ["region", "parentobjid"]
    hot = skew.hot_keys(left, keys, most=100)
    assert [tuple(r) for r in hot.collect()] == [(1, 7, 9)]
    joined = skew.spread_join(left, right, keys, ["objectid"], hot)
    assert Counter(map(tuple, joined.select(*left.columns, "name").collect())) == Counter(map(tuple, left.join(right, keys).select(*left.columns, "name").collect()))
    by_task = Counter(r[0] for r in joined.where("parentobjid = 7").select(F.spark_partition_id()).collect())
    assert len(by_task) > 3 and max(by_task.values()) < 1800 / 2


def test_closure_with_a_dominant_ancestor(tasks_kept, monkeypatch):
    monkeypatch.setattr(skew.hot_keys, "__defaults__", (50,))
    houses = [(1, 1000 + i, 3 if i % 9 else 4) for i in range(600)]
    edges = [*houses, (1, 1000, 3), (1, 3, 2), (1, 4, 2), (1, 4, 3), (1, 2, 1), (1, 1, 0), (2, 1000, 99)]
    up, expected = {}, {}
    for region, child, parent in edges:
        up.setdefault((region, child), set()).add(parent)
    for region, child in up:
        level, depth = {child}, 0
        while level:
            level, depth = {p for c in level for p in up.get((region, c), ()) if p}, depth + 1
            for parent in level:
                expected.setdefault((region, child, parent), depth)
    pairs = hierarchy.ancestor_pairs(tasks_kept.createDataFrame(edges, EDGE))
    assert Counter(map(tuple, pairs.collect())) == Counter((*k, d) for k, d in expected.items())
    top = Counter(r[0] for r in pairs.where("region = 1 AND ancestor_objectid = 1 AND objectid >= 1000").select(F.spark_partition_id()).collect())
    assert len(top) > 3 and max(top.values()) < 400
