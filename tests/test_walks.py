"""Tree walks on deep chains, cycles and empty tables."""

from __future__ import annotations

from adreg.operators.hierarchy import ancestor_pairs, chain_up, propagate_min_up

EDGE = "region bigint, objectid bigint, parentobjid bigint"
NODE = "region bigint, objectid bigint"


def test_forty_levels(spark):
    edges = spark.createDataFrame([(1, i, i + 1) for i in range(1, 40)] + [(1, 40, 0)], EDGE)
    pairs = ancestor_pairs(edges)
    assert pairs.count() == 40 * 39 // 2
    assert pairs.where("objectid = 1 AND ancestor_objectid = 40").first().depth == 39
    seeds = spark.createDataFrame([(1, 1, "b"), (1, 20, "a")], f"{NODE}, value string")
    found = {r.objectid: r.value for r in propagate_min_up(seeds, edges, edges.select("region", "objectid")).collect()}
    assert found == {i: "b" if i <= 20 else "a" for i in range(2, 41)}


def test_closure_of_a_cycle_ends(spark):
    edges = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (1, 3, 2)], EDGE)
    assert {tuple(r)[1:] for r in ancestor_pairs(edges).collect()} == {(1, 2, 1), (1, 3, 2), (2, 3, 1), (2, 2, 2), (3, 2, 1), (3, 3, 2)}


def test_empty_walks(spark):
    edges = spark.createDataFrame([], EDGE)
    assert ancestor_pairs(edges).count() == 0
    assert chain_up(edges, edges).count() == 0
