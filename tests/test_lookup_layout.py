"""Lookups in a stored table read few of its rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from adreg.sources.sinks import LOOKUP_KEYS, SECOND_KEYS, write_clustered

ROWS = 600_000


def _scanned(rows) -> int:
    """Rows that the scan of a collected table gave to its filter."""
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numOutputRows").get().value()


def test_lookup_by_a_second_key_skips_row_groups(spark, tmp_path):
    # Houses sorted by id whose objectid, always even, lies anywhere.
    houses = spark.range(ROWS).select(F.lit(1).cast("bigint").alias("region"), "id",
                                      (F.pmod(F.xxhash64("id"), F.lit(10**12)) * 2).alias("objectid"))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("parquet.block.size", str(2**20))
    try:
        write_clustered(houses, str(tmp_path / "houses"), LOOKUP_KEYS["houses"], SECOND_KEYS["houses"])
        write_clustered(houses, str(tmp_path / "plain"), LOOKUP_KEYS["houses"])
    finally:
        conf.unset("parquet.block.size")

    def look_up(table, objectid):
        found = spark.read.parquet(str(tmp_path / table)).where(F.col("objectid") == objectid)
        return [r.id for r in found.collect()], _scanned(found)

    known = houses.where("id = 77").first().objectid
    ids, scanned = look_up("houses", known)
    assert ids == [77] and 0 < scanned < ROWS / 2
    assert look_up("houses", 10**12 + 1)[1] < ROWS / 2 < look_up("plain", 10**12 + 1)[1]
