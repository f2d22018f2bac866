"""Intermediate tables in the cluster's shared folder, and joins with a side of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreg.session import work_dir

SMALL_ROWS = 1_000_000


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` once and read it back, so that later steps start from it and not from its lineage."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def if_small(frame: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most `rows`; else joins shuffle."""
    return F.broadcast(frame) if frame.count() <= rows else frame


def sampled(rows: DataFrame, texts: int, by: str | None = None) -> DataFrame:
    """About `texts` of the distinct rows with a `text`, or as many for each value of the column `by`.

    Rows are picked by a hash of their text, of which all bits count, so the sample has its size
    however many rows there are, and a text with many copies counts once.
    """
    rows = rows.where("text IS NOT NULL")
    counts = rows.groupBy(*([by] if by else [])).agg((texts / F.greatest(F.count("*"), F.lit(1)) * float(2**63)).alias("_below"))
    # one row for each language, say
    joined = rows.join(F.broadcast(counts), by) if by else rows.withColumn("_below", F.lit(counts.first()["_below"]))
    return joined.where(F.abs(F.xxhash64("text").cast("double")) <= F.col("_below")).select(*rows.columns).distinct()
