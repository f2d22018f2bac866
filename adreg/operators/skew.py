"""Joins on keys of which a few hold a large share of all rows, like the houses of a big city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a single task is to join.
ROWS_PER_TASK = 2_000_000


def hot_keys(rows: DataFrame, keys: Sequence[str], most: int = ROWS_PER_TASK) -> DataFrame:
    """Keys held by more than `most` rows, with the number of `_parts` to split them into."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
    return counts.select(*keys, F.ceil(F.col("_n") / most).cast("int").alias("_parts"))


def spread_join(left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Sequence[str], hot: DataFrame) -> DataFrame:
    """Inner join on `keys` in which the `left` rows of `hot` keys are dealt over several tasks.

    Left rows are dealt by a hash of the columns `spread_by`, and the right rows of a hot key are
    repeated for each of its parts. `hot` has one row for each `most` rows at most, so it is
    broadcast whatever the size of the tables.
    """
    hot = F.broadcast(hot)
    parts = F.coalesce("_parts", F.lit(1))
    dealt = left.join(hot, list(keys), "left").withColumn("_part", F.pmod(F.hash(*spread_by), parts)).drop("_parts")
    repeated = right.join(hot, list(keys), "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(repeated, [*keys, "_part"]).drop("_part")
