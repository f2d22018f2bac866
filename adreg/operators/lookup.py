"""Lookups against dictionaries and external tables: decoding, scalar lookups, updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that joins are allowed to broadcast. Dictionaries hold tens of
# rows and the postcode lookup tens of thousands; anything bigger is shuffled instead.
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast only after counting it; above `max_rows` it is left to a shuffle join.

    The count runs one small job over a small table, which is the proof of size that
    broadcasting needs; a table that grows past the bound falls back to sort-merge.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def decode(df: DataFrame, dictionary: DataFrame, code_col: str, out_col: str,
           key: str = "id", value: str = "descr", dedupe: bool = True) -> DataFrame:
    """Left-join a code column to its dictionary description.

    Unknown and null codes give null and dictionary activity is ignored. With `dedupe`
    a code row loaded twice counts once; without it, repeated dictionary rows multiply
    the matching rows as a plain join would.
    """
    d = dictionary.select(F.col(key).alias("_code"), F.col(value).alias(out_col))
    if dedupe:
        d = d.distinct()
    d = sized_broadcast(d)
    return df.join(d, F.col(code_col) == F.col("_code"), "left").drop("_code")


def scalar_lookup(df: DataFrame, lookup: DataFrame, df_key: str, lookup_key: str, value: str,
                  out_col: str, what: str = "lookup") -> DataFrame:
    """Attach `lookup.value` by exact key, as a correlated scalar subquery would.

    No match gives null. A key held by two lookup rows stops the job, but only when a
    row of `df` actually uses it; duplicates on unused keys are harmless.
    """
    grouped = lookup.where(F.col(lookup_key).isNotNull()).groupBy(F.col(lookup_key).alias("_lk")).agg(
        F.count(F.lit(1)).alias("_n"), F.first(value).alias("_v"))
    grouped = sized_broadcast(grouped)
    joined = df.join(grouped, F.col(df_key) == F.col("_lk"), "left")
    checked = F.when(F.col("_n") > 1,
                     F.raise_error(F.concat(F.lit(f"{what}: several rows for key "), F.col("_lk").cast("string")))
                     .cast(lookup.schema[value].dataType)).otherwise(F.col("_v"))
    return joined.withColumn(out_col, checked).drop("_lk", "_n", "_v")


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str], cols: Sequence[str],
                where=None) -> DataFrame:
    """`UPDATE target SET cols FROM source` on equal keys.

    Matched rows (and, with `where`, only those in scope) take the source values, even
    null; every other row keeps its own. `source` must hold one row per key.
    """
    src = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    joined = target.join(src, list(keys), "left")
    hit = F.col("_hit").isNotNull()
    if where is not None:
        hit = hit & where
    for c in cols:
        joined = joined.withColumn(c, F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)))
    return joined.select(*target.columns)
