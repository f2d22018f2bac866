"""Operators over versioned (type-2) register rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreg.functions.expressions import valid_at


def active_only(df: DataFrame, flag: str = "isactive") -> DataFrame:
    """Rows whose activity flag is 1."""
    return df.where(F.col(flag) == 1)


def snapshot(params: DataFrame, as_of: str | dt.date | Column, typeids: Sequence[int] | None = None) -> DataFrame:
    """Attribute rows valid on `as_of`, optionally of some types only.

    Both filters are plain comparisons, so they reach the Parquet scan as pushed filters.
    """
    out = params
    if typeids is not None:
        out = out.where(F.col("typeid").isin(list(typeids)))
    return out.where(valid_at(as_of))


def latest_version(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                   order: Sequence[str] = ("startdate", "id")) -> DataFrame:
    """One row per key: the values of the row with the greatest `order` tuple.

    Among valid attribute versions the latest startdate wins, then the highest id.
    Identical rows share an id, so repeats never decide the outcome. This is a
    hash aggregate with a map-side partial step, so a key with many versions is
    reduced before the shuffle.
    """
    pick = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order])).alias("_pick")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values])


def typed_values_wide(params: DataFrame, as_of: str | dt.date | Column, columns: dict[int, str],
                      keys: Sequence[str] = ("region", "objectid")) -> DataFrame:
    """One row per key with the latest valid value of each listed attribute type in its own column.

    `columns` maps typeid to output column name. One grouping does all types at once,
    instead of one join per type.
    """
    valid = snapshot(params, as_of, list(columns))
    order = F.struct(F.col("startdate"), F.col("id"))
    aggs = [
        F.max_by(F.when(F.col("typeid") == t, F.struct(F.col("value").alias("v"))),
                 F.when(F.col("typeid") == t, order)).alias(f"_{name}")
        for t, name in columns.items()
    ]
    grouped = valid.groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, *[F.col(f"_{name}.v").alias(name) for name in columns.values()])


def value_runs(df: DataFrame, keys: Sequence[str], values: Sequence[str],
               order: Sequence[str] = ("startdate", "id")) -> DataFrame:
    """Runs of consecutive versions that share their values, as date ranges.

    Versions of each key are ordered by `order` (then by the values and enddate, nulls
    first, so ties are settled); neighbours whose `values` are all equal, nulls
    counting as equal, form one run. Returns `keys`, `seq` (1-based place of the run),
    `values`, the run's first startdate, its latest enddate and `versions` merged.
    Rows without a startdate have no place in the order and are left out. Identical
    rows count once; they collapse map-side before the shuffle, so many copies of one
    row never reach one task, and the ordering window holds one key's distinct versions.
    """
    cols = list(dict.fromkeys([*keys, *order, *values, "startdate", "enddate"]))
    versions = df.where(F.col("startdate").isNotNull()).select(*cols).distinct()
    ties = [F.col(v).asc_nulls_first() for v in values] + [F.col("enddate").asc_nulls_first()]
    ordered = Window.partitionBy(*keys).orderBy(*[F.col(o).asc_nulls_first() for o in order], *ties)
    current = F.struct(*[F.col(v) for v in values])
    runs = (versions
            .withColumn("_starts", F.when(F.lag(current).over(ordered).eqNullSafe(current), 0).otherwise(1))
            .withColumn("seq", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy(*keys, "seq")
            .agg(*[F.min(v).alias(v) for v in values], F.min("startdate").alias("startdate"),
                 F.max("enddate").alias("enddate"), F.count(F.lit(1)).alias("versions"))
            .select(*keys, "seq", *values, "startdate", "enddate", "versions"))
