"""Ordered string lists per group, as SQL's ordered `string_agg` / `listagg`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _list_expr(value: str, sep: str, order: Sequence[str]) -> Column:
    order_sql = ", ".join(order)
    return F.expr(f"listagg({_quote(value)}, {_sql_literal(sep)}) WITHIN GROUP (ORDER BY {order_sql})")


def ordered_list(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], sep: str,
                 out: str, spread: Column | None = None) -> DataFrame:
    """Per group of `keys`: non-null `value`s joined by `sep` in `order`; null when all are null.

    `order` holds SQL sort items such as "`housenum` ASC NULLS LAST". Duplicates are
    kept. With `spread`, an expression that never decreases along `order` (a prefix of
    the first sort key, for instance), each group is first listed per spread bucket
    and the bucket lists are then joined in bucket order. The result is the same, but
    a group holding a large share of all rows is built by many tasks instead of one.
    """
    if spread is None:
        return df.groupBy(*keys).agg(_list_expr(value, sep, order).alias(out))
    staged = df.withColumn("_bucket", spread)
    partial = staged.groupBy(*keys, "_bucket").agg(_list_expr(value, sep, order).alias("_part"))
    return partial.groupBy(*keys).agg(_list_expr("_part", sep, ["`_bucket` ASC NULLS LAST"]).alias(out))
