"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreg.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id of `links` (columns a and b): columns id and component.

    Every round gives each id the smallest label among its neighbours and then follows
    the labels once, so the rounds grow with the logarithm of a component's width.
    Labels are reduced before they are shuffled, so an id with very many links is no
    hot spot. Self-links are allowed; nulls are not.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).select(F.col("a").alias("id"), "component")
        lower = near.union(labels).groupBy("id").agg(F.min("component").alias("component"))
        target = labels.select(F.col("id").alias("component"), F.col("component").alias("_next"))
        jumped = lower.join(target, "component", "left").select("id", F.least("component", "_next").alias("component"))
        new = stored(jumped, "labels")
        if new.join(labels, ["id", "component"], "left_anti").isEmpty():
            return new
        labels = new
