"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stored


def _contract(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step on ``(high, low)`` links with ``high > low``.

    Each joins neighbours to a vertex's smallest neighbour, which is summed up
    beforehand, so a vertex with very many links is never gathered in one row.
    """
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    large = (both.join(least, "high").filter("low > high")
             .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    moved = large.join(least, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every vertex that has a smaller one in its component.

    ``links`` has columns ``high`` and ``low`` with ``high > low``.
    """
    while True:
        links = stored(_contract(links), "components")
        roles = links.select(F.explode(F.array(F.struct(F.col("high").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                               F.struct(F.col("low").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("role"))
        unsettled = roles.groupBy("role.id").agg(F.sum("role.up").alias("up"), F.max("role.down").alias("down")).filter("up > 1 or up + down > 1")
        if unsettled.isEmpty():  # every vertex has one link, straight to the smallest of its component
            return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
