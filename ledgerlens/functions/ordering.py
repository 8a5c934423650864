"""Global order without a single-task window.

An unpartitioned window (``row_number() OVER (ORDER BY ts)``) moves the whole
table into one task. Instead the rows are cut into range buckets whose
boundaries are approximate quantiles of the ordering key, each bucket is
ordered on its own, and bucket offsets (one small row per bucket, broadcast)
turn local positions and running totals into global ones. Equal keys always
fall into the same bucket, so ties stay together.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = None
TREE_CUTS = 64


def bucket_count(df: DataFrame, n_buckets: int | None) -> int:
    """Buckets to cut the key into: by default twice the session's shuffle parallelism."""
    if n_buckets:
        return n_buckets
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, 2 * parts)


def _count_below(key: Column, cuts: list[float]) -> Column:
    """Number of cut points strictly below ``key``; a null key gives 0.

    Up to ``TREE_CUTS`` points are a balanced tree of comparisons. More would
    outgrow generated code, so the tree then finds a group of points and only
    that group is searched.
    """
    if len(cuts) > TREE_CUTS:
        width = -(-len(cuts) // TREE_CUTS)
        groups = [cuts[i:i + width] for i in range(0, len(cuts), width)]
        group = _count_below(key, [g[-1] for g in groups[:-1]])
        points = F.get(F.from_json(F.lit(json.dumps(groups)), "array<array<double>>"), group)
        return group * width + F.size(F.filter(points, lambda point: point < key))

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key > F.lit(cuts[mid]), build(mid + 1, hi)).otherwise(build(lo, mid))

    return build(0, len(cuts))


def quantile_cuts(df: DataFrame, key: Column, n_buckets: int, partition_by: list[str] | None = None) -> dict:
    """Approximate quantile cut points of ``key`` (per group), as a small driver-side dict.

    One aggregate; the result holds at most ``n_buckets - 1`` values per group.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    groups = list(partition_by or [])
    # Rank error 1 / (8 * n_buckets) keeps buckets within a few percent of equal size.
    accuracy = 8 * n_buckets
    rows = df.groupBy(*groups).agg(
        F.percentile_approx(key.cast("double"), probs, accuracy).alias("_cuts")).collect()
    out = {}
    for r in rows:
        values = sorted({float(c) for c in (r["_cuts"] or []) if c is not None})
        out[tuple(r[g] for g in groups)] = values
    return out


def with_range_bucket(df: DataFrame, key: Column, n_buckets: int | None = DEFAULT_BUCKETS,
                      name: str = "_bucket", partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the index of the quantile range the numeric ``key`` falls in.

    Cut points are approximate quantiles of the key (per group of
    ``partition_by``; callers use it for a handful of groups). Equal keys
    always share a bucket and buckets follow the key order.
    """
    groups = list(partition_by or [])
    cuts = quantile_cuts(df, key, bucket_count(df, n_buckets), groups)
    k = key.cast("double")
    if not groups:
        return df.withColumn(name, _count_below(k, cuts.get((), [])))
    expr = None
    for values, group_cuts in cuts.items():
        cond = None
        for g, v in zip(groups, values):
            c = F.col(g).eqNullSafe(F.lit(v))
            cond = c if cond is None else cond & c
        branch = _count_below(k, group_cuts)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return df.withColumn(name, F.lit(0) if expr is None else expr.otherwise(F.lit(0)))


def global_running_sums(
    df: DataFrame,
    key: Column,
    order: list[Column],
    sums: dict[str, Column],
    n_buckets: int | None = DEFAULT_BUCKETS,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Running totals of ``sums`` over the whole table (or each group) in ``order``.

    ``key`` is a numeric column that is non-decreasing along ``order`` (the
    leading sort key, negated for a descending order). Each output column
    holds the inclusive running total up to and including the row.
    """
    groups = list(partition_by or [])
    bucketed = with_range_bucket(df, key, n_buckets, partition_by=groups)
    names = list(sums)
    valued = bucketed.select("*", *[sums[n].alias(f"_x_{n}") for n in names])
    totals = valued.groupBy(*groups, "_bucket").agg(*[F.sum(f"_x_{n}").alias(f"_t_{n}") for n in names])
    # One row per (group, bucket): a bounded window over at most n_buckets rows per group.
    wb = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_t_{n}").over(wb), F.lit(0)).alias(f"_o_{n}") for n in names],
    )
    wl = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = valued.join(F.broadcast(offsets), [*groups, "_bucket"])
    out = joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{n}") + F.sum(f"_x_{n}").over(wl)).alias(n) for n in names],
    )
    return out


def global_row_number(df: DataFrame, key: Column, order: list[Column], name: str = "row_number",
                      n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """1-based position of each row in ``order`` over the whole table."""
    return global_running_sums(df, key, order, {name: F.lit(1).cast("long")}, n_buckets)


PLACE_BITS = 33
"""``monotonically_increasing_id`` holds the partition above and the place in it below these bits."""


def write_numbered(df: DataFrame, order: list[str], path: str, name: str, after: int = 0) -> DataFrame:
    """``df`` with its 1-based position in ``order``, counted on from ``after``; the rows are written to ``path``.

    Rows are cut into ranges over all columns of ``order``, so rows that share the
    leading value are spread over several tasks too. Each range is written
    with the place of every row in it, and the sizes of the ranges before it, one row a range, are added.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn("_place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_place", PLACE_BITS))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return rows.join(F.broadcast(before), "_range").select(*df.columns, (F.col("_before") + place + F.lit(after + 1)).alias(name))
