"""Look-back frames over an entity's time-ordered rows, safe for hot entities.

An entity (a card, or a user across cards) orders its rows by
``(time, tie-break)``. The behavioural features use a *lagged* frame: for
row ``i`` at time ``t`` and length ``W``, the earlier rows ``k`` whose
*next* row has time ``> t - W``. That is every earlier row inside
``(t - W, t]`` plus the last row at or before ``t - W``, however old.

With ``G(i)`` the exclusive prefix sum of a value over the entity's rows,
the frame sum is ``G(i) - G(j)`` where ``j`` is the last row with time
``<= t - W`` (0 when there is none, since then the frame holds every earlier
row). Values are not negative, so ``G(j)`` is the largest ``G`` up to
``t - W``: a running maximum, linear in the rows.

A window partitioned by the entity alone would put a very active user's
whole history into one task. Here the time axis is cut into slices as long
as the longest frame, and each ``(entity, slice)`` is a partition of its own.
It holds, beside its own rows, what their frames can reach:

* the rows of the slice before, without the columns that no frame needs;
* the last older row of the entity, and of each of its cards. These come
  from a table of one row per card and slice, bounded by the time span.

So the rows are shuffled once for all frames of a user and of its cards,
their other columns travel with them, and nothing has to be joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import micros

UNBOUNDED = Window.unboundedPreceding
HOUR_US = 3_600_000_000
DEFAULT_SLICE_US = 24 * HOUR_US


def time_slice(t_us: Column, slice_us: int) -> Column:
    return ((t_us - F.pmod(t_us, F.lit(slice_us))) / F.lit(slice_us)).cast("long")


def beside_history(
    df: DataFrame,
    keys: list[str],
    ts: str,
    order: str,
    needed: list[str],
    longest_us: int,
    slice_us: int | None = None,
    at: DataFrame | None = None,
    bits: DataFrame | None = None,
) -> DataFrame:
    """The rows of ``df``, each in one ``(keys[0], _s)`` partition with the earlier rows that frames up to ``longest_us`` need.

    ``keys`` lists the entity and the finer keys inside it. The columns ``keys``, ``order`` and ``needed`` are kept as
    they are, the time is ``_t`` in microseconds, and all columns of a row are in ``_row``, which is null for rows that
    only serve the frames of others. With ``at``, the asking rows are those of ``at``: they look back on ``df`` as if each
    came right before the rows of its time, and ``_counts`` is false for them. ``bits`` (entity, ``_s``, ``order``, ``_bits``)
    travels along: each row gets the sum of the ``_bits`` of its slice and ``order``.
    """
    slice_us = slice_us or max(longest_us, DEFAULT_SLICE_US)
    if slice_us < longest_us and longest_us % slice_us:
        raise ValueError(f"slice length {slice_us} does not divide the longest window ({longest_us})")
    reach = -(-longest_us // slice_us)
    plain = [*keys, order, *needed]

    def timed(rows: DataFrame, counts: bool) -> DataFrame:
        t = micros(ts)
        return rows.where(F.col(keys[0]).isNotNull()).select(
            *plain, t.alias("_t"), time_slice(t, slice_us).alias("_s"), F.lit(counts).alias("_counts"),
            F.struct(*[c for c in rows.columns if c not in plain]).alias("_row"))

    history = timed(df, True)
    own = history if at is None else timed(at.select(
        "*", *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in plain if c not in at.columns]), False)
    no_row = F.lit(None).cast(own.schema["_row"].dataType).alias("_row")
    first = 1 if at is None else 0
    before = history.select(*plain, "_t", F.explode(F.sequence(F.col("_s") + first, F.col("_s") + reach)).alias("_s"), "_counts", no_row)

    # The last row of each card and slice, then the last one before the slices that a partition holds anyway.
    last = F.struct("_t", order, *[c for c in plain if c != order])
    seen = history.select(*keys, "_s", last.alias("_last"))
    if at is not None:
        seen = seen.unionByName(own.select(*keys, "_s", F.lit(None).cast(seen.schema["_last"].dataType).alias("_last")))
    per_slice = seen.groupBy(*keys, "_s").agg(F.max("_last").alias("_last"))

    def older(level: list[str]) -> DataFrame:
        by_slice = Window.partitionBy(*level).orderBy("_s").rangeBetween(UNBOUNDED, -reach - 1)
        lasts = per_slice if level == keys else per_slice.groupBy(*level, "_s").agg(F.max("_last").alias("_last"))
        return lasts.select("_s", F.max("_last").over(by_slice).alias("_last")).where(F.col("_last").isNotNull())

    carried = older(keys)
    if len(keys) > 1:
        # The last row of a user is also that of one of its cards.
        carried = carried.unionByName(older(keys[:1])).distinct()
    carried = carried.select(*[F.col(f"_last.{c}").alias(c) for c in plain], F.col("_last._t").alias("_t"), "_s",
                             F.lit(True).alias("_counts"), no_row)
    rows = own.unionByName(before).unionByName(carried)
    if bits is None:
        return rows.repartition(keys[0], "_s")
    rows = rows.unionByName(bits.select(keys[0], "_s", order, "_bits"), allowMissingColumns=True).repartition(keys[0], "_s")
    same = Window.partitionBy(keys[0], "_s", order)
    return rows.withColumn("_bits", F.sum("_bits").over(same)).where(F.col("_counts").isNotNull())


def own_rows(rows: DataFrame, columns: list[str], *added: Column) -> DataFrame:
    """The rows that were given to :func:`beside_history`, with their ``columns`` and the ``added`` ones."""
    inner = rows.schema["_row"].dataType.names
    return rows.where(F.col("_row").isNotNull()).select(*[F.col(f"_row.{c}").alias(c) if c in inner else F.col(c) for c in columns], *added)


def add_frame_sums(rows: DataFrame, keys: list[str], order: str, values: dict[str, Column],
                   windows: dict[str, dict[str, int]], name: str) -> DataFrame:
    """Add ``<name>_<value>_<window>``, the lagged-frame sums of ``values``, and ``<name>_prev_us``, the time of the previous row.

    ``windows`` has the frame lengths of each value. ``rows`` come from :func:`beside_history`. Values are neither null nor negative.
    """
    slot = [*keys, "_s"]
    earlier = Window.partitionBy(*slot).orderBy("_t", "_counts", order).rowsBetween(UNBOUNDED, -1)
    counted = F.col("_counts")
    summed = rows.select(
        "*", *[F.coalesce(F.sum(F.when(counted, v)).over(earlier), F.lit(0)).alias(f"_G_{v_name}") for v_name, v in values.items()],
        F.last(F.when(counted, F.col("_t")), ignorenulls=True).over(earlier).alias(f"{name}_prev_us"))
    by_time = Window.partitionBy(*slot).orderBy("_t")
    return summed.select("*", *[
        (F.col(f"_G_{v}") - F.coalesce(F.max(F.when(counted, F.col(f"_G_{v}"))).over(by_time.rangeBetween(UNBOUNDED, -w)), F.lit(0)))
        .alias(f"{name}_{v}_{w_name}") for v in values for w_name, w in windows[v].items()]).drop(*[f"_G_{v}" for v in values])


def add_distinct(rows: DataFrame, keys: list[str], value: str, order: str, window_us: int, name: str) -> DataFrame:
    """Add ``name``, the distinct ``value``s of the entity's earlier rows with time >= t - window.

    A value counts from a first row until the window after its last one has
    passed without another. The count is the number of such runs that began
    earlier less those whose last row is out of the window: two running sums,
    linear in the rows for any number of values. Null values never count.
    ``rows`` come from :func:`beside_history`.
    """
    same = Window.partitionBy(*keys, value, "_s").orderBy("_t", "_counts", order)
    used = F.col(value).isNotNull()
    runs = rows.select("*", F.lag("_t").over(same).alias("_before"), F.lead("_t").over(same).alias("_after"))
    begins = used & (F.col("_before").isNull() | (F.col("_t") - F.col("_before") > window_us))
    ends = used & (F.col("_after").isNull() | (F.col("_after") - F.col("_t") > window_us))
    ordered = Window.partitionBy(*keys, "_s").orderBy("_t", "_counts", order).rowsBetween(UNBOUNDED, -1)
    by_time = Window.partitionBy(*keys, "_s").orderBy("_t").rangeBetween(UNBOUNDED, -window_us - 1)
    began = runs.select("*", F.count_if(begins).over(ordered).alias("_began"))
    return began.select("*", (F.col("_began") - F.count_if(ends).over(by_time)).cast("int").alias(name)).drop("_before", "_after", "_began")


def _with_prefix(df: DataFrame, keys: list[str], vnames: list[str], slice_us: int) -> DataFrame:
    """Rows with exclusive prefix sums ``_G_<v>`` and previous time ``_prev_t``.

    Input columns: keys, ``_t`` (micros), ``_o`` (tie-break), ``_rid``, ``_v_<v>``. A row without a
    tie-break only looks back: it comes before the rows of its time and is no row's previous one.
    """
    base = df.withColumn("_s", time_slice(F.col("_t"), slice_us))
    in_slice = Window.partitionBy(*keys, "_s").orderBy("_t", "_o")
    counted_t = F.when(F.col("_o").isNotNull(), F.col("_t"))
    local = base.select(
        "*",
        *[F.coalesce(F.sum(f"_v_{v}").over(in_slice.rowsBetween(UNBOUNDED, -1)), F.lit(0))
          .alias(f"_L_{v}") for v in vnames],
        F.last(counted_t, ignorenulls=True).over(in_slice.rowsBetween(UNBOUNDED, -1)).alias("_lag_t"),
    )
    per_slice = base.groupBy(*keys, "_s").agg(
        *[F.sum(f"_v_{v}").alias(f"_T_{v}") for v in vnames],
        F.max(counted_t).alias("_last_t"),
    )
    by_slice = Window.partitionBy(*keys).orderBy("_s")
    offsets = per_slice.select(
        *keys, "_s",
        *[F.coalesce(F.sum(f"_T_{v}").over(by_slice.rowsBetween(UNBOUNDED, -1)), F.lit(0))
          .alias(f"_O_{v}") for v in vnames],
        F.last("_last_t", ignorenulls=True).over(by_slice.rowsBetween(UNBOUNDED, -1)).alias("_prev_slice_t"),
    )
    rows = local.join(offsets, [*keys, "_s"])
    return rows.select(
        *keys, "_s", "_t", "_o", "_rid",
        *[f"_v_{v}" for v in vnames],
        *[(F.col(f"_O_{v}") + F.col(f"_L_{v}")).alias(f"_G_{v}") for v in vnames],
        F.coalesce("_lag_t", "_prev_slice_t").alias("_prev_t"),
    )


def previous_times(
    df: DataFrame,
    keys: list[str],
    ts: str,
    order: str,
    row_id: str,
    slice_us: int = DEFAULT_SLICE_US,
) -> DataFrame:
    """Per input row: ``prev_ts_us``, the time of the entity's previous row (null for the first).

    A lag inside each ``(entity, slice)`` partition, falling back to the last
    time of the latest earlier non-empty slice; no probes are needed.
    """
    src = df.select(*keys, micros(ts).alias("_t"), F.col(order).alias("_o"), F.col(row_id).alias("_rid"))
    rows = _with_prefix(src, keys, [], slice_us)
    return rows.select(F.col("_rid").alias(row_id), F.col("_prev_t").alias("prev_ts_us"))
