"""Behavioural features of card transactions.

Inputs are clean transactions with ``transaction_id`` (unique, the tie-break
for equal times), ``user_id``, ``card``, ``timestamp`` and ``amount``.
A card is ``(user_id, card)``; a user spans all of its cards. Rows of an
entity are ordered by ``(timestamp, transaction_id)``.

None of these windows is partitioned by the entity alone: look-back frames
and the cross-card count are computed in the time slices of
:mod:`ledgerlens.functions.frames`, and first-seen flags use aggregation
(partial, map-side).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import flag, hour_angle, micros, weekday_monday0
from ledgerlens.functions.frames import DEFAULT_SLICE_US, add_distinct, add_frame_sums, beside_history, own_rows, previous_times, time_slice
from ledgerlens.params import ERROR_FLAG_PATTERNS, FEATURES, FIT_PERIOD, FeatureParams, Period
from ledgerlens.sources.tables import in_years

ID = "transaction_id"
LEVEL_KEYS = {"card": ["user_id", "card"], "user": ["user_id"]}


# --- temporal -----------------------------------------------------------------

def temporal_features(txns: DataFrame, ts: str = "timestamp") -> DataFrame:
    """day_of_week (Monday 0), is_weekend, is_night (22h-5h), hour_sin, hour_cos."""
    t = F.col(ts)
    hour = F.hour(t)
    return txns.select(
        "*",
        weekday_monday0(t).cast("tinyint").alias("day_of_week"),
        flag(weekday_monday0(t) >= 5).alias("is_weekend"),
        flag((hour >= 22) | (hour <= 5)).alias("is_night"),
        F.sin(hour_angle(t)).alias("hour_sin"),
        F.cos(hour_angle(t)).alias("hour_cos"),
    )


# --- look-back frames -----------------------------------------------------------

def _frame_values(amount: Column) -> dict[str, Column]:
    """Per row: non-refund indicator, amount in cents and its square (exact)."""
    kept = amount >= 0
    cents = F.when(kept, F.round(amount * 100).cast("long")).otherwise(F.lit(0).cast("long"))
    return {
        "n": F.when(kept, 1).otherwise(0).cast("long"),
        "sx": cents,
        "sxx": cents.cast("decimal(20,0)") * cents.cast("decimal(20,0)"),
    }


def _all_windows(params: FeatureParams) -> dict[str, int]:
    return {**params.velocity_windows, **params.spend_windows}


def _frame_columns(level: str, params: FeatureParams) -> list[Column]:
    """Counts, spend mean and deviation of a level from its frame sums."""
    cols = [F.col(f"{level}_n_{name}").cast("int").alias(f"{level}_txn_count_{name}") for name in params.velocity_windows]
    for name in params.spend_windows:
        n = F.col(f"{level}_n_{name}")
        sx = F.col(f"{level}_sx_{name}")
        enough = n >= params.min_spend_values
        mean = sx.cast("double") / n.cast("double") / 100.0
        numer = (n.cast("decimal(38,0)") * F.col(f"{level}_sxx_{name}")) - (sx.cast("decimal(38,0)") * sx.cast("decimal(38,0)"))
        var = numer.cast("double") / (n * (n - 1)).cast("double") / 10_000.0
        cols.append(F.when(enough, mean).alias(f"{level}_spend_mean_{name}"))
        cols.append(F.when(enough, F.sqrt(var)).alias(f"{level}_spend_std_{name}"))
    return cols


def _framed(rows: DataFrame, level: str, params: FeatureParams) -> DataFrame:
    values = _frame_values(F.col("amount"))
    windows = {"n": _all_windows(params), "sx": params.spend_windows, "sxx": params.spend_windows}
    if not params.spend_windows:
        values = {"n": values["n"]}
    return add_frame_sums(rows, LEVEL_KEYS[level], ID, values, windows, level)


def with_history(
    txns: DataFrame,
    levels: tuple[str, ...] = ("card", "user"),
    params: FeatureParams = FEATURES,
    slice_us: int | None = None,
    at: DataFrame | None = None,
) -> DataFrame:
    """All columns of ``txns`` with the history features of the ``levels`` and ``{level}_prev_us``, from one shuffle.

    Rows without a user, or without a card where cards count, are left out. With ``at``, the rows are those of ``at``,
    each seen as one more transaction after all earlier ones.
    """
    keys = LEVEL_KEYS["card"] if "card" in levels else LEVEL_KEYS["user"]
    rows = beside_history(txns, keys, "timestamp", ID, ["amount"], max(_all_windows(params).values()), slice_us, at)
    for level in levels:
        rows = _framed(rows, level, params)
    columns = (txns if at is None else at).columns
    return own_rows(rows, columns, *[c for level in levels for c in (*_frame_columns(level, params), F.col(f"{level}_prev_us"))]).dropna(subset=keys)


def history_frames(
    txns: DataFrame,
    level: str,
    params: FeatureParams = FEATURES,
    slice_us: int | None = None,
    at: DataFrame | None = None,
) -> DataFrame:
    """Velocity counts, spend mean and deviation and the previous time per row.

    Output columns: transaction_id, ``{level}_txn_count_{W}`` for the
    velocity windows, ``{level}_spend_{mean,std}_{W}`` for the spend windows
    (null below ``min_spend_values`` values) and ``prev_ts_us``. Only the
    windows of ``params`` are computed, and spend sums only for spend windows.
    With ``at``, the rows are those of ``at``, each seen as one more transaction after all earlier ones.
    """
    needed = [*LEVEL_KEYS[level], "timestamp", ID]
    asking = None if at is None else at.select(*needed)
    rows = with_history(txns.select(*needed, "amount"), (level,), params, slice_us, asking)
    return rows.drop(*needed[:-1], "amount").withColumnRenamed(f"{level}_prev_us", "prev_ts_us")


def minutes_since_last_txn(txns: DataFrame, frames: DataFrame | None = None) -> DataFrame:
    """Fractional minutes since the card's previous row; -1 for its first row."""
    if frames is None:
        frames = previous_times(txns, LEVEL_KEYS["card"], "timestamp", ID, ID)
    t = micros("timestamp")
    joined = txns.select(ID, t.alias("_t")).join(frames.select(ID, "prev_ts_us"), ID)
    return joined.select(
        ID,
        F.when(F.col("prev_ts_us").isNull(), F.lit(-1.0))
        .otherwise((F.col("_t") - F.col("prev_ts_us")).cast("double") / 60_000_000.0)
        .alias("minutes_since_last_txn"),
    )


def amount_zscores(amount: Column, mean: Column, std: Column, clip: float = 10.0) -> Column:
    """(amount - mean) / std with std 0 → 1, clipped to ±clip; null stays null."""
    scale = F.when(std == 0, F.lit(1.0)).otherwise(std)
    z = (amount - mean) / scale
    return F.when(z.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(z > clip, F.lit(clip)).when(z < -clip, F.lit(-clip)).otherwise(z)
    )


def zscore_columns(df: DataFrame, params: FeatureParams = FEATURES) -> DataFrame:
    """Add ``{card,user}_amount_zscore_{W}`` from the spend columns present."""
    cols = []
    for level in ("card", "user"):
        for name in params.spend_windows:
            if f"{level}_spend_mean_{name}" not in df.columns:
                continue
            cols.append(
                amount_zscores(F.col("amount"), F.col(f"{level}_spend_mean_{name}"),
                               F.col(f"{level}_spend_std_{name}"), params.zscore_clip)
                .alias(f"{level}_amount_zscore_{name}")
            )
    return df.select("*", *cols)


# --- first-seen flags -------------------------------------------------------------

NOVELTY = [
    # (output column, entity keys, value column, sentinel that never counts as new)
    ("card_is_new_merchant", ["user_id", "card"], "merchant_name", None),
    ("user_is_new_merchant", ["user_id"], "merchant_name", None),
    ("card_is_new_state", ["user_id", "card"], "merchant_state", "ONLINE"),
    ("user_is_new_state", ["user_id"], "merchant_state", "ONLINE"),
    ("card_is_new_city", ["user_id", "card"], "merchant_city", "ONLINE"),
    ("user_is_new_city", ["user_id"], "merchant_city", "ONLINE"),
]

PLACE_COLUMNS = ("merchant_name", "merchant_city", "merchant_state", "zip")


def _places_used(txns: DataFrame, of: Iterable[int] = range(len(NOVELTY))) -> DataFrame:
    """One row per transaction and kind of place that can be new: ``_k`` tells kind (a position in ``NOVELTY``), entity and place."""
    kinds = []
    for idx in of:
        _, keys, value, sentinel = NOVELTY[idx]
        ok = F.col(value).isNotNull()
        if sentinel is not None:
            ok = ok & (F.col(value) != F.lit(sentinel))
        is_text = value != "merchant_name"
        kinds.append(F.when(ok, F.struct(
            F.lit(idx).alias("kind"),
            F.col("user_id").alias("user_id"),
            (F.col("card") if "card" in keys else F.lit(None).cast("smallint")).alias("card"),
            (F.lit(None).cast("bigint") if is_text else F.col(value).cast("bigint")).alias("merchant"),
            (F.col(value).cast("string") if is_text else F.lit(None).cast("string")).alias("text"),
        )))
    return txns.select("timestamp", ID, F.explode(F.array(*kinds)).alias("_k")).where(F.col("_k").isNotNull())


def _flags(is_set: Callable[[int], Column]) -> list[Column]:
    return [flag(F.coalesce(is_set(idx), F.lit(False))).alias(name) for idx, (name, _, _, _) in enumerate(NOVELTY)]


def _first_uses(txns: DataFrame, slice_us: int = DEFAULT_SLICE_US) -> DataFrame:
    """Transactions that are a card's or a user's first with some place: user, time slice ``_s``, id and ``_bits``.

    ``_bits`` has a bit for each of ``NOVELTY``; a transaction has a row for each kind of place, with bits of their own.
    Partial aggregation absorbs hot cards. A user's first use of a place is the earliest of its cards' first uses.
    """
    card_kinds = [idx for idx, (_, keys, _, _) in enumerate(NOVELTY) if "card" in keys]
    used = _places_used(txns, card_kinds).select("timestamp", ID, "_k.*")
    place = ["kind", "user_id", "merchant", "text"]
    firsts = used.groupBy(*place, "card").agg(F.min(F.struct("timestamp", ID)).alias("_first"))
    of_user = F.min("_first").over(Window.partitionBy(*place)) == F.col("_first")
    # The user's flag follows the card's in NOVELTY.
    bits = F.when(of_user, F.lit(3)).otherwise(F.lit(1))
    return firsts.select("user_id", time_slice(micros("_first.timestamp"), slice_us).alias("_s"), F.col(f"_first.{ID}").alias(ID),
                          (bits * F.element_at(F.array(*[F.lit(1 << idx) for idx in range(len(NOVELTY))]), F.col("kind") + 1)).alias("_bits"))


def _first_use_flags() -> list[Column]:
    return _flags(lambda idx: F.col("_bits").bitwiseAND(1 << idx) != 0)


def novelty_flags(txns: DataFrame) -> DataFrame:
    """1 on an entity's first row with a merchant / state / city, else 0.

    The first row is the least by ``(timestamp, transaction_id)``. Null values and the ONLINE sentinel give 0.
    """
    return txns.select(ID).join(_first_uses(txns).groupBy(ID).agg(F.sum("_bits").alias("_bits")), ID, "left").select(ID, *_first_use_flags())


def novelty_flags_at(requests: DataFrame, txns: DataFrame) -> DataFrame:
    """The same flags for rows outside the table: 1 when no earlier transaction had the place."""
    asked = _places_used(requests).withColumnRenamed("timestamp", "_at")
    firsts = _places_used(txns).groupBy("_k").agg(F.min("timestamp").alias("_first"))
    new = asked.join(firsts, "_k", "left").where(F.col("_first").isNull() | (F.col("_first") >= F.col("_at")))
    per_row = new.groupBy(ID).agg(F.collect_set("_k.kind").alias("_kinds"))
    return requests.select(ID).join(per_row, ID, "left").select(ID, *_flags(lambda idx: F.array_contains("_kinds", F.lit(idx))))


# --- cross-card count -------------------------------------------------------------

CARDS_USED = "distinct_cards_used_1440min"
CARD_SLICE_US = 30 * DEFAULT_SLICE_US

def distinct_cards_used(txns: DataFrame, window_us: int = FEATURES.cross_card_window_us) -> DataFrame:
    """Distinct cards among the user's earlier rows with time >= t - window.

    Rows are ordered by ``(timestamp, transaction_id)``; earlier rows of equal
    time count.
    """
    used = txns.select("user_id", "card", "timestamp", ID)
    rows = beside_history(used, LEVEL_KEYS["user"], "timestamp", ID, ["card"], window_us, max(window_us, CARD_SLICE_US))
    return own_rows(add_distinct(rows, LEVEL_KEYS["user"], "card", ID, window_us, CARDS_USED), [ID], F.col(CARDS_USED))


# --- encodings and fill values ------------------------------------------------------

def fit_mcc_frequency(txns: DataFrame, period: Period = FIT_PERIOD) -> DataFrame:
    """Share of training rows per merchant category (refunds included)."""
    train = txns.where(in_years("timestamp", period) & F.col("mcc").isNotNull())
    counts = train.groupBy("mcc").agg(F.count(F.lit(1)).alias("_n"))
    total = Window.partitionBy()
    # The fitted table has one row per category code: a bounded, small input.
    return counts.select(
        F.col("mcc").cast("smallint").alias("mcc"),
        (F.col("_n") / F.sum("_n").over(total)).alias("frequency"),
    )


def apply_mcc_frequency(txns: DataFrame, encoding: DataFrame) -> DataFrame:
    """Add ``mcc_frequency``; unseen or null categories get 0.

    The encoding has at most one row per category code (at most 65,536 rows
    for a smallint code), so it is always safe to broadcast.
    """
    enc = encoding.select("mcc", F.col("frequency").alias("mcc_frequency"))
    return txns.join(F.broadcast(enc), "mcc", "left").withColumn(
        "mcc_frequency", F.coalesce("mcc_frequency", F.lit(0.0))
    )


SPEND_FILL_COLUMNS = [
    "card_spend_mean_30d", "card_spend_mean_365d", "user_spend_mean_30d", "user_spend_mean_365d",
    "card_spend_std_30d", "card_spend_std_365d", "user_spend_std_30d", "user_spend_std_365d",
]
ZERO_FILL_COLUMNS = [
    f"{level}_txn_count_{w}" for level in ("card", "user") for w in ("60min", "1440min", "30d", "365d")
] + [f"{level}_amount_zscore_{w}" for level in ("card", "user") for w in ("30d", "365d")]


def fit_cold_start(txns: DataFrame, period: Period = FIT_PERIOD) -> DataFrame:
    """Fill values for missing history features: training spend mean and deviation, else 0."""
    train = txns.where(in_years("timestamp", period) & (F.col("amount") >= 0))
    stats = train.agg(F.avg("amount").alias("m"), F.stddev_samp("amount").alias("s"))
    entries = (
        [F.struct(F.lit(c).alias("feature"), F.col("m").alias("fill_value"))
         for c in SPEND_FILL_COLUMNS if "_mean_" in c]
        + [F.struct(F.lit(c).alias("feature"), F.col("s").alias("fill_value"))
           for c in SPEND_FILL_COLUMNS if "_std_" in c]
        + [F.struct(F.lit(c).alias("feature"), F.lit(0.0).alias("fill_value"))
           for c in ZERO_FILL_COLUMNS]
    )
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.feature", "e.fill_value")


def apply_cold_start(df: DataFrame, fills: DataFrame) -> DataFrame:
    """Replace nulls using the fill table (one broadcast row); absent columns are ignored."""
    wide = fills.groupBy().pivot("feature").agg(F.first("fill_value"))
    present = [c for c in wide.columns if c in df.columns]
    wide = wide.select(*[F.col(c).alias(f"_fill_{c}") for c in present])
    joined = df.crossJoin(F.broadcast(wide))
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) if c in present else F.col(c)
          for c in df.columns]
    )


# --- the whole feature table ----------------------------------------------------------

RANGE_ROWS = 1_000_000
MOST_RANGES = 4


def user_ranges(txns: DataFrame, rows: int = RANGE_ROWS, most: int = MOST_RANGES) -> list[DataFrame]:
    """``txns`` cut into up to ``most`` ranges of users of about ``rows`` transactions or more; rows without a user are in none.

    Look-back features need only the rows of the same user. Computed and written range by range, they never have the
    shuffles of more than one range on disk. Each range reads the table again, hence the limit.
    """
    user = F.col("user_id")
    n = min(most, txns.where(user.isNotNull()).count() // rows)
    cuts = txns.agg(F.percentile_approx(user, [i / n for i in range(1, n)], 1000)).first()[0] if n > 1 else []
    cuts = sorted(set(cuts or []))
    if not cuts:
        return [txns.where(user.isNotNull())]
    return [txns.where(user <= cuts[0]), *[txns.where((user > a) & (user <= b)) for a, b in zip(cuts, cuts[1:])], txns.where(user > cuts[-1])]


def feature_table(
    txns: DataFrame,
    mcc_encoding: DataFrame,
    cold_start: DataFrame | None = None,
    params: FeatureParams = FEATURES,
    places: bool = True,
) -> DataFrame:
    """All 38 model features per transaction, plus keys, context and label.

    With ``cold_start`` given, missing history features are filled. The rows are shuffled once, to their user and
    time slice, where all look-back features are computed. Without ``places``, the columns that tell where a
    transaction was made serve the first-seen flags only, and neither travel along nor are returned.
    """
    user, card = LEVEL_KEYS["user"], LEVEL_KEYS["card"]
    longest = max(params.cross_card_window_us, *_all_windows(params).values())
    slice_us = max(longest, DEFAULT_SLICE_US)
    firsts = _first_uses(txns, slice_us)
    if not places:
        txns = txns.drop(*PLACE_COLUMNS)
    rows = beside_history(txns, card, "timestamp", ID, ["amount"], longest, slice_us, bits=firsts)
    rows = add_distinct(_framed(rows, "card", params), user, "card", ID, params.cross_card_window_us, CARDS_USED)
    rows = _framed(rows, "user", params)
    gap = F.when(F.col("card_prev_us").isNull(), F.lit(-1.0)).otherwise(
        (F.col("_t") - F.col("card_prev_us")).cast("double") / 60_000_000.0)
    out = own_rows(rows, txns.columns, *_frame_columns("card", params), *_frame_columns("user", params), *_first_use_flags(),
                   F.col(CARDS_USED), gap.alias("minutes_since_last_txn")).dropna(subset=card)
    out = temporal_features(out).withColumn("is_online", F.coalesce(F.col("use_chip") == "online", F.lit(False)).cast("tinyint"))
    out = apply_mcc_frequency(out, mcc_encoding)
    out = zscore_columns(out, params)
    derived = {"is_refund": F.col("amount") < 0, "is_high_value": F.col("amount") >= params.high_value_amount}
    derived.update({n: F.col("errors").contains(t) for n, t in ERROR_FLAG_PATTERNS.items()})
    for name, expr in derived.items():
        if name not in out.columns:
            out = out.withColumn(name, flag(expr))
    for flag_col in ("is_refund", "is_high_value", "error_bad_cvv", "error_bad_expiration",
                     "error_bad_card", "error_bad_pin", "is_fraud"):
        if flag_col in out.columns:
            out = out.withColumn(flag_col, F.col(flag_col).cast("tinyint"))
    if cold_start is not None:
        out = apply_cold_start(out, cold_start)
    return out
