"""Data-quality and exploration profiles over the full transaction table.

Each profile is one aggregate (or one grouped aggregate) so a single scan
serves all of its numbers; Spark combines partial aggregates on the map
side, so a hot user or value never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import quantiles
from ledgerlens.functions.exprs import round_half_up, safe_ratio
from ledgerlens.params import FIT_PERIOD, PERIODS, Period
from ledgerlens.sources.tables import in_years


def dataset_summary(txns: DataFrame) -> DataFrame:
    """Rows, time range, fraud and refund rates, users, card indexes and cards."""
    return txns.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        safe_ratio(F.count_if(F.col("is_fraud")), F.count(F.lit(1))).alias("fraud_rate"),
        safe_ratio(F.count_if(F.col("is_refund")), F.count(F.lit(1))).alias("refund_rate"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("card").alias("card_indexes"),
        F.count_distinct("user_id", "card").alias("cards"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage (4 places) per column; blanks are not null."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("nulls")) for c in df.columns
    ])
    return counts.select("_rows", F.explode(entries).alias("e")).select(
        F.col("e.column_name").alias("column_name"),
        F.col("e.nulls").alias("nulls"),
        round_half_up(safe_ratio(F.col("e.nulls") * 100, F.col("_rows")), 4).alias("pct"),
    )


def value_counts(txns: DataFrame, column: str = "merchant_state") -> DataFrame:
    """Count and share of each value (null included), most common first."""
    counts = txns.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    # The grouped table is one row per distinct value; its total is a small aggregate.
    total = txns.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select("value", "count", (F.col("count") / F.col("_total")).alias("share"))
        .orderBy(F.desc("count"), F.asc_nulls_first("value"))
    )


FLAG_TOTAL_COLUMNS = [
    "error_bad_cvv", "error_bad_expiration", "error_bad_card", "error_bad_pin",
    "is_high_value", "is_refund", "is_fraud",
]


def flag_totals(txns: DataFrame) -> DataFrame:
    return txns.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).cast("boolean")).alias(c) for c in FLAG_TOTAL_COLUMNS],
    )


def describe_numeric(txns: DataFrame, gaps: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, max of three subjects.

    ``gaps`` holds ``minutes_since_last_txn`` per transaction; -1 is left out.
    Quartiles are exact (linear interpolation between closest ranks), from
    distributed per-value counts rather than one buffer of all values.
    """
    subjects = ["amount", "refund_amount", "minutes_since_last_txn"]
    values = txns.select(F.lit("amount").alias("subject"), F.col("amount").cast("double").alias("v")).unionByName(
        txns.where(F.col("is_refund")).select(F.lit("refund_amount").alias("subject"),
                                              F.col("amount").cast("double").alias("v"))
    ).unionByName(
        gaps.where(F.col("minutes_since_last_txn") != -1).select(
            F.lit("minutes_since_last_txn").alias("subject"), F.col("minutes_since_last_txn").alias("v"))
    )
    counts = quantiles.value_counts(values, "v", ["subject"])
    means = counts.groupBy("subject").agg(
        F.sum("_c").alias("count"), (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.min("_v").alias("min"), F.max("_v").alias("max"),
    )
    # One row per subject: bounded.
    squares = F.sum(F.col("_c") * F.pow(F.col("_v") - F.col("mean"), 2))
    stats = counts.join(F.broadcast(means), "subject").groupBy("subject", *means.columns[1:]).agg(
        F.sqrt(F.try_divide(squares, F.col("count") - 1)).alias("std"))
    q = quantiles.exact_percentiles(counts, [0.25, 0.5, 0.75], ["subject"])
    quart = q.groupBy("subject").agg(*[
        F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))
    ])
    names = txns.sparkSession.createDataFrame([(s,) for s in subjects], "subject string")
    out = names.join(stats, "subject", "left").join(quart, "subject", "left")
    return out.select(
        "subject", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max",
    )


TEXT_COLUMNS = ["use_chip", "merchant_city", "merchant_state", "zip", "errors"]


def describe_categorical(txns: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Count, distinct count, most common value (ties: smallest) and its frequency; 0, 0 and nulls without values."""
    pairs = txns.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")).select("p.*")
    present = F.col("value").isNotNull()
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = per_value.groupBy("column_name").agg(
        F.sum(F.when(present, F.col("n")).otherwise(0)).alias("count"),
        F.count("value").alias("distinct"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value")))).alias("_top"),
    )
    names = txns.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), F.coalesce("distinct", F.lit(0)).alias("distinct"),
        F.col("_top.value").alias("top"), (-F.col("_top.neg_n")).alias("freq"),
    )


def class_balance(txns: DataFrame) -> DataFrame:
    agg = txns.agg(
        F.count_if(~F.col("is_fraud")).alias("non_fraud"),
        F.count_if(F.col("is_fraud")).alias("fraud"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "non_fraud", "fraud",
        safe_ratio(F.col("fraud"), F.col("_rows")).alias("fraud_share"),
        F.when(F.col("fraud") > 0, F.floor(F.col("non_fraud") / F.col("fraud")).cast("bigint")).alias("ratio"),
    )


def class_weight(txns: DataFrame, version: str, period: Period) -> DataFrame:
    """round(non-fraud / max(fraud, 1), 4) over the period's non-refund rows."""
    rows = txns.where(in_years("timestamp", period) & ~F.col("is_refund"))
    agg = rows.agg(
        F.count_if(~F.col("is_fraud")).alias("non_fraud"),
        F.count_if(F.col("is_fraud")).alias("fraud"),
    )
    return agg.select(
        F.lit(version).alias("model_version"), "non_fraud", "fraud",
        round_half_up(F.col("non_fraud") / F.greatest(F.col("fraud"), F.lit(1)), 4).alias("class_weight"),
    )


def class_weights(txns: DataFrame) -> DataFrame:
    return class_weight(txns, "v1", PERIODS["v1"].train).unionByName(
        class_weight(txns, "v2", PERIODS["v2"].train)
    )


CHANNELS = ["swipe", "chip", "online"]


def channel_mix_by_year(txns: DataFrame) -> DataFrame:
    """Share of each channel within each year, among rows with a channel."""
    rows = txns.where(F.col("use_chip").isNotNull()).select(
        F.year("timestamp").alias("year"), "use_chip"
    )
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("use_chip") == c).alias(f"_{c}") for c in CHANNELS],
    )
    return agg.select("year", *[(F.col(f"_{c}") / F.col("_n")).alias(c) for c in CHANNELS])


def fraud_rate_by(txns: DataFrame, column: str) -> DataFrame:
    agg = txns.groupBy(column).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_fraud")).alias("frauds")
    )
    return agg.withColumn("fraud_rate", round_half_up(F.col("frauds") / F.col("total"), 4))


def fraud_rate_by_channel(txns: DataFrame) -> DataFrame:
    return fraud_rate_by(txns.where(F.col("use_chip").isNotNull()), "use_chip")


def fraud_rate_by_error(txns: DataFrame) -> DataFrame:
    rows = txns.where(F.col("errors").isNotNull() & (F.col("errors") != "None"))
    return fraud_rate_by(rows, "errors").orderBy(F.desc("fraud_rate"), F.asc("errors"))


SIGNAL_COLUMNS = [
    "amount", "is_refund", "is_high_value", "error_bad_cvv", "error_bad_expiration",
    "error_bad_card", "error_bad_pin",
]


def fraud_signal(df: DataFrame, columns: list[str] = SIGNAL_COLUMNS, label: str = "is_fraud",
                 zscore_mode: bool = False) -> DataFrame:
    """Mean per class, whether the fraud mean is higher, and the multiplier (2 places)."""
    return signal_of_sums(class_sums(df, columns, label), columns, zscore_mode)


def class_sums(df: DataFrame, columns: list[str] = SIGNAL_COLUMNS, label: str = "is_fraud") -> DataFrame:
    """One row: for each column its sum and number of values among frauds (``f_``) and other rows (``l_``)."""
    is_fraud = F.col(label).cast("boolean")
    values = {f"{name}_{c}": F.when(of_class, F.col(c).cast("double")) for c in columns for name, of_class in (("f", is_fraud), ("l", ~is_fraud))}
    return df.agg(*[expr for name, v in values.items() for expr in (F.sum(v).alias(f"{name}_sum"), F.count(v).alias(f"{name}_n"))])


def signal_of_sums(sums: DataFrame, columns: list[str] = SIGNAL_COLUMNS, zscore_mode: bool = False) -> DataFrame:
    """The signal of a table from the :func:`class_sums` of its parts."""
    agg = sums.agg(*[F.try_divide(F.sum(f"{name}_{c}_sum"), F.sum(f"{name}_{c}_n")).alias(f"{name}_{c}") for c in columns for name in "fl"])
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"f_{c}").alias("fraud_mean"),
                 F.col(f"l_{c}").alias("legit_mean")) for c in columns
    ])).alias("r")).select("r.*")
    fm, lm = F.col("fraud_mean"), F.col("legit_mean")
    if zscore_mode:
        mult = round_half_up(fm - lm, 2)
    else:
        mult = round_half_up(fm / F.when(lm == 0, F.lit(0.0001)).otherwise(lm), 2)
    return rows.select("feature", "fraud_mean", "legit_mean", (fm > lm).alias("signal"),
                       mult.alias("multiplier"))


def signal_ranking(signal: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` features with multiplier > 1 and all at or below 1, ranked per side."""
    rows = signal.where(F.col("multiplier").isNotNull()).withColumn(
        "side", F.when(F.col("multiplier") > 1, "above").otherwise("below")
    )
    # ``signal`` has one row per feature column: a small, bounded input.
    w = Window.partitionBy("side").orderBy(F.desc("multiplier"), F.asc("feature"))
    ranked = rows.select(
        "side", F.row_number().over(w).cast("int").alias("rank"), "feature", "multiplier",
        F.count(F.lit(1)).over(Window.partitionBy("side")).alias("side_size"),
    )
    return ranked.where((F.col("side") == "below") | (F.col("rank") <= top))


def class_histogram(txns: DataFrame, column: str = "amount", bins: int = 50, clip: float | None = None) -> DataFrame:
    """Density histogram per class over each class's own range (``bins`` equal bins)."""
    return class_histograms(txns, [column], bins, clip).drop("feature")


def class_histograms(txns: DataFrame, columns: list[str], bins: int = 50, clip: float | None = None) -> DataFrame:
    """Density histogram per column (``feature``) and class over its own range, values beyond ±``clip`` moved to it.

    Nulls and -1, the mark of a missing value, are left out before clipping.
    """
    value = F.col("f.value")
    vals = txns.select(F.col("is_fraud").cast("boolean").alias("is_fraud"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("f")).where(value.isNotNull() & (value != -1) & F.col("is_fraud").isNotNull()).select(
        "is_fraud", "f.feature", (value if clip is None else F.greatest(F.lit(-clip), F.least(F.lit(clip), value))).alias("v"))
    ranges = vals.groupBy("feature", "is_fraud").agg(
        F.min("v").alias("lo0"), F.max("v").alias("hi0"), F.count(F.lit(1)).alias("n")
    ).select(
        "feature", "is_fraud", "n",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    # One row per column and class: broadcast is bounded.
    binned = vals.join(F.broadcast(ranges), ["feature", "is_fraud"]).select(
        "feature", "is_fraud",
        F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")), F.lit(bins - 1)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("feature", "is_fraud", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("feature", "is_fraud", "n", "lo", "width",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["feature", "is_fraud", "bin"], "left").select(
        "feature", "is_fraud", "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("width"))).alias("density"),
    )


def mcc_coverage(txns: DataFrame, period: Period = FIT_PERIOD, top: int = 5) -> DataFrame:
    """Most frequent training categories and rows whose category is unseen in training."""
    train = txns.where(in_years("timestamp", period))
    seen = train.where(F.col("mcc").isNotNull()).groupBy("mcc").agg(F.count(F.lit(1)).alias("n"))
    top_codes = seen.agg(
        F.slice(F.sort_array(F.collect_list(F.struct(-F.col("n"), F.col("mcc")))), 1, top).alias("_t")
    ).select(F.transform("_t", lambda s: s.getField("mcc").cast("smallint")).alias("top5"))
    # ``seen`` has one row per category code (bounded by the code range): safe to broadcast.
    later = txns.where(F.col("timestamp") >= F.lit(f"{period.end + 1}-01-01").cast("timestamp"))
    before = txns.where(F.col("timestamp") < F.lit(f"{period.start}-01-01").cast("timestamp"))
    outside = later.select("mcc", F.lit(True).alias("_after")).unionByName(
        before.select("mcc", F.lit(False).alias("_after"))
    )
    unseen = outside.join(F.broadcast(seen.select("mcc", F.lit(True).alias("_seen"))), "mcc", "left") \
        .where(F.col("_seen").isNull()) \
        .agg(F.count_if(F.col("_after")).alias("unseen_after"), F.count(F.lit(1)).alias("unseen_all"))
    return top_codes.crossJoin(unseen)


def feature_invariants(first_rows: DataFrame) -> DataFrame:
    """From features of each card's first row: cards, bad gaps, bad spend means."""
    return first_rows.agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("minutes_since_last_txn") != -1).alias("bad_gap"),
        F.count_if(F.col("card_spend_mean_30d").isNotNull() | F.col("card_spend_mean_365d").isNotNull())
        .alias("bad_mean"),
    )


def time_split(txns: DataFrame, version: str = "v1") -> DataFrame:
    """Rows, frauds and fraud rate of the version's train, val and test years."""
    p = PERIODS[version]
    splits = [("train", p.train), ("val", p.val), ("test", p.test)]
    agg = txns.agg(*[
        e for name, period in splits for e in (
            F.count_if(in_years("timestamp", period)).alias(f"r_{name}"),
            F.count_if(in_years("timestamp", period) & F.col("is_fraud")).alias(f"f_{name}"),
        )
    ])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(version).alias("version"), F.lit(name).alias("split"),
                 F.col(f"r_{name}").alias("rows"), F.col(f"f_{name}").alias("frauds"))
        for name, _ in splits
    ])).alias("s")).select("s.*").withColumn("fraud_rate", safe_ratio(F.col("frauds"), F.col("rows")))


def approx_distinct_counts(txns: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct users, cards, merchants and cities from mergeable HLL sketches.

    DataSketches HLL sketches are built per partition and merged, so no
    distinct set is ever shuffled. At small cardinality a sketch holds an
    exact coupon list (exact counts); with ``lg_config_k`` 16 the relative
    error of large counts stays well under 1%. Nulls are not counted.
    """
    def est(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))

    return txns.agg(
        est(F.col("user_id")).alias("users"),
        est(F.concat_ws(":", F.col("user_id").cast("string"), F.col("card").cast("string"))).alias("cards"),
        est(F.col("merchant_name")).alias("merchants"),
        est(F.col("merchant_city")).alias("cities"),
    )
