"""Distribution drift between a baseline period and a current period.

Each monitored column is compared on its two empirical distributions:

* more than 5 distinct values (both sides together): the 1-Wasserstein
  distance divided by ``max(baseline population deviation, 0.001)``;
* otherwise the Jensen-Shannon distance (natural log) of the value shares;
* always the Kolmogorov-Smirnov statistic (largest ECDF gap).

A column drifts when its statistic is at least 0.1. Any number of current
periods is compared in one pass: one grouped count per (column, value) with a
count for every period, stored because it is read again, then ECDF running totals per column from
quantile-bucketed windows, then one aggregate per column; the W1 integral
uses only row-local terms, ``sum_j v_j * (D_{j-1} - D_j)`` with
``D = |F_base - F_current|``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import global_running_sums
from ledgerlens.params import DRIFT_YEAR, FIT_PERIOD, Period
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.tables import in_years

DRIFT_THRESHOLD = 0.1
DATASET_SHARE = 0.2


def monitored_columns() -> dict[str, Column]:
    """The monitored columns as numeric expressions over the transaction table."""
    chip = F.col("use_chip")
    return {
        "amount": F.col("amount").cast("double"),
        "hour": F.hour("timestamp").cast("double"),
        "mcc": F.col("mcc").cast("double"),
        "is_online": F.when(chip.isNull(), None).otherwise(F.when(chip == "online", 1.0).otherwise(0.0)),
        "is_chip": F.when(chip.isNull(), None).otherwise(F.when(chip == "chip", 1.0).otherwise(0.0)),
        "is_high_value": F.col("is_high_value").cast("double"),
    }


def value_counts(txns: DataFrame, baseline: Period, periods: list[Period], columns: dict[str, Column]) -> DataFrame:
    """(feature, value, nb, n0, n1, ...): how often each value occurs in the baseline and in every period; nulls left out."""
    used = in_years("timestamp", baseline)
    for period in periods:
        used = used | in_years("timestamp", period)
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), c.alias("value")) for n, c in columns.items()])
    rows = txns.where(used).select("timestamp", F.explode(pairs).alias("_p")).where(F.col("_p.value").isNotNull())
    return rows.groupBy("_p.feature", "_p.value").agg(
        F.count_if(in_years("timestamp", baseline)).alias("nb"),
        *[F.count_if(in_years("timestamp", p)).alias(f"n{i}") for i, p in enumerate(periods)])


def period_drift(counts: DataFrame, features: list[str], periods: int) -> DataFrame:
    """One row per period (its position) and feature: method, statistic, ks and drifted."""
    names = ["nb", *[f"n{i}" for i in range(periods)]]
    totals = counts.groupBy("feature").agg(
        *[F.sum(n).alias(f"tot_{n}") for n in names],
        *[F.count_if((F.col("nb") > 0) | (F.col(f"n{i}") > 0)).alias(f"distinct{i}") for i in range(periods)],
        F.try_divide(F.sum(F.col("nb") * F.col("value")), F.sum("nb")).alias("mb"))
    # One row per monitored column: bounded.
    per_value = counts.join(F.broadcast(totals), "feature")
    cum = global_running_sums(per_value, F.col("value"), [F.col("value")], {f"c_{n}": F.col(n) for n in names}, partition_by=["feature"])

    def share(n: str, total: str) -> Column:
        return F.try_divide(F.col(n), F.col(f"tot_{total}"))

    aggs = [F.sum(F.col("nb") * F.pow(F.col("value") - F.col("mb"), 2)).alias("_var")]
    for i in range(periods):
        n = f"n{i}"
        d_here = F.abs(share("c_nb", "nb") - share(f"c_{n}", n))
        d_before = F.abs(F.try_divide(F.col("c_nb") - F.col("nb"), F.col("tot_nb")) - F.try_divide(F.col(f"c_{n}") - F.col(n), F.col(f"tot_{n}")))
        p, q = share("nb", "nb"), share(n, n)
        m = (p + q) / 2
        js_term = (F.when(p > 0, p * F.log(p / m)).otherwise(0.0) + F.when(q > 0, q * F.log(q / m)).otherwise(0.0)) / 2
        aggs.append(F.struct(F.sum(F.col("value") * (d_before - d_here)).alias("w1"), F.max(d_here).alias("ks"), F.sum(js_term).alias("js")).alias(f"_s{i}"))
    stats = totals.join(cum.groupBy("feature").agg(*aggs), "feature").withColumn("_std", F.sqrt(F.greatest(F.try_divide("_var", "tot_nb"), F.lit(0.0))))
    rows = stats.select("feature", "_std", F.explode(F.array(*[F.struct(
        F.lit(i).alias("period"), F.col(f"distinct{i}").alias("distinct"), ((F.col("tot_nb") > 0) & (F.col(f"tot_n{i}") > 0)).alias("both"),
        F.col(f"_s{i}").alias("s")) for i in range(periods)])).alias("_p")).select("feature", "_std", "_p.*")
    grid = counts.sparkSession.createDataFrame([(i, f) for i in range(periods) for f in features], "period int, feature string")
    wasser = F.col("distinct") > 5
    statistic = F.when(F.col("both"), F.when(wasser, F.abs(F.col("s.w1")) / F.greatest(F.col("_std"), F.lit(0.001)))
                       .otherwise(F.sqrt(F.greatest(F.col("s.js"), F.lit(0.0)))))
    out = grid.join(rows, ["period", "feature"], "left").select(
        "period", "feature", F.when(wasser, F.lit("wasserstein")).otherwise(F.lit("jensenshannon")).alias("method"),
        statistic.alias("statistic"), F.when(F.col("both"), F.col("s.ks")).alias("ks"))
    return out.withColumn("drifted", F.coalesce(F.col("statistic") >= DRIFT_THRESHOLD, F.lit(False)))


def transaction_drift(txns: DataFrame, baseline: Period = FIT_PERIOD, periods: tuple[Period, ...] = (Period(DRIFT_YEAR, DRIFT_YEAR),)) -> DataFrame:
    """Drift of the monitored columns against the baseline, for each of ``periods`` (column ``period``: its position)."""
    cols = monitored_columns()
    checkpoint_root(txns.sparkSession)
    # The totals, the cut points of the values and the running sums all start from these counts.
    counts = value_counts(txns, baseline, list(periods), cols).checkpoint()
    return period_drift(counts, list(cols), len(periods))


def drift_summary(drift: DataFrame, share: float = DATASET_SHARE, by: tuple[str, ...] = ()) -> DataFrame:
    """Dataset verdict (for each group of ``by``): counts, share and names of drifted columns."""
    agg = drift.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count_if(F.col("drifted")).alias("n_drifted"),
        F.sort_array(F.collect_list(F.when(F.col("drifted"), F.col("feature")))).alias("drifted_features"),
    )
    share_col = F.coalesce(F.try_divide(F.col("n_drifted").cast("double"), F.col("n_features")), F.lit(0.0))
    return agg.select(
        *by, "n_features", "n_drifted", share_col.alias("share"), "drifted_features",
        (share_col >= share).alias("dataset_drift"), (F.col("n_drifted") >= 1).alias("drift_detected"),
    )


def drift_history(txns: DataFrame, baseline: Period = FIT_PERIOD) -> DataFrame:
    """The dataset verdict of every calendar year after the baseline up to the latest one in the table, with its row count.

    A year without rows has no drifted column.
    """
    latest = txns.agg(F.year(F.max("timestamp"))).first()[0] or baseline.end
    years = range(baseline.end + 1, latest + 1)
    names = "year int, period int"
    numbered = txns.sparkSession.createDataFrame([(y, i) for i, y in enumerate(years)], names)
    if not years:
        return numbered.select("year", F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast("long").alias("n_features"), F.lit(0).cast("long").alias("n_drifted"),
                               F.lit(0.0).alias("share"), F.array().cast("array<string>").alias("drifted_features"),
                               F.lit(False).alias("dataset_drift"), F.lit(False).alias("drift_detected"))
    summaries = drift_summary(transaction_drift(txns, baseline, tuple(Period(y, y) for y in years)), by=("period",))
    sizes = txns.where(in_years("timestamp", Period(years[0], latest))).groupBy(F.year("timestamp").alias("year")).agg(F.count(F.lit(1)).alias("n_rows"))
    return numbered.join(summaries, "period").join(sizes, "year", "left").select(
        "year", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), *[c for c in summaries.columns if c != "period"])
