"""Quality and cost metrics of fraud scores.

Operators take a scored DataFrame with ``transaction_id``, ``label`` (0/1),
``score`` and ``amount``, not a model, so stored scores and fresh model
output are evaluated the same way. A row is flagged when
``score >= threshold``.

Curves are built from one row per distinct score (a map-side combined
aggregate), and their running totals come from quantile-bucketed windows,
so no step moves all scores into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import round_half_up, safe_ratio
from ledgerlens.functions.ordering import global_running_sums
from ledgerlens.functions.quantiles import exact_percentiles, value_counts
from ledgerlens.params import COSTS, PERIODS, Period
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.tables import in_years

METRICS = [
    "precision", "recall", "f1", "fpr", "roc_auc", "pr_auc", "recall_at_0_1_fpr",
    "recall_at_1_fpr", "precision_at_1000", "precision_at_5000", "precision_at_10000",
]
TOP_K = (1000, 5000, 10000)


def materialized_scores(predictions: DataFrame, txns: DataFrame, period: Period | None = None,
                        version: str = "v1") -> DataFrame:
    """:func:`latest_scores` written once to the checkpoint folder.

    Metric jobs read the scored rows several times (counts, curve cut points,
    curve totals, top-k); the checkpoint keeps the join from being recomputed
    for each and cuts the lineage.
    """
    checkpoint_root(predictions.sparkSession)
    return latest_scores(predictions, txns, period, version).checkpoint(eager=True)


def latest_scores(predictions: DataFrame, txns: DataFrame, period: Period | None = None,
                  version: str = "v1") -> DataFrame:
    """Stored scores of one model version joined to their transactions.

    One row per transaction: the latest ``predicted_at`` (ties: highest
    probability) among its predictions that carry a probability; an unknown
    prediction time ranks below every known one. Columns: transaction_id,
    timestamp, amount, label, score.
    """
    preds = predictions.where((F.col("model_version") == version) & F.col("fraud_probability").isNotNull())
    latest = preds.groupBy("transaction_id").agg(
        F.max_by(F.col("fraud_probability"), F.struct("predicted_at", "fraud_probability")).alias("score")
    )
    rows = txns.where(in_years("timestamp", period)) if period else txns
    rows = rows.select("transaction_id", "timestamp", "amount",
                       F.col("is_fraud").cast("int").alias("label"))
    return rows.join(latest, "transaction_id")


def confusion_metrics(scored: DataFrame, threshold: float = COSTS.default_threshold) -> DataFrame:
    """tp, fp, tn, fn, precision, recall, F1 and FPR (5 places; 0 on a zero denominator)."""
    flagged = F.col("score") >= F.lit(threshold)
    pos = F.col("label") == 1
    counts = scored.agg(
        F.count_if(flagged & pos).alias("tp"),
        F.count_if(flagged & ~pos).alias("fp"),
        F.count_if(~flagged & ~pos).alias("tn"),
        F.count_if(~flagged & pos).alias("fn"),
    )
    return counts.select("tp", "fp", "tn", "fn", *_rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")))


def _rates(tp, fp, tn, fn, places: int = 5):
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(2 * precision * recall, precision + recall)
    fpr = safe_ratio(fp, fp + tn)
    return [round_half_up(precision, places).alias("precision"), round_half_up(recall, places).alias("recall"),
            round_half_up(f1, places).alias("f1"), round_half_up(fpr, places).alias("fpr")]


def curve_points(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """One row per distinct score (per group), descending: cumulative tp and fp of ``score >= s``.

    Columns: groups, score, pos, neg (at this score), tp, fp, P, N (class totals).
    ``groups`` are for a handful of groups (e.g. blend weights).
    """
    keys = list(groups or [])
    per_score = scored.groupBy(*keys, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"),
    )
    cum = global_running_sums(
        per_score, -F.col("score"), [F.desc("score")],
        {"tp": F.col("pos"), "fp": F.col("neg")}, partition_by=keys,
    )
    totals = per_score.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if keys:
        return cum.join(F.broadcast(totals), keys)
    return cum.crossJoin(F.broadcast(totals))


def roc_curve_auc(scored: DataFrame) -> DataFrame:
    """TPR and FPR per distinct score and the trapezoid area under the curve."""
    pts = curve_points(scored)
    tpr = safe_ratio(F.col("tp"), F.col("P"))
    fpr = safe_ratio(F.col("fp"), F.col("N"))
    # Area of the segment from the previous point (tp - pos, fp - neg) to this one.
    seg = safe_ratio(F.col("neg"), F.col("N")) * safe_ratio(2 * F.col("tp") - F.col("pos"), 2 * F.col("P"))
    area = pts.agg(F.coalesce(F.sum(seg), F.lit(0.0)).alias("_auc"), F.first("P").alias("_P"),
                   F.first("N").alias("_N"))
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_auc")).otherwise(F.lit(0.0))
    return pts.crossJoin(F.broadcast(area)).select(
        "score", tpr.alias("tpr"), fpr.alias("fpr"), auc.alias("roc_auc")
    )


def pr_curve_ap(scored: DataFrame) -> DataFrame:
    """Precision and recall per distinct score, average precision and base rate."""
    pts = curve_points(scored)
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("P"))
    step = safe_ratio(F.col("pos"), F.col("P")) * precision
    ap = pts.agg(F.coalesce(F.sum(step), F.lit(0.0)).alias("average_precision"),
                 safe_ratio(F.first("P"), F.first("P") + F.first("N")).alias("base_rate"))
    return pts.crossJoin(F.broadcast(ap)).select(
        "score", precision.alias("precision"), recall.alias("recall"), "average_precision", "base_rate"
    )


def curve_summary(scored: DataFrame, fpr_caps=(0.001, 0.01), groups: list[str] | None = None) -> DataFrame:
    """One row (per group): roc_auc, pr_auc and the highest recall within each FPR cap."""
    keys = list(groups or [])
    pts = curve_points(scored, keys)
    tpr = safe_ratio(F.col("tp"), F.col("P"))
    fpr = safe_ratio(F.col("fp"), F.col("N"))
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    seg = safe_ratio(F.col("neg"), F.col("N")) * safe_ratio(2 * F.col("tp") - F.col("pos"), 2 * F.col("P"))
    step = safe_ratio(F.col("pos"), F.col("P")) * precision
    agg = pts.groupBy(*keys).agg(
        F.coalesce(F.sum(seg), F.lit(0.0)).alias("_roc"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("_ap"),
        F.first("P").alias("_P"), F.first("N").alias("_N"),
        *[F.coalesce(F.max(F.when(fpr <= cap, tpr)), F.lit(0.0)).alias(f"_r{i}")
          for i, cap in enumerate(fpr_caps)],
    )
    both = (F.col("_P") > 0) & (F.col("_N") > 0)
    return agg.select(
        *keys,
        F.when(both, F.col("_roc")).otherwise(0.0).alias("roc_auc"),
        F.when(both, F.col("_ap")).otherwise(0.0).alias("pr_auc"),
        F.col("_r0").alias("recall_at_0_1_fpr"),
        F.col("_r1").alias("recall_at_1_fpr"),
    )


def recall_at_fpr(scored: DataFrame) -> DataFrame:
    s = curve_summary(scored)
    return s.select(round_half_up("recall_at_0_1_fpr", 5).alias("recall_at_0_1_fpr"),
                    round_half_up("recall_at_1_fpr", 5).alias("recall_at_1_fpr"))


def precision_at_k(scored: DataFrame, ks=TOP_K) -> DataFrame:
    """Fraud share of the k highest scores (ties by id); 0 when k exceeds the rows.

    The counts per score tell at which score rank k lies and how many frauds score higher. Single rows are read
    only where frauds and other rows tie at that score and not all of them rank within k.
    """
    points = curve_points(scored).select("score", "pos", "neg", "tp", (F.col("tp") + F.col("fp") - F.col("pos") - F.col("neg")).alias("above"))
    k = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    # One row for each k at most.
    cuts = points.select("*", k).where((F.col("above") < F.col("k")) & (F.col("above") + F.col("pos") + F.col("neg") >= F.col("k"))).collect()
    hits = dict.fromkeys(ks, 0)
    for cut in cuts:
        room = cut["k"] - cut["above"]
        if room == cut["pos"] + cut["neg"] or not cut["pos"]:
            tied = cut["pos"]
        elif not cut["neg"]:
            tied = room
        else:
            first = scored.where(F.col("score") == cut["score"]).orderBy("transaction_id").limit(room)
            tied = first.where(F.col("label") == 1).count()
        hits[cut["k"]] = cut["tp"] - cut["pos"] + tied
    found = scored.sparkSession.createDataFrame(list(hits.items()), "k int, hits long")
    return found.select("k", round_half_up(F.col("hits") / F.col("k"), 5).alias("precision"))


def evaluation_metrics(scored: DataFrame, threshold: float = COSTS.default_threshold) -> DataFrame:
    """The eleven metrics in one row, with rows and frauds, rounded to 5 places."""
    conf = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("frauds"),
        F.count_if((F.col("score") >= threshold) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("score") >= threshold) & (F.col("label") != 1)).alias("fp"),
        F.count_if((F.col("score") < threshold) & (F.col("label") != 1)).alias("tn"),
        F.count_if((F.col("score") < threshold) & (F.col("label") == 1)).alias("fn"),
    )
    rates = conf.select("rows", "frauds", *_rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")))
    curves = curve_summary(scored).select(*[round_half_up(c, 5).alias(c) for c in
                                            ("roc_auc", "pr_auc", "recall_at_0_1_fpr", "recall_at_1_fpr")])
    pak = precision_at_k(scored).agg(*[
        F.max(F.when(F.col("k") == k, F.col("precision"))).alias(f"precision_at_{k}") for k in TOP_K
    ])
    return rates.crossJoin(curves).crossJoin(pak)


def evaluation_report(predictions: DataFrame, txns: DataFrame, version: str = "v1",
                      threshold: float = COSTS.default_threshold) -> DataFrame:
    """One row per split (val, test) of the stored scores of ``version``."""
    p = PERIODS[version]
    parts = []
    for split, period in (("val", p.val), ("test", p.test)):
        scored = materialized_scores(predictions, txns, period, version)
        parts.append(evaluation_metrics(scored, threshold).select(F.lit(split).alias("split"), "*"))
    return parts[0].unionByName(parts[1])


def compare_metrics(report: DataFrame) -> DataFrame:
    """One row per metric: val, test and test - val (5 places)."""
    long = report.select("split", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS
    ])).alias("m")).select("split", "m.*")
    wide = long.groupBy("metric").agg(
        F.max(F.when(F.col("split") == "val", F.col("value"))).alias("val"),
        F.max(F.when(F.col("split") == "test", F.col("value"))).alias("test"),
    )
    return wide.select("metric", "val", "test", round_half_up(F.col("test") - F.col("val"), 5).alias("difference"))


def financial_impact(scored: DataFrame, threshold: float = COSTS.default_threshold,
                     false_alarm_cost: float = COSTS.false_alarm_cost) -> DataFrame:
    flagged = F.col("score") >= threshold
    pos = F.col("label") == 1
    agg = scored.agg(
        F.count_if(flagged & pos).alias("fraud_caught"),
        F.count_if(~flagged & pos).alias("fraud_missed"),
        F.count_if(flagged & ~pos).alias("false_alarms"),
        F.coalesce(F.sum(F.when(~flagged & pos, F.col("amount").cast("decimal(18,2)"))),
                   F.lit(0).cast("decimal(28,2)")).alias("_missed"),
    )
    missed = F.col("_missed").cast("double")
    cost = F.col("false_alarms") * F.lit(false_alarm_cost)
    return agg.select(
        "fraud_caught", "fraud_missed", "false_alarms",
        round_half_up(missed, 2).alias("missed_amount"),
        round_half_up(cost, 2).alias("false_alarm_cost"),
        round_half_up(missed + cost, 2).alias("total_loss"),
    )


def threshold_grid(lo: int = 10, hi: int = 98) -> list[float]:
    return [i / 100 for i in range(lo, hi + 1)]


def threshold_sweep(scored: DataFrame, lo: int = 10, hi: int = 98,
                    false_alarm_cost: float = COSTS.false_alarm_cost) -> DataFrame:
    """Loss, error counts and rates at each threshold i/100 for i = lo..hi.

    Rows are first bucketed by the highest grid threshold they pass (one
    aggregate, at most ``hi - lo + 2`` groups); the grid then combines the
    bucket totals, so the rows × thresholds product is never formed.
    """
    s = F.col("score")
    i0 = F.floor(s * 100).cast("int")
    idx = (F.when(s >= (i0 + 1) / F.lit(100.0), i0 + 1).when(s < i0 / F.lit(100.0), i0 - 1).otherwise(i0))
    idx = F.least(F.greatest(idx, F.lit(lo - 1)), F.lit(hi))
    buckets = scored.groupBy(idx.alias("_b")).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"),
        F.sum(F.when(F.col("label") == 1, F.col("amount").cast("decimal(18,2)"))).alias("pos_amt"),
    )
    grid = scored.sparkSession.createDataFrame([(i,) for i in range(lo, hi + 1)], "i int")
    # Both sides are bounded by the grid size (at most 90 rows each).
    pairs = grid.crossJoin(F.broadcast(buckets))
    flagged = F.col("_b") >= F.col("i")
    agg = pairs.groupBy("i").agg(
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(flagged, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~flagged, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(~flagged, F.col("pos")).otherwise(0)).alias("fn"),
        F.coalesce(F.sum(F.when(~flagged, F.col("pos_amt"))), F.lit(0).cast("decimal(28,2)")).alias("_fn_amt"),
    )
    full = grid.join(agg, "i", "left").na.fill(0, ["tp", "fp", "tn", "fn"])
    fn_loss = F.coalesce(F.col("_fn_amt").cast("double"), F.lit(0.0))
    fp_loss = F.col("fp") * F.lit(false_alarm_cost)
    return full.select(
        (F.col("i") / F.lit(100.0)).alias("threshold"),
        round_half_up(fn_loss + fp_loss, 2).alias("total_loss"),
        round_half_up(fn_loss, 2).alias("fn_loss"),
        round_half_up(fp_loss, 2).alias("fp_loss"),
        F.col("fn").cast("bigint").alias("fn_count"),
        F.col("fp").cast("bigint").alias("fp_count"),
        *_rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")),
    )


def select_threshold(sweep: DataFrame, recall_floor: float = COSTS.recall_floor) -> DataFrame:
    """Least total loss among thresholds meeting the recall floor, else least overall."""
    rows = sweep.withColumn("feasible", F.col("recall") >= recall_floor)
    best = rows.orderBy(F.desc("feasible"), F.asc("total_loss"), F.asc("threshold")).limit(1)
    return best.select("threshold", "total_loss", "fn_loss", "fp_loss", "fn_count", "fp_count",
                       "recall", "precision", "feasible")


def calibrate_risk_tiers(val_scored: DataFrame, chosen: DataFrame,
                         percentiles=(0.90, 0.95, 0.99)) -> DataFrame:
    """Tier lower bounds: 0, score percentiles (3 places, capped at critical), critical threshold."""
    exact = exact_percentiles(value_counts(val_scored, "score"), list(percentiles))
    pct = exact.agg(F.array(*[F.max(F.when(F.col("p") == p, F.col("value"))) for p in percentiles]).alias("_p"))
    both = pct.crossJoin(chosen.select(F.col("threshold").alias("_crit")))
    names = ["low", "medium", "high"]
    entries = [F.struct(F.lit("minimal").alias("risk_tier"), F.lit(0).alias("tier_rank"),
                        F.lit(0.0).alias("lower_bound"))]
    for i, name in enumerate(names):
        bound = F.least(round_half_up(F.col("_p")[i], 3), F.col("_crit"))
        entries.append(F.struct(F.lit(name).alias("risk_tier"), F.lit(i + 1).alias("tier_rank"),
                                bound.alias("lower_bound")))
    entries.append(F.struct(F.lit("critical").alias("risk_tier"), F.lit(4).alias("tier_rank"),
                            F.col("_crit").alias("lower_bound")))
    return both.select(F.explode(F.array(*entries)).alias("t")).select(
        "t.risk_tier", F.col("t.tier_rank").cast("int").alias("tier_rank"), "t.lower_bound"
    )


def approx_score_percentiles(val_scored: DataFrame, qs=(0.90, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch): rank error at most n / accuracy."""
    agg = val_scored.agg(F.percentile_approx("score", list(qs), accuracy).alias("_v"))
    return agg.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value")
    )).alias("z")).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))
