"""Risk policy: tiers, exposure, alerts, and KPIs of the prediction log.

A policy version has five tiers with lower bounds, severity weights and an
alert threshold. It is a fixed, ten-row table, so it is folded into one
broadcast row (a sorted array of tiers) and applied with array functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import half_month, round_half_up, safe_ratio, tier_rank


def policy_row(policies: DataFrame, version: str = "v1") -> DataFrame:
    """One row: ``_tiers`` (array of tier structs sorted by rank) and ``_alert_at``."""
    rows = policies.where(F.col("model_version") == version)
    return rows.agg(
        F.sort_array(F.collect_set(F.struct(
            F.col("tier_rank").cast("int").alias("rank"),
            F.col("lower_bound").alias("lower_bound"),
            F.col("risk_tier").alias("tier"),
            F.col("severity_weight").alias("weight"),
        ))).alias("_tiers"),
        F.max("alert_threshold").alias("_alert_at"),
    )


def tier_of(score: Column) -> Column:
    """Tier struct of highest rank whose lower bound is <= score.

    A score below every bound takes the lowest tier; a null score gives null.
    Needs the ``_tiers`` column of :func:`policy_row`.
    """
    reached = F.array_max(F.filter("_tiers", lambda t: t["lower_bound"] <= score))
    return F.when(score.isNotNull(), F.coalesce(reached, F.col("_tiers")[0]))


def with_policy(df: DataFrame, policies: DataFrame, version: str = "v1") -> DataFrame:
    """Attach the policy row (broadcast; the policy has five tiers per version)."""
    return df.crossJoin(F.broadcast(policy_row(policies, version)))


def apply_policy(df: DataFrame, policies: DataFrame, version: str = "v1",
                 score: str = "score", amount: str = "amount") -> DataFrame:
    """Add risk_tier, expected_exposure (2 places) and is_alert from the raw score."""
    s = F.col(score)
    joined = with_policy(df, policies, version).withColumn("_t", tier_of(s))
    return joined.select(
        *df.columns,
        F.col("_t.tier").alias("risk_tier"),
        round_half_up(s * F.col(amount) * F.col("_t.weight"), 2).alias("expected_exposure"),
        (s >= F.col("_alert_at")).alias("is_alert"),
    )


def retier_predictions(predictions: DataFrame, policies: DataFrame, version: str = "v1") -> DataFrame:
    """Each logged prediction with its stored tier and the tier under ``version``'s bounds."""
    joined = with_policy(predictions, policies, version)
    return joined.select(
        "transaction_id", "predicted_at", "fraud_probability",
        F.col("risk_tier").alias("stored_tier"),
        tier_of(F.col("fraud_probability")).getField("tier").alias("tier"),
    )


def severity_weights(policies: DataFrame) -> DataFrame:
    """Tier name → severity weight (equal across versions); a handful of rows."""
    return policies.groupBy("risk_tier").agg(F.max("severity_weight").alias("weight"))


def expected_exposure(predictions: DataFrame, txns: DataFrame, stored_inputs: DataFrame,
                      policies: DataFrame) -> DataFrame:
    """probability × amount × the stored tier's weight (unknown tier weighs 1.0).

    The amount comes from the transaction of the same id, else the stored
    request input. Transactions and inputs are unique on the id, so both
    lookups are plain left joins; the weights table has one row per tier.
    """
    amounts = txns.select("transaction_id", F.col("amount").alias("_txn_amount"))
    inputs = stored_inputs.select("transaction_id", F.col("amount").alias("_input_amount"))
    weights = severity_weights(policies)
    joined = (
        predictions.join(amounts, "transaction_id", "left")
        .join(inputs, "transaction_id", "left")
        .join(F.broadcast(weights), "risk_tier", "left")
    )
    amount = F.coalesce("_txn_amount", "_input_amount")
    weight = F.coalesce(F.col("weight"), F.lit(1.0))
    return joined.select(
        "transaction_id", "predicted_at", amount.alias("amount"),
        round_half_up(F.col("fraud_probability") * amount * weight, 2).alias("exposure"),
    )


def prediction_kpis(predictions: DataFrame) -> DataFrame:
    """Totals, alert rate (%), mean probability, exposure and non-zero latency."""
    latency = F.when(F.col("inference_latency") != 0, F.col("inference_latency"))
    agg = predictions.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.count_if(F.col("is_alert")).alias("total_alerts"),
        F.avg("fraud_probability").alias("_p"),
        F.avg("expected_exposure").alias("_e"),
        F.avg(latency).alias("_l"),
    )
    return agg.select(
        "total_predictions", "total_alerts",
        round_half_up(safe_ratio(F.col("total_alerts") * 100, F.col("total_predictions")), 4).alias("alert_rate"),
        round_half_up(F.coalesce("_p", F.lit(0.0)), 6).alias("avg_fraud_prob"),
        round_half_up(F.coalesce("_e", F.lit(0.0)), 2).alias("avg_exposure"),
        round_half_up(F.coalesce("_l", F.lit(0.0)), 2).alias("avg_latency_ms"),
    )


def risk_tier_distribution(predictions: DataFrame) -> DataFrame:
    counts = predictions.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("risk_tier", "count", tier_rank(F.col("risk_tier")).alias("severity"))


def alerts_over_time(predictions: DataFrame) -> DataFrame:
    """Totals, alerts and alert rate per half month of prediction time."""
    agg = predictions.groupBy(half_month(F.col("predicted_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_alert")).alias("alerts")
    )
    return agg.withColumn("alert_rate", round_half_up(safe_ratio(F.col("alerts") * 100, F.col("total")), 4))


def performance_summary(predictions: DataFrame) -> DataFrame:
    """Predictions, alerts, alert rate and mean non-zero latency per version and month."""
    latency = F.when(F.col("inference_latency") != 0, F.col("inference_latency"))
    agg = predictions.groupBy(
        "model_version", F.trunc(F.col("predicted_at").cast("date"), "month").alias("period")
    ).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("is_alert")).alias("alerts"),
        F.avg(latency).alias("_l"),
    )
    return agg.select(
        "model_version", "period", "predictions", "alerts",
        round_half_up(safe_ratio(F.col("alerts") * 100, F.col("predictions")), 4).alias("alert_rate"),
        round_half_up(F.coalesce("_l", F.lit(0.0)), 2).alias("avg_latency_ms"),
    )


def kpi_counts(predictions: DataFrame) -> DataFrame:
    """Predictions and alerts per (half month, tier); the streaming KPI state."""
    return predictions.groupBy(
        half_month(F.col("predicted_at")).alias("period"), "risk_tier"
    ).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("is_alert")).alias("alerts"),
    )


ROUNDING = 5e-7
"""How far a logged score can be from the one that its tier and alert came from."""

CHECKS = ("transaction", "probability", "tier", "alert", "exposure")


def checked_predictions(predictions: DataFrame, txns: DataFrame, stored_inputs: DataFrame, policies: DataFrame) -> DataFrame:
    """Each logged prediction with the checks that apply to it (``checked``) and those that it fails (``failed``).

    transaction: the id is known, for ids of transactions and of stored requests. probability: it lies in [0, 1]. For rows that pass
    this and whose version has a policy also tier, alert and, with a known amount, exposure. A null in the checked column fails.
    """
    versions = [r["model_version"] for r in policies.select("model_version").distinct().collect()]
    # One row per policy version.
    rules = reduce(DataFrame.unionAll, [policy_row(policies, v).withColumn("model_version", F.lit(v)) for v in versions])
    known = txns.select("transaction_id", F.col("amount").alias("_txn_amount"), F.lit(True).alias("_txn"))
    inputs = stored_inputs.select("transaction_id", F.col("amount").alias("_input_amount"), F.lit(True).alias("_input"))
    rows = (predictions.join(known, "transaction_id", "left").join(inputs, "transaction_id", "left")
            .join(F.broadcast(rules), "model_version", "left").join(F.broadcast(severity_weights(policies)), "risk_tier", "left"))
    tid, p = F.col("transaction_id"), F.col("fraud_probability")
    amount = F.coalesce("_txn_amount", "_input_amount")
    exposure = round_half_up(p * amount * F.coalesce("weight", F.lit(1.0)), 2)
    valid = F.coalesce(p.between(0, 1), F.lit(False))
    governed = valid & F.col("_tiers").isNotNull()
    of_request = tid.startswith("USER_") | tid.startswith("DEMO_")
    low, high = p - ROUNDING, p + ROUNDING
    checks = {
        "transaction": (tid.startswith("TXN_") | of_request, F.when(of_request, F.col("_input")).otherwise(F.col("_txn"))),
        "probability": (F.lit(True), valid),
        "tier": (governed, F.col("risk_tier").isin(tier_of(low)["tier"], tier_of(high)["tier"])),
        "alert": (governed, F.col("is_alert").isin(low >= F.col("_alert_at"), high >= F.col("_alert_at"))),
        "exposure": (governed & amount.isNotNull(), F.abs(F.col("expected_exposure") - exposure) <= 0.015 + 1e-6 * F.abs(amount)),
    }
    checked = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, (applies, _) in checks.items()]))
    failed = F.array_compact(F.array(*[F.when(applies & ~F.coalesce(passes, F.lit(False)), F.lit(name)) for name, (applies, passes) in checks.items()]))
    return rows.select(*[F.col(c) for c in predictions.columns], checked.alias("checked"), failed.alias("failed"))


def check_totals(checked: DataFrame) -> DataFrame:
    """Per model version and check: how many predictions it applied to, and how many failed it."""
    totals = checked.groupBy("model_version").agg(F.array(*[F.struct(
        F.lit(name).alias("check_name"), F.count_if(F.array_contains("checked", F.lit(name))).alias("checked"),
        F.count_if(F.array_contains("failed", F.lit(name))).alias("failed")) for name in CHECKS]).alias("_c"))
    return totals.select("model_version", F.inline("_c"))
