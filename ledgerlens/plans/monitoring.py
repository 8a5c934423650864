"""Monitoring jobs: prediction-log KPIs, alert views, re-tiering, drift and audit."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, drift, evaluation, investigation, lookups, scoring
from ledgerlens.operators import features as feat
from ledgerlens.operators.audit import append_events, events_from, read_events
from ledgerlens.plans.features import AMOUNT_ZSCORES_SQL, CARD_VELOCITY_SQL
from ledgerlens.params import FEATURES
from ledgerlens.session import checkpoint_root, new_work_dir
from ledgerlens.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def prediction_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.prediction_kpis(_t(spark, folder, "predictions"))


def risk_tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.risk_tier_distribution(_t(spark, folder, "predictions"))


def alerts_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.alerts_over_time(_t(spark, folder, "predictions"))


def performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per version and month; each summary row is also appended as an audit event."""
    checkpoint_root(spark)
    summary = scoring.performance_summary(_t(spark, folder, "predictions")).checkpoint()
    events = events_from(summary, "performance_summary",
                         ["model_version", F.col("period").cast("string").alias("period"), "predictions",
                          "alerts", "alert_rate", "avg_latency_ms"])
    append_events(events)
    return summary


def risk_tier(spark: SparkSession, folder: str, policy: str = "v1") -> DataFrame:
    return scoring.retier_predictions(_t(spark, folder, "predictions"), _t(spark, folder, "risk_policies"), policy)


def expected_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.expected_exposure(_t(spark, folder, "predictions"), _t(spark, folder, "card_txns"),
                                     _t(spark, folder, "scored_inputs"), _t(spark, folder, "risk_policies"))


def recent_alerts(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return lookups.recent_alerts(_t(spark, folder, "predictions"), _t(spark, folder, "card_txns"),
                                 _t(spark, folder, "scored_inputs"), n)


def alert_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's alerts grouped into cases that lie more than a day apart, with their total exposure."""
    return investigation.alert_cases(_t(spark, folder, "predictions"), _t(spark, folder, "card_txns"), _t(spark, folder, "scored_inputs"))


def compromise_points(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants by how many of the cards used there saw fraud within the next 30 days."""
    return investigation.compromise_points(_t(spark, folder, "card_txns"))


def lookup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    ids = lookups.alert_ids(_t(spark, folder, "predictions"))
    rows = lookups.lookup_transactions(ids, _t(spark, folder, "card_txns"))
    return rows.select("transaction_id", "user_id", "card", "timestamp", "amount", "merchant_name",
                       "merchant_city", "merchant_state", "mcc", "use_chip", "errors", "is_fraud")


def lookup_scored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    ids = lookups.alert_ids(_t(spark, folder, "predictions"))
    return lookups.lookup_scored_inputs(ids, _t(spark, folder, "scored_inputs"))


def top_exposure_alerts(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The largest expected losses under the v1 policy, with card velocity and z-score."""
    txns = _t(spark, folder, "card_txns")
    preds = _t(spark, folder, "predictions")
    latest = evaluation.latest_scores(preds, txns, None, "v1").select("transaction_id", "amount", "score")
    tiered = scoring.apply_policy(latest, _t(spark, folder, "risk_policies"), "v1")
    order = [F.desc("expected_exposure"), F.asc("transaction_id")]
    checkpoint_root(spark)
    best = tiered.drop("amount").orderBy(*order).limit(top).checkpoint()
    # A row's card features depend only on its own card's rows, so the feature
    # pass reads just the cards of the top rows (at most ``top`` cards, broadcast).
    cards = txns.join(F.broadcast(best), "transaction_id", "left_semi").select("user_id", "card").distinct()
    history = txns.join(F.broadcast(cards), ["user_id", "card"], "left_semi")
    windows = replace(FEATURES, velocity_windows={"1440min": FEATURES.velocity_windows["1440min"]},
                      spend_windows={"365d": FEATURES.spend_windows["365d"]})
    frames = feat.history_frames(history, "card", windows)
    z = feat.zscore_columns(history.select("transaction_id", "user_id", "card", "amount").join(frames, "transaction_id"), windows)
    # ``best`` holds at most ``top`` rows: broadcast and rank are bounded.
    enriched = z.join(F.broadcast(best), "transaction_id")
    return enriched.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "transaction_id", "user_id", "card", "amount", F.col("score").alias("fraud_probability"),
        "risk_tier", "expected_exposure", "card_txn_count_1440min", "card_amount_zscore_365d",
    )


def prediction_log_check(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions checked against transactions and policies; wrong rows are set aside with the checks that they fail."""
    path = new_work_dir(spark, "checked_log")
    scoring.checked_predictions(*(_t(spark, folder, t) for t in ("predictions", "card_txns", "scored_inputs", "risk_policies"))) \
        .write.parquet(f"{path}/predictions")
    checked = spark.read.parquet(f"{path}/predictions")
    checked.where(F.size("failed") > 0).drop("checked").write.parquet(f"{path}/wrong")
    return scoring.check_totals(checked)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    return drift.transaction_drift(_t(spark, folder, "card_txns")).drop("period")


def drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset drift verdict; the report and any detected drift are appended as audit events."""
    checkpoint_root(spark)
    summary = drift.drift_summary(feature_drift(spark, folder)).checkpoint()
    append_events(drift_events(summary))
    return summary


def drift_history(spark: SparkSession, folder: str) -> DataFrame:
    """The drift verdict of every year since training; each run adds its verdicts to the audit table."""
    checkpoint_root(spark)
    history = drift.drift_history(_t(spark, folder, "card_txns")).checkpoint()
    append_events(drift_events(history))
    return history


def drift_events(summary: DataFrame) -> DataFrame:
    """An event for every verdict, and another for every one with drift."""
    details = [c for c in ("year", "n_features", "n_drifted", "share", "drifted_features") if c in summary.columns]
    report = events_from(summary, "drift_report_generated", details)
    detected = events_from(summary.where(F.col("drift_detected")), "drift_detected", details)
    return report.unionByName(detected)


def audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows that a data load and a drift check append to the audit table, read back from it."""
    clean = cleaning.clean_transactions(read_table(spark, folder, "card_txn_raw"))
    loaded = events_from(clean.agg(F.count(F.lit(1)).alias("rows_loaded")), "data_load", ["rows_loaded"])
    checkpoint_root(spark)
    summary = drift.drift_summary(feature_drift(spark, folder)).checkpoint()
    run_id = append_events(loaded.unionByName(drift_events(summary)))
    return read_events(spark, run_id).select("event_type", "transaction_id", "details")


# Equivalent SQL (DuckDB) over views named after the tables.

PREDICTION_KPIS_SQL = """
SELECT count(*) AS total_predictions, count_if(is_alert) AS total_alerts,
  coalesce(round(100.0 * count_if(is_alert) / nullif(count(*), 0), 4), 0) AS alert_rate,
  coalesce(round(avg(fraud_probability), 6), 0) AS avg_fraud_prob,
  coalesce(round(avg(expected_exposure), 2), 0) AS avg_exposure,
  coalesce(round(avg(nullif(inference_latency, 0)), 2), 0) AS avg_latency_ms
FROM predictions
"""

RISK_TIER_DISTRIBUTION_SQL = """
SELECT risk_tier, count(*) AS count,
  CASE risk_tier WHEN 'minimal' THEN 0 WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3
                 WHEN 'critical' THEN 4 END AS severity
FROM predictions GROUP BY risk_tier
"""

_HALF_MONTH = ("CASE WHEN day(predicted_at) < 15 THEN date_trunc('month', predicted_at)::DATE "
               "ELSE date_trunc('month', predicted_at)::DATE + 14 END")

ALERTS_OVER_TIME_SQL = f"""
SELECT {_HALF_MONTH} AS month, count(*) AS total, count_if(is_alert) AS alerts,
  round(100.0 * count_if(is_alert) / count(*), 4) AS alert_rate
FROM predictions GROUP BY 1
"""

PERFORMANCE_SUMMARY_SQL = """
SELECT model_version, date_trunc('month', predicted_at)::DATE AS period, count(*) AS predictions,
  count_if(is_alert) AS alerts, round(100.0 * count_if(is_alert) / count(*), 4) AS alert_rate,
  coalesce(round(avg(nullif(inference_latency, 0)), 2), 0) AS avg_latency_ms
FROM predictions GROUP BY 1, 2
"""

RISK_TIER_SQL = """
SELECT transaction_id, predicted_at, fraud_probability, risk_tier AS stored_tier,
  CASE WHEN fraud_probability IS NULL THEN NULL
       ELSE coalesce((SELECT p.risk_tier FROM risk_policies p WHERE p.model_version = 'v1'
                      AND p.lower_bound <= pr.fraud_probability ORDER BY p.tier_rank DESC LIMIT 1), 'minimal') END AS tier
FROM predictions pr
"""

EXPECTED_EXPOSURE_SQL = """
WITH w AS (SELECT risk_tier, max(severity_weight) AS weight FROM risk_policies GROUP BY risk_tier)
SELECT p.transaction_id, p.predicted_at, coalesce(t.amount, s.amount) AS amount,
  round(p.fraud_probability * coalesce(t.amount, s.amount) * coalesce(w.weight, 1.0), 2) AS exposure
FROM predictions p LEFT JOIN card_txns t USING (transaction_id) LEFT JOIN scored_inputs s USING (transaction_id)
LEFT JOIN w ON w.risk_tier = p.risk_tier
"""

RECENT_ALERTS_SQL = """
WITH top AS (
  SELECT transaction_id, predicted_at, model_version, fraud_probability, risk_tier, expected_exposure,
    row_number() OVER (ORDER BY predicted_at DESC NULLS LAST, transaction_id, fraud_probability DESC)::INT AS rank
  FROM predictions WHERE is_alert
)
SELECT top.rank, top.transaction_id, top.predicted_at, top.model_version, top.fraud_probability, top.risk_tier,
  top.expected_exposure,
  CASE WHEN s.transaction_id IS NOT NULL AND (top.transaction_id LIKE 'USER\\_%' ESCAPE '\\'
       OR top.transaction_id LIKE 'DEMO\\_%' ESCAPE '\\') THEN s.user_id ELSE t.user_id END AS user_id,
  CASE WHEN s.transaction_id IS NOT NULL AND (top.transaction_id LIKE 'USER\\_%' ESCAPE '\\'
       OR top.transaction_id LIKE 'DEMO\\_%' ESCAPE '\\') THEN s.card ELSE t.card END AS card,
  CASE WHEN s.transaction_id IS NOT NULL AND (top.transaction_id LIKE 'USER\\_%' ESCAPE '\\'
       OR top.transaction_id LIKE 'DEMO\\_%' ESCAPE '\\') THEN s.amount ELSE t.amount END AS amount,
  CASE WHEN s.transaction_id IS NOT NULL AND (top.transaction_id LIKE 'USER\\_%' ESCAPE '\\'
       OR top.transaction_id LIKE 'DEMO\\_%' ESCAPE '\\') THEN s.merchant_city ELSE t.merchant_city END AS merchant_city,
  CASE WHEN s.transaction_id IS NOT NULL AND (top.transaction_id LIKE 'USER\\_%' ESCAPE '\\'
       OR top.transaction_id LIKE 'DEMO\\_%' ESCAPE '\\') THEN s.merchant_state ELSE t.merchant_state END
    AS merchant_state,
  CASE WHEN s.transaction_id IS NOT NULL AND (top.transaction_id LIKE 'USER\\_%' ESCAPE '\\'
       OR top.transaction_id LIKE 'DEMO\\_%' ESCAPE '\\') THEN s.use_chip ELSE t.use_chip END AS use_chip,
  CASE WHEN s.transaction_id IS NOT NULL AND (top.transaction_id LIKE 'USER\\_%' ESCAPE '\\'
       OR top.transaction_id LIKE 'DEMO\\_%' ESCAPE '\\') THEN s."timestamp" ELSE t."timestamp" END AS txn_timestamp
FROM top LEFT JOIN card_txns t USING (transaction_id) LEFT JOIN scored_inputs s USING (transaction_id)
WHERE top.rank <= 50
"""

ALERT_CASES_SQL = """
WITH a AS (
  SELECT transaction_id, coalesce(max(expected_exposure), 0) AS exposure FROM predictions WHERE is_alert GROUP BY transaction_id
), d AS (
  SELECT a.exposure, CASE WHEN s.transaction_id IS NULL THEN t.user_id ELSE s.user_id END AS user_id,
    CASE WHEN s.transaction_id IS NULL THEN t.card ELSE s.card END AS card,
    coalesce(CASE WHEN s.transaction_id IS NULL THEN t.amount ELSE s.amount END, 0) AS amount,
    CASE WHEN s.transaction_id IS NULL THEN t."timestamp" ELSE s."timestamp" END AS ts
  FROM a LEFT JOIN card_txns t USING (transaction_id)
  LEFT JOIN scored_inputs s ON s.transaction_id = a.transaction_id AND regexp_matches(a.transaction_id, '^(USER|DEMO)_')
), g AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 1440 MINUTE, true)::INT AS starts FROM d
  WHERE user_id IS NOT NULL AND card IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id, card ORDER BY ts)
), c AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id, card ORDER BY ts ROWS UNBOUNDED PRECEDING) AS place FROM g
)
SELECT user_id, card, min(ts) AS first_txn, max(ts) AS last_txn, count(*) AS alerts,
  round(sum(amount), 2) AS total_amount, round(sum(exposure), 2) AS total_exposure
FROM c GROUP BY user_id, card, place
"""

COMPROMISE_POINTS_SQL = """
WITH p AS (SELECT DISTINCT merchant_name, user_id, card, "timestamp" AS t FROM card_txns WHERE NOT is_fraud AND NOT is_refund),
f AS (SELECT DISTINCT user_id, card, "timestamp" AS t FROM card_txns WHERE is_fraud),
h AS (SELECT merchant_name, p.user_id, p.card, bool_or(coalesce(f.t <= p.t + INTERVAL 30 DAY, false)) AS hit
  FROM p ASOF LEFT JOIN f ON p.user_id = f.user_id AND p.card = f.card AND p.t < f.t GROUP BY ALL)
SELECT merchant_name, count(*) AS cards, count_if(hit) AS hit_cards, count_if(hit) / count(*) AS hit_share FROM h GROUP BY merchant_name
"""

LOOKUP_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id, card, "timestamp", amount, merchant_name, merchant_city, merchant_state, mcc,
  use_chip, errors, is_fraud
FROM card_txns WHERE transaction_id IN (SELECT transaction_id FROM predictions WHERE is_alert)
"""

LOOKUP_SCORED_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id, card, amount, merchant_city, merchant_state, use_chip, "timestamp"
FROM scored_inputs
WHERE transaction_id IN (SELECT transaction_id FROM predictions WHERE is_alert)
  AND (starts_with(transaction_id, 'USER_') OR starts_with(transaction_id, 'DEMO_'))
"""

FEATURE_DRIFT_SQL = """
WITH r AS (
  SELECT CASE WHEN year("timestamp") BETWEEN 1991 AND 2010 THEN 'reference'
              WHEN year("timestamp") = 2015 THEN 'current' END AS side,
    amount::DOUBLE AS amount, hour("timestamp")::DOUBLE AS hour, mcc::DOUBLE AS mcc,
    CASE WHEN use_chip IS NULL THEN NULL WHEN use_chip = 'online' THEN 1.0 ELSE 0.0 END AS is_online,
    CASE WHEN use_chip IS NULL THEN NULL WHEN use_chip = 'chip' THEN 1.0 ELSE 0.0 END AS is_chip,
    is_high_value::DOUBLE AS is_high_value
  FROM card_txns
), l AS (
  UNPIVOT (SELECT * FROM r WHERE side IS NOT NULL)
  ON amount, hour, mcc, is_online, is_chip, is_high_value INTO NAME feature VALUE value
), c AS (
  SELECT feature, value, count_if(side = 'reference') AS nb, count_if(side = 'current') AS nc FROM l GROUP BY ALL
), t AS (
  SELECT feature, sum(nb) AS tb, sum(nc) AS tc, count(*) AS d, sum(nb * value) / nullif(sum(nb), 0) AS mb
  FROM c GROUP BY feature
), e AS (
  SELECT c.*, t.tb, t.tc, t.d, t.mb,
    sum(nb) OVER (PARTITION BY feature ORDER BY value) AS cb, sum(nc) OVER (PARTITION BY feature ORDER BY value) AS cc,
    lead(value) OVER (PARTITION BY feature ORDER BY value) AS nv
  FROM c JOIN t USING (feature)
), s AS (
  SELECT feature, max(d) AS d, max(tb) AS tb, max(tc) AS tc,
    sum(abs(cb / tb - cc / tc) * coalesce(nv - value, 0)) AS w1,
    max(abs(cb / tb - cc / tc)) AS ks,
    sum(CASE WHEN nb > 0 THEN nb / tb * ln((nb / tb) / ((nb / tb + nc / tc) / 2)) ELSE 0 END
      + CASE WHEN nc > 0 THEN nc / tc * ln((nc / tc) / ((nb / tb + nc / tc) / 2)) ELSE 0 END) / 2 AS js,
    sqrt(sum(nb * (value - mb) * (value - mb)) / max(tb)) AS sd
  FROM e GROUP BY feature
)
SELECT feature, CASE WHEN d > 5 THEN 'wasserstein' ELSE 'jensenshannon' END AS method,
  CASE WHEN tb > 0 AND tc > 0 THEN CASE WHEN d > 5 THEN w1 / greatest(sd, 0.001) ELSE sqrt(greatest(js, 0)) END END
    AS statistic,
  CASE WHEN tb > 0 AND tc > 0 THEN ks END AS ks,
  coalesce(CASE WHEN tb > 0 AND tc > 0 THEN CASE WHEN d > 5 THEN w1 / greatest(sd, 0.001)
           ELSE sqrt(greatest(js, 0)) END END >= 0.1, false) AS drifted
FROM s
"""

DRIFT_SUMMARY_SQL = f"""
WITH f AS ({FEATURE_DRIFT_SQL})
SELECT count(*) AS n_features, count_if(drifted) AS n_drifted,
  coalesce(count_if(drifted) / nullif(count(*), 0), 0) AS share,
  coalesce(list(feature ORDER BY feature) FILTER (WHERE drifted), []) AS drifted_features,
  coalesce(count_if(drifted) / nullif(count(*), 0), 0) >= 0.2 AS dataset_drift, count_if(drifted) >= 1 AS drift_detected
FROM f
"""

PREDICTION_LOG_CHECK_SQL = """
WITH w AS (SELECT risk_tier, max(severity_weight) AS weight FROM risk_policies GROUP BY risk_tier),
r AS (
  SELECT p.*, coalesce(p.fraud_probability BETWEEN 0 AND 1, false) AS ok, coalesce(t.amount, s.amount) AS amount,
    (SELECT max(alert_threshold) FROM risk_policies q WHERE q.model_version = p.model_version) AS alert_at,
    starts_with(p.transaction_id, 'USER_') OR starts_with(p.transaction_id, 'DEMO_') AS of_request,
    t.transaction_id IS NOT NULL AS in_txns, s.transaction_id IS NOT NULL AS in_inputs, coalesce(w.weight, 1.0) AS weight
  FROM predictions p LEFT JOIN card_txns t USING (transaction_id) LEFT JOIN scored_inputs s ON s.transaction_id = p.transaction_id
  LEFT JOIN w ON w.risk_tier = p.risk_tier
), b AS (
  SELECT *, lead(lower_bound) OVER (PARTITION BY model_version ORDER BY tier_rank) AS next_bound
  FROM (SELECT DISTINCT model_version, risk_tier, tier_rank, lower_bound FROM risk_policies)
), c AS (
  SELECT r.*, b.lower_bound, b.next_bound FROM r LEFT JOIN b ON b.model_version = r.model_version AND b.risk_tier = r.risk_tier
)
SELECT model_version, 'transaction' AS check_name, count_if(of_request OR starts_with(transaction_id, 'TXN_')) AS checked,
  count_if((of_request AND NOT in_inputs) OR (starts_with(transaction_id, 'TXN_') AND NOT in_txns)) AS failed FROM c GROUP BY 1
UNION ALL SELECT model_version, 'probability', count(*), count_if(NOT ok) FROM c GROUP BY 1
UNION ALL SELECT model_version, 'tier', count_if(ok AND alert_at IS NOT NULL), count_if(ok AND alert_at IS NOT NULL AND NOT coalesce(
  fraud_probability + 5e-7 >= lower_bound AND (next_bound IS NULL OR fraud_probability - 5e-7 < next_bound), false)) FROM c GROUP BY 1
UNION ALL SELECT model_version, 'alert', count_if(ok AND alert_at IS NOT NULL), count_if(ok AND alert_at IS NOT NULL AND NOT coalesce(
  is_alert = (fraud_probability - 5e-7 >= alert_at) OR is_alert = (fraud_probability + 5e-7 >= alert_at), false)) FROM c GROUP BY 1
UNION ALL SELECT model_version, 'exposure', count_if(ok AND alert_at IS NOT NULL AND amount IS NOT NULL),
  count_if(ok AND alert_at IS NOT NULL AND amount IS NOT NULL AND NOT coalesce(
    abs(expected_exposure - round(fraud_probability * amount * weight, 2)) <= 0.015 + 1e-6 * abs(amount), false)) FROM c GROUP BY 1
"""

_BY_YEAR = (FEATURE_DRIFT_SQL.replace("= 2015 THEN 'current'", "= {year} THEN 'current'"))

DRIFT_HISTORY_SQL = "WITH d AS (" + " UNION ALL ".join(
    f"SELECT {year} AS year, * FROM (" + _BY_YEAR.replace("{year}", str(year)) + ")" for year in range(2011, 2021)) + """)
SELECT year, (SELECT count(*) FROM card_txns WHERE year("timestamp") = d.year) AS n_rows, count(*) AS n_features,
  count_if(drifted) AS n_drifted, count_if(drifted) / count(*) AS share,
  coalesce(list(feature ORDER BY feature) FILTER (WHERE drifted), []) AS drifted_features,
  count_if(drifted) / count(*) >= 0.2 AS dataset_drift, count_if(drifted) >= 1 AS drift_detected
FROM d WHERE year <= (SELECT max(year("timestamp")) FROM card_txns) GROUP BY year
"""

TOP_EXPOSURE_ALERTS_SQL = f"""
WITH latest AS (
  SELECT transaction_id,
    arg_max(fraud_probability, (coalesce(predicted_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), fraud_probability))
      AS score
  FROM predictions WHERE model_version = 'v1' AND fraud_probability IS NOT NULL GROUP BY transaction_id
), s AS (
  SELECT t.transaction_id, t.user_id, t.card, t.amount, l.score,
    coalesce((SELECT p.risk_tier FROM risk_policies p WHERE p.model_version = 'v1' AND p.lower_bound <= l.score
              ORDER BY p.tier_rank DESC LIMIT 1), 'minimal') AS risk_tier
  FROM card_txns t JOIN latest l USING (transaction_id)
), e AS (
  SELECT s.*, round(s.score * s.amount * p.severity_weight, 2) AS expected_exposure
  FROM s JOIN risk_policies p ON p.model_version = 'v1' AND p.risk_tier = s.risk_tier
), top AS (
  SELECT row_number() OVER (ORDER BY expected_exposure DESC, transaction_id)::INT AS rank, * FROM e
  QUALIFY rank <= 20
), v AS ({CARD_VELOCITY_SQL}), z AS ({AMOUNT_ZSCORES_SQL})
SELECT rank, transaction_id, user_id, card, amount, score AS fraud_probability, risk_tier, expected_exposure,
  v.card_txn_count_1440min, z.card_amount_zscore_365d
FROM top JOIN v USING (transaction_id) JOIN z USING (transaction_id)
"""
