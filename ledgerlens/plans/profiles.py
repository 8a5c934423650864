"""Profile jobs over the transaction table: summaries, distributions and signal."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import round_half_up
from ledgerlens.operators import features as feat
from ledgerlens.operators import lookups, profiling
from ledgerlens.params import FEATURES, MINUTE_US, Period
from ledgerlens.plans import features as feature_jobs
from ledgerlens.plans.models import materialize, materialize_parts
from ledgerlens.sources.tables import read_table, scan_period as scan

_WINDOWS = ("30d", "365d")
CANDIDATE_FEATURES = [
    "day_of_week", "is_weekend", "is_night", "hour_sin", "hour_cos", "is_online", "minutes_since_last_txn", "mcc_frequency",
    *(f"{level}_txn_count_{w}" for level in ("card", "user") for w in ("5min", "60min", "1440min", *_WINDOWS)),
    *(f"{level}_spend_{stat}_{w}" for level in ("card", "user") for stat in ("mean", "std") for w in _WINDOWS),
    *(f"{level}_amount_zscore_{w}" for level in ("card", "user") for w in _WINDOWS),
    *(f"{level}_is_new_{place}" for level in ("card", "user") for place in ("merchant", "state", "city")),
    "distinct_cards_used_1440min",
]


def txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txns")


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.dataset_summary(txns(spark, folder))


def value_counts(spark: SparkSession, folder: str, column: str = "merchant_state") -> DataFrame:
    return profiling.value_counts(txns(spark, folder), column)


def flag_totals(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.flag_totals(txns(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    t = txns(spark, folder)
    return profiling.describe_numeric(t, feat.minutes_since_last_txn(t))


def describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_categorical(txns(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.class_balance(txns(spark, folder))


def class_weight(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.class_weights(txns(spark, folder))


def channel_mix_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.channel_mix_by_year(txns(spark, folder))


def fraud_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.fraud_rate_by_channel(txns(spark, folder))


def fraud_rate_by_error(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.fraud_rate_by_error(txns(spark, folder))


def fraud_signal(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.fraud_signal(txns(spark, folder))


def candidate_feature_signal(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each engineered feature separates fraud, with a 5-minute velocity window beside those the models use.

    Values are compared before missing history is filled. Amount z-scores lie on
    both sides of 0, so they are compared by difference, all others by ratio.
    """
    t = txns(spark, folder)
    params = replace(FEATURES, velocity_windows={"5min": 5 * MINUTE_US, **FEATURES.velocity_windows})
    encoding = materialize(spark, feat.fit_mcc_frequency(t), "mcc_frequency")
    sums = materialize_parts(spark, (profiling.class_sums(feat.feature_table(part, encoding, params=params, places=False), CANDIDATE_FEATURES)
                                     for part in feat.user_ranges(t)), "signal")
    signal = profiling.signal_of_sums(sums, CANDIDATE_FEATURES)
    by_difference = F.col("feature").contains("zscore")
    return signal.withColumns({
        "multiplier": F.when(~by_difference, F.col("multiplier")),
        "difference": F.when(by_difference, round_half_up(F.col("fraud_mean") - F.col("legit_mean"), 2))})


def signal_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.signal_ranking(profiling.fraud_signal(txns(spark, folder)))


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.class_histogram(txns(spark, folder))


def zscore_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """How the four amount z-scores are spread among frauds and among other transactions, clipped at 5."""
    # Read twice, for the ranges and for the bins.
    rows = feature_jobs.amount_zscores(spark, folder, keep=("is_fraud",)).checkpoint()
    columns = [c for c in rows.columns if c != "is_fraud"]
    return profiling.class_histograms(rows, columns, clip=5.0)


def mcc_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.mcc_coverage(txns(spark, folder))


def time_split(spark: SparkSession, folder: str, version: str = "v1") -> DataFrame:
    return profiling.time_split(txns(spark, folder), version)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_distinct_counts(txns(spark, folder))


def scan_period(spark: SparkSession, folder: str, lo: int = 2013, hi: int = 2014,
                columns: list[str] | None = None) -> DataFrame:
    return scan(txns(spark, folder), Period(lo, hi), columns)


def distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.distinct_states(txns(spark, folder))


def cities_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.cities_by_state(txns(spark, folder))


# Equivalent SQL (DuckDB) over views named after the tables.

DATASET_SUMMARY_SQL = """
SELECT count(*) AS rows, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  coalesce(avg(is_fraud::INT), 0) AS fraud_rate, coalesce(avg(is_refund::INT), 0) AS refund_rate,
  count(DISTINCT user_id) AS users, count(DISTINCT card) AS card_indexes,
  count(DISTINCT (user_id, card)) AS cards
FROM card_txns
"""

VALUE_COUNTS_SQL = """
SELECT merchant_state AS value, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM card_txns GROUP BY merchant_state ORDER BY count DESC, value NULLS FIRST
"""

FLAG_TOTALS_SQL = """
SELECT count(*) AS rows, count_if(error_bad_cvv) AS error_bad_cvv,
  count_if(error_bad_expiration) AS error_bad_expiration, count_if(error_bad_card) AS error_bad_card,
  count_if(error_bad_pin) AS error_bad_pin, count_if(is_high_value) AS is_high_value,
  count_if(is_refund) AS is_refund, count_if(is_fraud) AS is_fraud
FROM card_txns
"""

DESCRIBE_NUMERIC_SQL = """
WITH g AS (
  SELECT (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY user_id, card
          ORDER BY "timestamp", transaction_id))) / 60000000.0 AS v FROM card_txns
), s AS (
  SELECT 'amount' AS subject, amount AS v FROM card_txns
  UNION ALL SELECT 'refund_amount', amount FROM card_txns WHERE is_refund
  UNION ALL SELECT 'minutes_since_last_txn', v FROM g WHERE v IS NOT NULL
)
SELECT subject, count(v) AS count, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT * FROM s UNION ALL SELECT unnest(['amount', 'refund_amount', 'minutes_since_last_txn']), NULL)
GROUP BY subject
"""

DESCRIBE_CATEGORICAL_SQL = """
WITH p AS (
  SELECT 'use_chip' AS column_name, use_chip AS value FROM card_txns
  UNION ALL SELECT 'merchant_city', merchant_city FROM card_txns
  UNION ALL SELECT 'merchant_state', merchant_state FROM card_txns
  UNION ALL SELECT 'zip', zip FROM card_txns
  UNION ALL SELECT 'errors', errors FROM card_txns
), c AS (SELECT column_name, value, count(*) AS n FROM p WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, sum(n)::BIGINT AS count, count(*) AS distinct,
  arg_min(value, (-n, value)) AS top, max(n) AS freq
FROM c GROUP BY column_name
"""

CLASS_BALANCE_SQL = """
SELECT count_if(NOT is_fraud) AS non_fraud, count_if(is_fraud) AS fraud,
  coalesce(count_if(is_fraud) / nullif(count(*), 0), 0) AS fraud_share,
  CASE WHEN count_if(is_fraud) > 0 THEN (count_if(NOT is_fraud) // count_if(is_fraud)) END AS ratio
FROM card_txns
"""

CLASS_WEIGHT_SQL = """
SELECT v AS model_version, count_if(NOT is_fraud) AS non_fraud, count_if(is_fraud) AS fraud,
  round(count_if(NOT is_fraud) / greatest(count_if(is_fraud), 1), 4) AS class_weight
FROM (SELECT 'v1' AS v, 2010 AS hi UNION ALL SELECT 'v2', 2017) p
LEFT JOIN card_txns t ON year(t."timestamp") BETWEEN 1991 AND p.hi AND NOT t.is_refund
GROUP BY v
"""

CHANNEL_MIX_BY_YEAR_SQL = """
SELECT year("timestamp") AS year,
  count_if(use_chip = 'swipe') / count(*) AS swipe, count_if(use_chip = 'chip') / count(*) AS chip,
  count_if(use_chip = 'online') / count(*) AS online
FROM card_txns WHERE use_chip IS NOT NULL GROUP BY 1
"""

FRAUD_RATE_BY_CHANNEL_SQL = """
SELECT use_chip, count(*) AS total, count_if(is_fraud) AS frauds, round(count_if(is_fraud) / count(*), 4) AS fraud_rate
FROM card_txns WHERE use_chip IS NOT NULL GROUP BY use_chip
"""

FRAUD_RATE_BY_ERROR_SQL = """
SELECT errors, count(*) AS total, count_if(is_fraud) AS frauds, round(count_if(is_fraud) / count(*), 4) AS fraud_rate
FROM card_txns WHERE errors IS NOT NULL AND errors <> 'None' GROUP BY errors ORDER BY fraud_rate DESC, errors
"""

_SIGNAL_COLS = ["amount", "is_refund", "is_high_value", "error_bad_cvv", "error_bad_expiration",
                "error_bad_card", "error_bad_pin"]

FRAUD_SIGNAL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, avg({c}::DOUBLE) FILTER (WHERE is_fraud) AS fraud_mean,
  avg({c}::DOUBLE) FILTER (WHERE NOT is_fraud) AS legit_mean,
  avg({c}::DOUBLE) FILTER (WHERE is_fraud) > avg({c}::DOUBLE) FILTER (WHERE NOT is_fraud) AS signal,
  round(avg({c}::DOUBLE) FILTER (WHERE is_fraud) / CASE WHEN avg({c}::DOUBLE) FILTER (WHERE NOT is_fraud) = 0
        THEN 0.0001 ELSE avg({c}::DOUBLE) FILTER (WHERE NOT is_fraud) END, 2) AS multiplier
FROM card_txns""" for c in _SIGNAL_COLS
)

CANDIDATE_FEATURE_SIGNAL_SQL = "WITH f AS (SELECT * FROM (SELECT transaction_id, is_fraud, coalesce(use_chip = 'online', false) AS is_online FROM card_txns)" + "".join(
    f"\nJOIN ({sql}) USING (transaction_id)" for sql in (
        feature_jobs.TEMPORAL_FEATURES_SQL, feature_jobs.MINUTES_SINCE_LAST_TXN_SQL, feature_jobs.MCC_FREQUENCY_ENCODING_SQL,
        feature_jobs.CARD_VELOCITY_SQL, feature_jobs.USER_VELOCITY_SQL, *feature_jobs.SHORT_VELOCITY_SQL.values(), feature_jobs.CARD_SPEND_STATS_SQL,
        feature_jobs.USER_SPEND_STATS_SQL, feature_jobs.AMOUNT_ZSCORES_SQL, feature_jobs.NOVELTY_FLAGS_SQL, feature_jobs.DISTINCT_CARDS_USED_SQL)
) + "),\nm AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}::DOUBLE) FILTER (WHERE is_fraud) AS fraud_mean, avg({c}::DOUBLE) FILTER (WHERE NOT is_fraud) AS legit_mean FROM f"
    for c in CANDIDATE_FEATURES
) + """)
SELECT *, fraud_mean > legit_mean AS signal,
  CASE WHEN feature NOT LIKE '%zscore%' THEN round(fraud_mean / CASE WHEN legit_mean = 0 THEN 0.0001 ELSE legit_mean END, 2) END AS multiplier,
  CASE WHEN feature LIKE '%zscore%' THEN round(fraud_mean - legit_mean, 2) END AS difference
FROM m
"""

SIGNAL_RANKING_SQL = f"""
WITH s AS ({FRAUD_SIGNAL_SQL}), r AS (
  SELECT CASE WHEN multiplier > 1 THEN 'above' ELSE 'below' END AS side, feature, multiplier
  FROM s WHERE multiplier IS NOT NULL
), k AS (
  SELECT side, row_number() OVER (PARTITION BY side ORDER BY multiplier DESC, feature)::INT AS rank,
    feature, multiplier, count(*) OVER (PARTITION BY side) AS side_size FROM r
)
SELECT * FROM k WHERE side = 'below' OR rank <= 10
"""

CLASS_HISTOGRAM_SQL = """
WITH v AS (SELECT is_fraud, amount AS v FROM card_txns WHERE amount IS NOT NULL AND amount <> -1),
r AS (SELECT is_fraud, count(*) AS n,
        CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v GROUP BY is_fraud),
b AS (SELECT v.is_fraud, least(floor((v.v - r.lo) / ((r.hi - r.lo) / 50)), 49)::INT AS bin
      FROM v JOIN r USING (is_fraud)),
c AS (SELECT is_fraud, bin, count(*) AS count FROM b GROUP BY ALL),
g AS (SELECT r.*, (r.hi - r.lo) / 50 AS width, unnest(range(50)) AS bin FROM r)
SELECT g.is_fraud, g.bin::INT AS bin, g.lo + g.bin * g.width AS bin_start, g.lo + (g.bin + 1) * g.width AS bin_end,
  coalesce(c.count, 0) AS count, coalesce(c.count, 0) / (g.n * g.width) AS density
FROM g LEFT JOIN c USING (is_fraud, bin)
"""

ZSCORE_HISTOGRAMS_SQL = "WITH z AS (" + feature_jobs.AMOUNT_ZSCORES_SQL + """),
u AS (SELECT * FROM z UNPIVOT (x FOR feature IN (card_amount_zscore_30d, card_amount_zscore_365d,
      user_amount_zscore_30d, user_amount_zscore_365d))),
v AS (SELECT feature, is_fraud, greatest(-5, least(5, x)) AS v FROM u JOIN card_txns USING (transaction_id) WHERE x <> -1),
r AS (SELECT feature, is_fraud, count(*) AS n,
        CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v GROUP BY ALL),
c AS (SELECT feature, is_fraud, least(floor((v - lo) / ((hi - lo) / 50)), 49)::INT AS bin, count(*) AS count
      FROM v JOIN r USING (feature, is_fraud) GROUP BY ALL),
g AS (SELECT *, (hi - lo) / 50 AS width, unnest(range(50))::INT AS bin FROM r)
SELECT feature, is_fraud, bin, lo + bin * width AS bin_start, lo + (bin + 1) * width AS bin_end,
  coalesce(count, 0) AS count, coalesce(count, 0) / (n * width) AS density
FROM g LEFT JOIN c USING (feature, is_fraud, bin)
"""

MCC_COVERAGE_SQL = """
WITH tr AS (SELECT mcc, count(*) AS n FROM card_txns WHERE year("timestamp") BETWEEN 1991 AND 2010
            AND mcc IS NOT NULL GROUP BY mcc)
SELECT (SELECT list(mcc ORDER BY n DESC, mcc)[1:5] FROM tr) AS top5,
  count_if(year("timestamp") > 2010) AS unseen_after, count(*) AS unseen_all
FROM card_txns t WHERE NOT (year("timestamp") BETWEEN 1991 AND 2010)
  AND (t.mcc IS NULL OR t.mcc NOT IN (SELECT mcc FROM tr))
"""

TIME_SPLIT_SQL = """
SELECT 'v1' AS version, s.split, count(t.transaction_id) AS rows, count_if(t.is_fraud) AS frauds,
  coalesce(count_if(t.is_fraud) / nullif(count(t.transaction_id), 0), 0) AS fraud_rate
FROM (SELECT 'train' AS split, 1991 AS lo, 2010 AS hi UNION ALL SELECT 'val', 2011, 2012
      UNION ALL SELECT 'test', 2013, 2014) s
LEFT JOIN card_txns t ON year(t."timestamp") BETWEEN s.lo AND s.hi
GROUP BY s.split
"""

SCAN_PERIOD_SQL = """
SELECT transaction_id, user_id, card, "timestamp", amount, is_fraud FROM card_txns
WHERE "timestamp" >= TIMESTAMPTZ '2013-01-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2015-01-01 00:00:00+00'
"""

DISTINCT_STATES_SQL = """
SELECT DISTINCT merchant_state FROM card_txns
WHERE merchant_state IS NOT NULL AND merchant_state <> 'ONLINE' ORDER BY merchant_state
"""

CITIES_BY_STATE_SQL = """
SELECT merchant_state,
  coalesce(list(DISTINCT merchant_city ORDER BY merchant_city)
           FILTER (WHERE merchant_city IS NOT NULL AND merchant_city <> 'ONLINE'), []) AS cities
FROM card_txns WHERE merchant_state IS NOT NULL AND merchant_state <> 'ONLINE'
GROUP BY merchant_state ORDER BY merchant_state
"""

APPROX_DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT (user_id, card)) AS cards,
  count(DISTINCT merchant_name) AS merchants, count(DISTINCT merchant_city) AS cities
FROM card_txns
"""
