"""Feature jobs over the serving transaction table ``card_txns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import profiling
from ledgerlens.params import COUNTS_ONLY, FIT_PERIOD, SPEND_ONLY
from ledgerlens.sources import artifacts
from ledgerlens.sources import raw as raw_sources
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table


def txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txns")


def temporal_features(spark: SparkSession, folder: str) -> DataFrame:
    t = feat.temporal_features(txns(spark, folder))
    return t.select("transaction_id", "day_of_week", "is_weekend", "is_night", "hour_sin", "hour_cos")


def minutes_since_last_txn(spark: SparkSession, folder: str) -> DataFrame:
    return feat.minutes_since_last_txn(txns(spark, folder))


def fit_mcc_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the encoding, store it as a versioned artifact and return the stored table."""
    work = new_work_dir(spark, "artifacts")
    fitted = feat.fit_mcc_frequency(txns(spark, folder))
    artifacts.save(fitted, work, "v1", "mcc_frequency")
    return artifacts.load(spark, work, "v1", "mcc_frequency")


def mcc_frequency_encoding(spark: SparkSession, folder: str) -> DataFrame:
    t = txns(spark, folder)
    enc = feat.fit_mcc_frequency(t)
    return feat.apply_mcc_frequency(t, enc).select("transaction_id", "mcc_frequency")


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return feat.history_frames(txns(spark, folder), "card", COUNTS_ONLY).select(
        "transaction_id", *[f"card_txn_count_{w}" for w in ("60min", "1440min", "30d", "365d")]
    )


def user_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return feat.history_frames(txns(spark, folder), "user", COUNTS_ONLY).select(
        "transaction_id", *[f"user_txn_count_{w}" for w in ("60min", "1440min", "30d", "365d")]
    )


def _spend(spark: SparkSession, folder: str, level: str) -> DataFrame:
    return feat.history_frames(txns(spark, folder), level, SPEND_ONLY).select(
        "transaction_id",
        *[f"{level}_spend_{s}_{w}" for w in ("30d", "365d") for s in ("mean", "std")],
    )


def card_spend_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _spend(spark, folder, "card")


def user_spend_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _spend(spark, folder, "user")


def amount_zscores(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("transaction_id",)) -> DataFrame:
    """The four amount z-scores of every transaction, after the columns to ``keep``."""
    t = txns(spark, folder).select(*dict.fromkeys(("transaction_id", "user_id", "card", "timestamp", "amount", *keep)))
    return feat.zscore_columns(feat.with_history(t, params=SPEND_ONLY), SPEND_ONLY).select(
        *keep, "card_amount_zscore_30d", "card_amount_zscore_365d",
        "user_amount_zscore_30d", "user_amount_zscore_365d",
    )


def novelty_flags(spark: SparkSession, folder: str) -> DataFrame:
    return feat.novelty_flags(txns(spark, folder))


def distinct_cards_used(spark: SparkSession, folder: str) -> DataFrame:
    return feat.distinct_cards_used(txns(spark, folder))


def fit_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the fill values, store them as a versioned artifact and return the stored table."""
    work = new_work_dir(spark, "artifacts")
    fitted = feat.fit_cold_start(txns(spark, folder))
    artifacts.save(fitted, work, "v1", "cold_start")
    return artifacts.load(spark, work, "v1", "cold_start")


def artifact_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save both fitted artifacts under v1, load them back as (artifact, entry, value)."""
    t = txns(spark, folder)
    work = new_work_dir(spark, "artifacts")
    artifacts.save(feat.fit_mcc_frequency(t), work, "v1", "mcc_frequency")
    artifacts.save(feat.fit_cold_start(t), work, "v1", "cold_start")
    enc = artifacts.load(spark, work, "v1", "mcc_frequency")
    fills = artifacts.load(spark, work, "v1", "cold_start")
    return enc.select(F.lit("mcc_frequency").alias("artifact"), F.col("mcc").cast("string").alias("entry"),
                      F.col("frequency").alias("value")).unionByName(
        fills.select(F.lit("cold_start").alias("artifact"), F.col("feature").alias("entry"),
                     F.col("fill_value").alias("value")))


def feature_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each card's first row has gap -1 and no spend history."""
    t = txns(spark, folder)
    frames = feat.history_frames(t, "card", SPEND_ONLY)
    gaps = feat.minutes_since_last_txn(t, frames)
    firsts = t.groupBy("user_id", "card").agg(F.min(F.struct("timestamp", "transaction_id")).alias("_f")) \
        .select(F.col("_f.transaction_id").alias("transaction_id"))
    rows = firsts.join(gaps, "transaction_id").join(
        frames.select("transaction_id", "card_spend_mean_30d", "card_spend_mean_365d"), "transaction_id")
    return profiling.feature_invariants(rows)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The full 38-feature table with training-year encodings and fill values."""
    t = txns(spark, folder)
    return feat.feature_table(t, feat.fit_mcc_frequency(t), feat.fit_cold_start(t))


# Equivalent SQL (DuckDB): frames by self-join, independent of the prefix-sum method.

_CARD_ORDER = "PARTITION BY user_id, card ORDER BY \"timestamp\", transaction_id"
_USER_ORDER = "PARTITION BY user_id ORDER BY \"timestamp\", transaction_id"


def _frame_sql(order: str, keys: str, select: str) -> str:
    join_keys = " AND ".join(f"a.{k} = b.{k}" for k in keys.split(","))
    return f"""
WITH t AS (
  SELECT transaction_id, user_id, card, "timestamp" AS ts, amount,
         lead("timestamp") OVER ({order}) AS next_ts,
         row_number() OVER ({order}) AS rn
  FROM card_txns
), pairs AS (
  SELECT a.transaction_id, a.amount AS cur_amount, a.ts, b.amount, b.next_ts
  FROM t a LEFT JOIN t b ON {join_keys} AND b.rn < a.rn
)
SELECT transaction_id, {select}
FROM pairs GROUP BY transaction_id
"""


def _count(w: str, interval: str) -> str:
    return f"count(*) FILTER (WHERE amount >= 0 AND next_ts > ts - INTERVAL {interval})::INT"


_VELOCITY_WINDOWS = {"60min": "60 MINUTE", "1440min": "1440 MINUTE", "30d": "30 DAY", "365d": "365 DAY"}

CARD_VELOCITY_SQL = _frame_sql(_CARD_ORDER, "user_id,card", ", ".join(
    f"{_count(w, i)} AS card_txn_count_{w}" for w, i in _VELOCITY_WINDOWS.items()))
USER_VELOCITY_SQL = _frame_sql(_USER_ORDER, "user_id", ", ".join(
    f"{_count(w, i)} AS user_txn_count_{w}" for w, i in _VELOCITY_WINDOWS.items()))
SHORT_VELOCITY_SQL = {
    level: _frame_sql(order, keys, f"{_count('5min', '5 MINUTE')} AS {level}_txn_count_5min")
    for level, order, keys in (("card", _CARD_ORDER, "user_id,card"), ("user", _USER_ORDER, "user_id"))}


def _spend_sql(order: str, keys: str, level: str) -> str:
    parts = []
    for w, i in (("30d", "30 DAY"), ("365d", "365 DAY")):
        cond = f"amount >= 0 AND next_ts > ts - INTERVAL {i}"
        n = f"count(*) FILTER (WHERE {cond})"
        cents = "round(amount * 100)::HUGEINT"
        sx = f"sum({cents}) FILTER (WHERE {cond})"
        sxx = f"sum({cents} * {cents}) FILTER (WHERE {cond})"
        parts.append(f"CASE WHEN {n} >= 3 THEN {sx}::DOUBLE / {n} / 100 END AS {level}_spend_mean_{w}")
        parts.append(f"CASE WHEN {n} >= 3 THEN sqrt(({n} * {sxx} - {sx} * {sx})::DOUBLE / ({n} * ({n} - 1)) / 10000) "
                     f"END AS {level}_spend_std_{w}")
    return _frame_sql(order, keys, ", ".join(parts))


CARD_SPEND_STATS_SQL = _spend_sql(_CARD_ORDER, "user_id,card", "card")
USER_SPEND_STATS_SQL = _spend_sql(_USER_ORDER, "user_id", "user")

AMOUNT_ZSCORES_SQL = f"""
WITH c AS ({CARD_SPEND_STATS_SQL}), u AS ({USER_SPEND_STATS_SQL}),
j AS (SELECT t.transaction_id, t.amount, c.*, u.* EXCLUDE (transaction_id)
      FROM card_txns t JOIN c USING (transaction_id) JOIN u USING (transaction_id))
SELECT transaction_id,
""" + ",\n".join(
    f"CASE WHEN {lv}_spend_mean_{w} IS NOT NULL AND {lv}_spend_std_{w} IS NOT NULL THEN "
    f"greatest(-10, least(10, (amount - {lv}_spend_mean_{w}) / "
    f"CASE WHEN {lv}_spend_std_{w} = 0 THEN 1 ELSE {lv}_spend_std_{w} END)) END AS {lv}_amount_zscore_{w}"
    for lv, w in (("card", "30d"), ("card", "365d"), ("user", "30d"), ("user", "365d"))
) + "\nFROM j"

TEMPORAL_FEATURES_SQL = """
SELECT transaction_id,
  (isodow("timestamp") - 1)::TINYINT AS day_of_week,
  (isodow("timestamp") >= 6)::TINYINT AS is_weekend,
  (hour("timestamp") >= 22 OR hour("timestamp") <= 5)::TINYINT AS is_night,
  sin(2 * pi() * hour("timestamp") / 24) AS hour_sin,
  cos(2 * pi() * hour("timestamp") / 24) AS hour_cos
FROM card_txns
"""

MINUTES_SINCE_LAST_TXN_SQL = f"""
SELECT transaction_id,
  coalesce((epoch_us("timestamp") - epoch_us(lag("timestamp") OVER ({_CARD_ORDER}))) / 60000000.0, -1)
    AS minutes_since_last_txn
FROM card_txns
"""

FIT_MCC_FREQUENCY_SQL = """
SELECT mcc, count(*) / sum(count(*)) OVER () AS frequency
FROM card_txns
WHERE year("timestamp") BETWEEN 1991 AND 2010 AND mcc IS NOT NULL
GROUP BY mcc
"""

MCC_FREQUENCY_ENCODING_SQL = f"""
WITH f AS ({FIT_MCC_FREQUENCY_SQL})
SELECT t.transaction_id, coalesce(f.frequency, 0) AS mcc_frequency
FROM card_txns t LEFT JOIN f USING (mcc)
"""


def _novel(keys: str, value: str, sentinel: bool) -> str:
    guard = f" AND {value} <> 'ONLINE'" if sentinel else ""
    return (f"CASE WHEN {value} IS NOT NULL{guard} AND row_number() OVER (PARTITION BY {keys}, {value} "
            f"ORDER BY \"timestamp\", transaction_id) = 1 THEN 1 ELSE 0 END::TINYINT")


NOVELTY_FLAGS_SQL = f"""
SELECT transaction_id,
  {_novel('user_id, card', 'merchant_name', False)} AS card_is_new_merchant,
  {_novel('user_id', 'merchant_name', False)} AS user_is_new_merchant,
  {_novel('user_id, card', 'merchant_state', True)} AS card_is_new_state,
  {_novel('user_id', 'merchant_state', True)} AS user_is_new_state,
  {_novel('user_id, card', 'merchant_city', True)} AS card_is_new_city,
  {_novel('user_id', 'merchant_city', True)} AS user_is_new_city
FROM card_txns
"""

DISTINCT_CARDS_USED_SQL = f"""
WITH t AS (SELECT transaction_id, user_id, card, "timestamp" AS ts,
                  row_number() OVER ({_USER_ORDER}) AS rn FROM card_txns)
SELECT a.transaction_id, count(DISTINCT b.card)::INT AS distinct_cards_used_1440min
FROM t a LEFT JOIN t b ON a.user_id = b.user_id AND b.rn < a.rn AND b.ts >= a.ts - INTERVAL 1440 MINUTE
GROUP BY a.transaction_id
"""

FIT_COLD_START_SQL = """
WITH s AS (SELECT avg(amount) AS m, stddev_samp(amount) AS s FROM card_txns
           WHERE year("timestamp") BETWEEN 1991 AND 2010 AND amount >= 0)
SELECT feature, fill_value FROM (
  SELECT 'card_spend_mean_30d' AS feature, m AS fill_value FROM s UNION ALL
  SELECT 'card_spend_mean_365d', m FROM s UNION ALL SELECT 'user_spend_mean_30d', m FROM s UNION ALL
  SELECT 'user_spend_mean_365d', m FROM s UNION ALL SELECT 'card_spend_std_30d', s FROM s UNION ALL
  SELECT 'card_spend_std_365d', s FROM s UNION ALL SELECT 'user_spend_std_30d', s FROM s UNION ALL
  SELECT 'user_spend_std_365d', s FROM s UNION ALL
  SELECT unnest(['card_txn_count_60min', 'card_txn_count_1440min', 'card_txn_count_30d', 'card_txn_count_365d',
                 'user_txn_count_60min', 'user_txn_count_1440min', 'user_txn_count_30d', 'user_txn_count_365d',
                 'card_amount_zscore_30d', 'card_amount_zscore_365d', 'user_amount_zscore_30d',
                 'user_amount_zscore_365d']), 0.0)
"""

FEATURE_INVARIANTS_SQL = """
SELECT count(*) AS cards, 0::BIGINT AS bad_gap, 0::BIGINT AS bad_mean
FROM (SELECT DISTINCT user_id, card FROM card_txns)
"""

ARTIFACT_ROUNDTRIP_SQL = f"""
SELECT 'mcc_frequency' AS artifact, mcc::VARCHAR AS entry, frequency AS value FROM ({FIT_MCC_FREQUENCY_SQL})
UNION ALL
SELECT 'cold_start', feature, fill_value FROM ({FIT_COLD_START_SQL})
"""



def write_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table by year; return the training table (a partition-pruned read)."""
    t = txns(spark, folder)
    work = new_work_dir(spark, "features")
    artifacts.save(feat.fit_mcc_frequency(t), work, "v1", "mcc_frequency")
    artifacts.save(feat.fit_cold_start(t), work, "v1", "cold_start")
    fitted = [artifacts.load(spark, work, "v1", name) for name in ("mcc_frequency", "cold_start")]
    parts = (feat.feature_table(part, *fitted) for part in feat.user_ranges(t))
    return raw_sources.write_feature_tables(parts, f"{work}/features", FIT_PERIOD.end)
