"""Sampling and slicing jobs over the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import sampling
from ledgerlens.params import DRIFT_YEAR, FIT_PERIOD, Period
from ledgerlens.sources.tables import read_table


def txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txns")


def uniform_sample(spark: SparkSession, folder: str, n: int = 20000, seed: int = 42) -> DataFrame:
    return sampling.uniform_sample(txns(spark, folder), n, seed)


def stratified_sample(spark: SparkSession, folder: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    return sampling.stratified_sample(txns(spark, folder), n, seed)


def fraud_enriched_sample(spark: SparkSession, folder: str, n: int = 5000, cap: int | None = None,
                          seed: int = 42) -> DataFrame:
    return sampling.fraud_enriched_sample(txns(spark, folder), n, cap, seed)


def drift_windows(spark: SparkSession, folder: str, lo: int = DRIFT_YEAR, hi: int = DRIFT_YEAR,
                  n: int = 20000, seed: int = 42) -> DataFrame:
    return sampling.drift_windows(txns(spark, folder), FIT_PERIOD, Period(lo, hi), n, seed)


def cohort_slice(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return sampling.cohort_slice(txns(spark, folder), k)


def replay_slice(spark: SparkSession, folder: str, n: int = 1000, lo: int = 2013, hi: int = 2014) -> DataFrame:
    return sampling.replay_slice(txns(spark, folder), n, Period(lo, hi))


# Equivalent SQL (DuckDB) for the deterministic slices.

COHORT_SLICE_SQL = """
SELECT transaction_id, user_id, card, "timestamp", amount, is_fraud FROM card_txns
WHERE user_id IN (SELECT DISTINCT user_id FROM card_txns ORDER BY user_id LIMIT 10)
"""

REPLAY_SLICE_SQL = """
SELECT row_number() OVER (ORDER BY "timestamp", transaction_id)::INT AS seq, transaction_id, user_id, card,
  "timestamp", amount
FROM card_txns WHERE year("timestamp") BETWEEN 2013 AND 2014
ORDER BY "timestamp", transaction_id LIMIT 1000
"""
