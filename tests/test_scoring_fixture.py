"""Risk tiers, exposure and KPI edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import scoring
from ledgerlens.sources.tables import read_table

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def policies(spark, sf0001):
    return read_table(spark, sf0001, "risk_policies")


def tiers(spark, policies, scores, version="v1"):
    df = spark.createDataFrame([(i, s, 100.0) for i, s in enumerate(scores)], "i int, score double, amount double")
    return [r["risk_tier"] for r in scoring.apply_policy(df, policies, version).orderBy("i").collect()]


def test_tier_boundaries(spark, policies):
    assert tiers(spark, policies, [0.0, 0.0099, 0.01, 0.035, 0.6, 1.0, -0.5, None]) == [
        "minimal", "minimal", "low", "medium", "critical", "critical", "minimal", None]


def test_requests_of_the_fixture(spark, policies):
    df = spark.createDataFrame([("REQ-7", 0.04, 250.0), ("REQ-8", 0.8, 40.0)],
                               "transaction_id string, score double, amount double")
    out = {r["transaction_id"]: r for r in scoring.apply_policy(df, policies).collect()}
    low = out["REQ-7"]
    assert (low["risk_tier"], low["expected_exposure"], low["is_alert"]) == ("medium", 6.0, False)
    high = out["REQ-8"]
    assert (high["risk_tier"], high["expected_exposure"], high["is_alert"]) == ("critical", 48.0, True)


def test_exposure_weights(spark, policies):
    preds = spark.createDataFrame([
        ("a", 0.9, "critical"), ("b", 0.9, "minimal"), ("c", 0.5, "unknown"), ("d", 0.0, "high"),
        ("e", 0.5, "low"),
    ], "transaction_id string, fraud_probability double, risk_tier string").selectExpr(
        "*", "timestamp'2024-08-01 00:00:00' AS predicted_at")
    txns = spark.createDataFrame([("a", 100.0), ("b", 500.0), ("c", 100.0), ("d", 100.0), ("e", -20.0)],
                                 "transaction_id string, amount double")
    inputs = spark.createDataFrame([], "transaction_id string, amount double")
    got = {r["transaction_id"]: r["exposure"] for r in
           scoring.expected_exposure(preds, txns, inputs, policies).collect()}
    assert got == {"a": 135.0, "b": 45.0, "c": 50.0, "d": 0.0, "e": -3.0}


def test_kpis_of_an_empty_log(spark):
    empty = spark.createDataFrame([], "transaction_id string, predicted_at timestamp, model_version string, "
                                      "fraud_probability double, risk_tier string, expected_exposure double, "
                                      "inference_latency double, is_alert boolean")
    k = scoring.prediction_kpis(empty).first().asDict()
    assert k == {"total_predictions": 0, "total_alerts": 0, "alert_rate": 0.0, "avg_fraud_prob": 0.0,
                 "avg_exposure": 0.0, "avg_latency_ms": 0.0}


def test_half_months(spark):
    rows = [(dt.datetime(2024, 7, d, 23, 59, tzinfo=UTC), d % 2 == 0) for d in (1, 14, 15, 31)] + [(None, True)]
    df = spark.createDataFrame(rows, "predicted_at timestamp, is_alert boolean")
    got = {r["month"]: (r["total"], r["alerts"]) for r in scoring.alerts_over_time(df).collect()}
    assert got == {dt.date(2024, 7, 1): (2, 1), dt.date(2024, 7, 15): (2, 0), None: (1, 1)}
