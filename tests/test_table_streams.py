"""Streams over tables stored as one file and as a folder of files."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.sources.tables import table_path
from ledgerlens.streaming.alerts import stream_alert_feed
from ledgerlens.streaming.kpis import run_kpi_stream, stream_kpis

TIME = dt.datetime(2015, 4, 3, 2, 1, tzinfo=dt.timezone.utc)
COLUMNS = ("transaction_id string, predicted_at timestamp, model_version string, fraud_probability double, risk_tier string, "
           "expected_exposure double, is_alert boolean")


def predictions(spark, ids):
    return spark.createDataFrame([(f"P{i}", TIME, "v1", 0.9, "high", 12.5, i % 2 == 0) for i in ids], COLUMNS)


@pytest.fixture
def folder(spark, tmp_path):
    """Ten predictions in three files; the even ones are alerts."""
    predictions(spark, range(10)).repartition(3).write.parquet(table_path(str(tmp_path), "predictions"))
    txns = spark.createDataFrame([("P2", 7, 1, 30.0, "Salem", "OR")], "transaction_id string, user_id long, card short, "
                                 "amount double, merchant_city string, merchant_state string")
    txns.write.parquet(table_path(str(tmp_path), "card_txns"))
    return str(tmp_path)


def test_streams_read_every_file_of_a_table(spark, folder):
    kpis = stream_kpis(spark, folder).collect()
    assert [(r["risk_tier"], r["predictions"], r["alerts"]) for r in kpis] == [("high", 10, 5)]
    feed = {r["transaction_id"]: r["merchant_city"] for r in stream_alert_feed(spark, folder).collect()}
    assert feed == {"P0": None, "P2": "Salem", "P4": None, "P6": None, "P8": None}


def test_a_restarted_stream_counts_only_added_files(spark, folder, tmp_path):
    table, state = str(tmp_path / "kpis"), str(tmp_path / "state")
    run_kpi_stream(spark, folder, table, state)
    predictions(spark, range(10, 14)).write.mode("append").parquet(table_path(folder, "predictions"))
    run_kpi_stream(spark, folder, table, state)
    assert [(r["predictions"], r["alerts"]) for r in spark.read.parquet(table).collect()] == [(14, 7)]
