"""Streaming jobs equal their batch counterparts, and a restart repeats nothing."""

from __future__ import annotations

import uuid

from ledgerlens.operators.scoring import kpi_counts
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import alerts, kpis


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_kpi_stream_equals_batch_and_survives_restart(spark, sf0001):
    work = new_work_dir(spark, f"kpi-test-{uuid.uuid4().hex[:6]}")
    table, ckpt = f"{work}/kpis", f"{work}/checkpoint"
    kpis.run_kpi_stream(spark, sf0001, table, ckpt)
    first = rows(spark.read.parquet(table))
    kpis.run_kpi_stream(spark, sf0001, table, ckpt)
    assert rows(spark.read.parquet(table)) == first
    batch = kpi_counts(read_table(spark, sf0001, "predictions"))
    assert first == rows(batch.select("period", "risk_tier", "predictions", "alerts"))


def test_alert_feed_restart_adds_nothing(spark, sf0001):
    work = new_work_dir(spark, "alert-test")
    out, ckpt = f"{work}/alerts", f"{work}/checkpoint"
    alerts.run_alert_stream(spark, sf0001, out, ckpt)
    n = spark.read.parquet(out).count()
    alerts.run_alert_stream(spark, sf0001, out, ckpt)
    assert spark.read.parquet(out).count() == n
    batch = alerts.alert_feed(read_table(spark, sf0001, "predictions"), read_table(spark, sf0001, "card_txns"))
    assert n == batch.count()
