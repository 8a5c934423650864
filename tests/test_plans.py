"""Plan shape: filters and columns reach the scan, Python runs only where intended,
and the jobs over whole tables never funnel rows through one partition."""

from __future__ import annotations

import re

import pytest

from ledgerlens.plans import  profiles

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_scan_pushes_filters_and_prunes_columns(spark, sf0001):
    plan = physical(profiles.scan_period(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(timestamp", plan)
    assert "ReadSchema: struct<transaction_id:string,user_id:bigint,card:smallint,timestamp:timestamp,amount:double" in plan
    assert "merchant_name" not in plan


def test_scored_rows_push_version_and_years(spark, sf0001):
    from ledgerlens.operators.evaluation import latest_scores
    from ledgerlens.params import PERIODS
    from ledgerlens.sources.tables import read_table

    rows = latest_scores(read_table(spark, sf0001, "predictions"), read_table(spark, sf0001, "card_txns"),
                         PERIODS["v1"].test, "v1")
    plan = physical(rows)
    assert "EqualTo(model_version,v1)" in plan
    assert "GreaterThanOrEqual(timestamp,2013-01-01" in plan


def test_few_alerts_do_not_shuffle_the_transactions(spark, sf0001):
    from ledgerlens.sources.tables import read_table
    from ledgerlens.streaming.alerts import alert_feed

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(alert_feed(read_table(spark, sf0001, "predictions"), read_table(spark, sf0001, "card_txns")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
