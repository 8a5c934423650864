"""Profiles, tree samples and alert lookups on small tables with answers worked out by hand."""

from __future__ import annotations

from ledgerlens.operators import lookups, profiling
from ledgerlens.sources.tables import read_table


def test_text_columns_without_values_are_described(spark):
    df = spark.createDataFrame([("a", None), ("b", None), ("b", None), (None, None)], "city string, errors string")
    rows = {r["column_name"]: r for r in profiling.describe_categorical(df, ["city", "errors"]).collect()}
    assert (rows["city"]["count"], rows["city"]["distinct"], rows["city"]["top"], rows["city"]["freq"]) == (3, 2, "b", 2)
    assert (rows["errors"]["count"], rows["errors"]["distinct"], rows["errors"]["top"], rows["errors"]["freq"]) == (0, 0, None, None)
    empty = profiling.describe_categorical(df.limit(0), ["city", "errors"]).collect()
    assert sorted(map(tuple, empty)) == [("city", 0, 0, None, None), ("errors", 0, 0, None, None)]


def test_recent_alerts_do_not_shuffle_the_transactions(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        alerts = lookups.recent_alerts(*(read_table(spark, sf0001, t) for t in ("predictions", "card_txns", "scored_inputs")))
        plan = alerts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_histograms_clip_and_leave_out_missing_values(spark):
    rows = spark.createDataFrame([(True, -9.0, 2.0), (True, 0.0, None), (True, 9.0, -1.0), (False, -1.0, None)],
                                 "is_fraud boolean, a double, b double")
    found = {(r["feature"], r["bin"]): r for r in profiling.class_histograms(rows, ["a", "b"], bins=2, clip=5.0).collect()}
    assert {k: (r["bin_start"], r["bin_end"], r["count"]) for k, r in found.items()} == {
        ("a", 0): (-5.0, 0.0, 1), ("a", 1): (0.0, 5.0, 2), ("b", 0): (1.5, 2.0, 0), ("b", 1): (2.0, 2.5, 1)}
