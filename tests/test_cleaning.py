"""Cleaning of dirty raw lines, rejects, deduplication and the serving load."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = ("user_id long, card short, txn_year short, txn_month byte, txn_day byte, txn_time string, "
              "amount string, use_chip string, merchant_name long, merchant_city string, merchant_state string, "
              "zip string, mcc short, errors string, fraud_label string")

# Dirty export lines made up for the test: impossible dates, bad times and amounts, padding, odd labels.
RAW = [
    (1, 0, 2004, 2, 30, "07:44", "$10.00", "Swipe Transaction", 5, "Austin", "TX", "73301.0", 5411, None, "No"),
    (1, 0, 2005, 1, 2, "10:30:15", "$1,234.50", " Chip Transaction ", 5, " Austin ", " TX ", "73301", 5411,
     "Bad PIN,Bad CVV,", "Yes"),
    (1, 0, 2005, 1, 2, "24:10", "$3.00", "Swipe Transaction", 5, "Austin", "TX", "73301.0", 5411, None, "No"),
    (1, 0, 2005, 1, 2, "12:3x", "$3.00", "Swipe Transaction", 5, "Austin", "TX", "73301.0", 5411, None, "No"),
    (1, 0, 2005, 1, 3, "9:05", "$12.3o", "Swipe Transaction", 5, "Austin", "TX", "73301.0", 5411, None, "No"),
    (1, 0, 2005, 1, 3, "9:05", "N/A", "Swipe Transaction", 5, "Austin", "TX", "73301.0", 5411, None, "No"),
    (1, 0, 2005, 1, 3, "9:06", "$0.00", "Online Transaction", 6, "ONLINE", None, None, 4829, None, "yes"),
    (1, 0, 2005, 1, 3, "9:07", "$400.00", None, 7, None, "CA", "90001.0", 5812, "Bad Card Number,", None),
    (1, 1, 2005, 1, 3, "9:08", "$-20.00", "Swipe Transaction", 8, "Springfield", "IL", "62701.0", 5411,
     "Bad Expiration,", "No "),
    (1, 1, 2005, 1, 3, "9:08", "$-20.00", "Swipe Transaction", 9, "Shelbyville", "IL", "62565.0", 5411, None, "No"),
    (1, 1, 2005, 1, 3, "9:08", "$-20.00", "Swipe Transaction", 8, "Springfield", "IL", "62701.0", 5411,
     "Bad Expiration,", "No "),
    (1, 0, 2005, 1, 4, None, "$5.00", "Swipe Transaction", 5, "Austin", "TX", "73301.0", 5411, None, "No"),
    (1, 0, 2005, 1, 4, "10:00", "", "Swipe Transaction", 5, "Austin", "TX", "73301.0", 5411, None, "No"),
]


def test_rows_of_one_time_are_numbered_in_several_tasks(spark, tmp_path):
    from pyspark.sql import functions as F

    from ledgerlens.functions.ordering import write_numbered

    same_time = spark.range(20_000).select(F.lit(7).alias("t"), F.xxhash64("id").alias("x"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or so few rows would share a task
    try:
        numbered = write_numbered(same_time, ["t", "x"], str(tmp_path / "rows"), "n", after=5)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    rows = numbered.orderBy("x").collect()
    assert [r["n"] for r in rows] == list(range(6, 20_006))
    ranges = spark.read.parquet(str(tmp_path / "rows")).select(F.shiftright("_place", 33).alias("r")).groupBy("r").count().collect()
    assert max(r["count"] for r in ranges) < 10_000
    assert write_numbered(same_time.limit(0), ["t", "x"], str(tmp_path / "none"), "n").count() == 0
