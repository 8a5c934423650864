"""Feature values on the purchases of two users, worked out by hand."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.functions.frames import HOUR_US
from ledgerlens.params import FEATURES

UTC = dt.timezone.utc

PURCHASES = [
    # user, card, time, amount, mcc, channel, merchant, state, city, fraud
    (7, 2, dt.datetime(2003, 6, 2, 8, 0, tzinfo=UTC), 20.0, 5541, "chip", 31, "WA", "Yakima", False),
    (7, 2, dt.datetime(2003, 6, 2, 8, 40, tzinfo=UTC), 40.0, 5541, "chip", 31, "WA", "Yakima", False),
    (7, 2, dt.datetime(2003, 6, 2, 9, 20, tzinfo=UTC), 60.0, 4121, "online", 32, "ONLINE", "ONLINE", False),
    (7, 2, dt.datetime(2003, 6, 2, 18, 0, tzinfo=UTC), 100.0, 5541, "chip", 33, "OR", "Salem", False),
    (7, 5, dt.datetime(2003, 6, 3, 7, 0, tzinfo=UTC), 10.0, 5541, "chip", 32, "WA", "Spokane", False),
    (9, 0, dt.datetime(2012, 2, 29, 12, 0, tzinfo=UTC), 75.0, 4121, "swipe", 40, "ID", "Boise", True),
    (9, 0, dt.datetime(2012, 2, 29, 12, 30, tzinfo=UTC), 25.0, 9999, "swipe", 41, "ID", "Boise", False),
]
SCHEMA = ("user_id long, card short, timestamp timestamp, amount double, mcc short, use_chip string, "
          "merchant_name long, merchant_state string, merchant_city string, is_fraud boolean")


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [(f"T{i}",) + r for i, r in enumerate(PURCHASES)]
    df = spark.createDataFrame(rows, "transaction_id string, " + SCHEMA)
    return df.withColumn("is_refund", F.col("amount") < 0).withColumn("is_high_value", F.col("amount") >= 400) \
        .withColumn("errors", F.lit("None"))


def by_id(df, column):
    return [r[column] for r in df.orderBy("transaction_id").collect()]


def test_temporal(spark, purchases):
    t = feat.temporal_features(purchases)
    assert by_id(t, "day_of_week") == [0, 0, 0, 0, 1, 2, 2]


def test_gap_and_velocity(purchases):
    card = feat.history_frames(purchases, "card")
    user = feat.history_frames(purchases, "user")
    gaps = feat.minutes_since_last_txn(purchases, card)
    assert by_id(gaps, "minutes_since_last_txn") == [-1, 40, 40, 520, -1, -1, 30]
    assert by_id(card, "card_txn_count_60min") == [0, 1, 2, 1, 0, 0, 1]
    assert by_id(user, "user_txn_count_30d") == [0, 1, 2, 3, 4, 0, 1]


def test_spend_and_zscore(purchases):
    card = feat.history_frames(purchases, "card")
    z = feat.zscore_columns(purchases.select("transaction_id", "amount").join(card, "transaction_id"))
    means = by_id(z, "card_spend_mean_365d")
    stds = by_id(z, "card_spend_std_365d")
    zs = by_id(z, "card_amount_zscore_365d")
    assert means == [None, None, None, 40.0, None, None, None]
    assert stds == [None, None, None, 20.0, None, None, None]
    assert zs == [None, None, None, 3.0, None, None, None]


@pytest.mark.parametrize("slice_minutes", [15, 30])
def test_frames_do_not_depend_on_slicing(purchases, slice_minutes):
    base = feat.history_frames(purchases, "user").orderBy("transaction_id").collect()
    other = feat.history_frames(purchases, "user", slice_us=slice_minutes * HOUR_US // 60).orderBy("transaction_id").collect()
    assert base == other


def test_slice_must_divide_windows(purchases):
    with pytest.raises(ValueError):
        feat.history_frames(purchases, "user", slice_us=7 * HOUR_US)


def test_novelty(purchases):
    n = feat.novelty_flags(purchases)
    assert by_id(n, "card_is_new_merchant") == [1, 0, 1, 1, 1, 1, 1]
    assert by_id(n, "user_is_new_merchant") == [1, 0, 1, 1, 0, 1, 1]
    assert by_id(n, "card_is_new_state") == [1, 0, 0, 1, 1, 1, 0]
    assert by_id(n, "card_is_new_city") == [1, 0, 0, 1, 1, 1, 0]
    assert by_id(n, "user_is_new_state") == [1, 0, 0, 1, 0, 1, 0]


def test_distinct_cards(purchases, spark):
    assert by_id(feat.distinct_cards_used(purchases), "distinct_cards_used_1440min") == [0, 1, 1, 1, 1, 0, 1]
    rows = [
        (3, 4, dt.datetime(2007, 7, 7, 6, 0, tzinfo=UTC)),
        (3, 8, dt.datetime(2007, 7, 7, 6, 5, tzinfo=UTC)),
        (3, 4, dt.datetime(2007, 7, 7, 6, 10, tzinfo=UTC)),
        (3, 1, dt.datetime(2007, 7, 8, 6, 7, tzinfo=UTC)),
        (3, 1, dt.datetime(2007, 7, 8, 7, 0, tzinfo=UTC)),
    ]
    rows = [(f"D{i}",) + r for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id long, card short, timestamp timestamp")
    assert by_id(feat.distinct_cards_used(df), "distinct_cards_used_1440min") == [0, 1, 2, 1, 1]


def test_encoding_and_fills(purchases):
    enc = feat.fit_mcc_frequency(purchases)
    got = by_id(feat.apply_mcc_frequency(purchases, enc), "mcc_frequency")
    assert got == pytest.approx([0.8, 0.8, 0.2, 0.8, 0.8, 0.2, 0])
    fills = {r["feature"]: r["fill_value"] for r in feat.fit_cold_start(purchases).collect()}
    assert len(fills) == 20
    assert fills["card_spend_mean_30d"] == pytest.approx(46.0)
    assert fills["user_spend_std_365d"] == pytest.approx(35.7771, abs=1e-4)
    assert fills["card_txn_count_60min"] == 0.0


def test_feature_table_has_no_nulls(purchases):
    from ledgerlens.params import FEATURE_COLUMNS
    t = feat.feature_table(purchases, feat.fit_mcc_frequency(purchases), feat.fit_cold_start(purchases))
    assert t.count() == 7
    nulls = t.select([F.count_if(F.col(c).isNull()).alias(c) for c in FEATURE_COLUMNS]).first().asDict()
    assert set(nulls.values()) == {0}


def test_equal_times_and_refunds(spark):
    rows = [
        ("A1", 5, 0, dt.datetime(2010, 1, 1, 12, 0, tzinfo=UTC), 10.0),
        ("A2", 5, 0, dt.datetime(2010, 1, 1, 12, 0, tzinfo=UTC), -4.0),
        ("A3", 5, 0, dt.datetime(2010, 1, 1, 12, 0, tzinfo=UTC), 10.0),
        ("A4", 5, 0, dt.datetime(2010, 1, 1, 13, 0, tzinfo=UTC), 10.0),
        ("A5", 5, 0, dt.datetime(2010, 1, 1, 13, 0, tzinfo=UTC), 10.0),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, user_id long, card short, timestamp timestamp, "
                                     "amount double")
    f = feat.history_frames(df, "card").orderBy("transaction_id").collect()
    # A4 and A5 are exactly 60 minutes after A1-A3: those leave the window, but A3 (the last row at or
    # before t - 60min) stays in the frame as the extra row; A2 is a refund and never counts.
    assert [r["card_txn_count_60min"] for r in f] == [0, 1, 1, 1, 2]
    assert [r["card_txn_count_1440min"] for r in f] == [0, 1, 1, 2, 3]
    assert [r["card_spend_std_30d"] for r in f] == [None, None, None, None, 0.0]


def test_any_window_length(purchases):
    five = replace(FEATURES, velocity_windows={"5min": 300_000_000}, spend_windows={})
    counts = feat.history_frames(purchases, "card", five)
    assert counts.columns == ["transaction_id", "card_txn_count_5min", "prev_ts_us"] and counts.count() == purchases.count()


def test_distinct_cards_of_a_user_with_many_cards(spark):
    """Counts equal a direct count over 100 cards, with equal times, a row exactly a day back and a null card."""
    start = dt.datetime(2010, 1, 1, tzinfo=UTC)
    rows = [(f"M{i:04d}", 1, i * 37 % 100, start + dt.timedelta(minutes=i // 2 * 30)) for i in range(600)]
    rows.append(("M9999", 1, None, rows[-1][3]))
    df = spark.createDataFrame(rows, "transaction_id string, user_id long, card short, timestamp timestamp")
    got = {r["transaction_id"]: r["distinct_cards_used_1440min"] for r in feat.distinct_cards_used(df).collect()}
    day = dt.timedelta(days=1)
    expected = {r[0]: len({e[2] for e in rows[:i] if e[3] >= r[3] - day} - {None}) for i, r in enumerate(rows)}
    assert got == expected and max(got.values()) > 64


def test_frames_reach_the_last_row_before_a_long_pause(spark):
    """A purchase years back, on another card too, is still the frame's extra row."""
    rows = [("L1", 6, 1, dt.datetime(2001, 3, 1, tzinfo=UTC), 8.0), ("L2", 6, 2, dt.datetime(2001, 4, 1, tzinfo=UTC), 9.0),
            ("L3", 6, 1, dt.datetime(2009, 5, 1, tzinfo=UTC), 7.0), ("L4", 6, 1, dt.datetime(2009, 5, 2, tzinfo=UTC), 6.0)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id long, card short, timestamp timestamp, amount double")
    both = feat.with_history(df)
    assert by_id(both, "card_txn_count_365d") == [0, 0, 1, 2]
    assert by_id(both, "user_txn_count_365d") == [0, 1, 1, 2]
    assert by_id(both, "user_prev_us")[2] == 986_083_200_000_000


def test_feature_table_does_not_join_its_parts_by_id(purchases, capsys):
    """The rows travel with their history, so no part has to be shuffled again to meet the others."""
    feat.feature_table(purchases, feat.fit_mcc_frequency(purchases)).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
