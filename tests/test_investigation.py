"""Stolen-card merchants and alert cases on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

from ledgerlens.operators import investigation

START = dt.datetime(2012, 3, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def test_cards_with_fraud_within_thirty_days(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 3), rng.randint(0, 5), 0, START + rng.randint(0, 200) * DAY / 2, rng.random() < 0.1, rng.random() < 0.1) for _ in range(900)]
    rows += [(9, 7, 0, START, False, False), (8, 7, 0, START + 30 * DAY, True, True),  # exactly 30 days later counts
             (9, 8, 0, START, False, False), (8, 8, 0, START, True, False),  # fraud at the same time does not
             (9, 8, 0, START, False, False)]
    txns = spark.createDataFrame(rows, "merchant_name long, user_id long, card short, timestamp timestamp, is_fraud boolean, is_refund boolean")
    expected = {}
    for merchant, user, _, t, fraud, refund in rows:
        if not fraud and not refund:
            hit = any(u == user and f and t < ft <= t + 30 * DAY for _, u, _, ft, f, _ in rows)
            cards = expected.setdefault(merchant, {})
            cards[user] = cards.get(user, False) or hit
    found = {r["merchant_name"]: (r["cards"], r["hit_cards"]) for r in investigation.compromise_points(txns).collect()}
    assert found == {m: (len(c), sum(c.values())) for m, c in expected.items()} and found[9] == (2, 1)
    honest = investigation.compromise_points(txns.where("not is_fraud"))
    assert {r["hit_cards"] for r in honest.collect()} == {0}


def test_cases_end_after_a_day_without_alerts(spark):
    hours = [0, 24, 47, 71, 95, 96, 200]  # every gap but the last is at most a day, so the first case lasts four days
    txns = [(f"TXN_{i}", 1, 0, START + h * DAY / 24, 10.5) for i, h in enumerate(hours)] + [("TXN_x", 1, 1, START, None), ("USER_1", 5, 5, START, 1.0)]
    alerts = [(f"TXN_{i}", True, 2.25) for i in range(len(hours))] + [
        ("TXN_0", True, 7.0), ("TXN_0", False, 99.0), ("TXN_x", True, None), ("USER_1", True, 1.0), ("unknown", True, 1.0)]
    columns = "transaction_id string, user_id long, card short, timestamp timestamp, amount double"
    predictions = spark.createDataFrame(alerts, "transaction_id string, is_alert boolean, expected_exposure double").repartition(4)
    inputs = spark.createDataFrame([("USER_1", 2, 3, START, 4.0)], columns)
    cases = investigation.alert_cases(predictions, spark.createDataFrame(txns, columns), inputs)
    found = sorted((r["user_id"], r["card"], r["alerts"], r["total_amount"], r["total_exposure"], r["last_txn"] - r["first_txn"]) for r in cases.collect())
    assert found == [(1, 0, 1, 10.5, 2.25, 0 * DAY), (1, 0, 6, 63.0, 18.25, 4 * DAY), (1, 1, 1, 0.0, 0.0, 0 * DAY), (2, 3, 1, 4.0, 1.0, 0 * DAY)]
