"""Yearly drift verdicts and the audit table that keeps them."""

from __future__ import annotations

import datetime as dt

from ledgerlens.operators import drift
from ledgerlens.params import Period

SCHEMA = "timestamp timestamp, amount double, mcc short, use_chip string, is_high_value boolean"


def day(year: int, n: int) -> dt.datetime:
    return dt.datetime(year, 1, 1, n % 24, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def test_years_without_rows_and_with_drift(spark):
    rows = [(day(y, n), float(n % 9), 5411, "chip", False) for y in (2009, 2011, 2013) for n in range(216)]
    rows += [(day(2014, n), 100.0 + n % 9, 5411, "online", False) for n in range(216)]
    history = drift.drift_history(spark.createDataFrame(rows, SCHEMA), Period(2009, 2010)).orderBy("year").collect()
    assert [(r["year"], r["n_rows"], r["drifted_features"]) for r in history] == [
        (2011, 216, []), (2012, 0, []), (2013, 216, []), (2014, 216, ["amount", "is_chip", "is_online"])]
    assert [r["dataset_drift"] for r in history] == [False, False, False, True] and {r["n_features"] for r in history} == {6}
    assert drift.drift_history(spark.createDataFrame([], SCHEMA)).count() == 0
