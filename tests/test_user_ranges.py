"""Features computed range by range of users equal those of the whole table; the transactions are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import profiling


@pytest.fixture(scope="module")
def txns(spark):
    start = dt.datetime(2009, 12, 1)
    rows = [(f"TXN_{i:012d}", None if i % 23 == 0 else i % 7, i % 2, start + dt.timedelta(hours=5 * i), float(i % 50) - 3, i % 9 == 0,
             i % 4, "Rome", "Italy", "0", 5411, "chip", "None") for i in range(300)]
    return spark.createDataFrame(rows, "transaction_id string, user_id long, card smallint, timestamp timestamp, amount double, is_fraud boolean, "
                                       "merchant_name long, merchant_city string, merchant_state string, zip string, mcc smallint, use_chip string, errors string")


def test_every_user_is_whole_in_one_range(txns):
    parts = feat.user_ranges(txns, rows=70)
    users = [{r[0] for r in part.select("user_id").distinct().collect()} for part in parts]
    assert len(parts) > 2 and sum(map(len, users)) == 7 and set.union(*users) == set(range(7))
    assert sum(part.count() for part in parts) == txns.where("user_id is not null").count()
    assert len(feat.user_ranges(txns)) == 1 and len(feat.user_ranges(txns.limit(0), rows=1)) == 1


def test_signal_of_parts_is_that_of_the_whole(txns):
    columns = ["amount", "merchant_name", "nothing"]
    rows = txns.where("user_id is not null").withColumn("nothing", F.lit(None).cast("double"))
    first, *others = [profiling.class_sums(part, columns) for part in feat.user_ranges(rows, rows=70)]
    for other in others:
        first = first.unionByName(other)
    assert profiling.signal_of_sums(first, columns).collect() == profiling.fraud_signal(rows, columns).collect()
