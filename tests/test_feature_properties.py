"""Properties of the whole feature table: independent of partitioning and input order,
and unchanged for earlier rows when later rows are added (with the fits fixed)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.params import FEATURE_COLUMNS
from ledgerlens.sources.tables import read_table


def table(txns, enc, fills):
    out = feat.feature_table(txns, enc, fills).select("transaction_id", *FEATURE_COLUMNS)
    return {r["transaction_id"]: tuple(r) for r in out.collect()}


def test_partitioning_and_order_do_not_matter(spark, sf0001):
    txns = read_table(spark, sf0001, "card_txns")
    enc, fills = feat.fit_mcc_frequency(txns), feat.fit_cold_start(txns)
    enc, fills = spark.createDataFrame(enc.collect(), enc.schema), spark.createDataFrame(fills.collect(), fills.schema)
    a = table(txns, enc, fills)
    b = table(txns.repartition(7).orderBy(F.rand(3)), enc, fills)
    assert a == b and len(a) == txns.count()


def test_later_rows_do_not_change_earlier_features(spark, sf0001):
    txns = read_table(spark, sf0001, "card_txns")
    enc, fills = feat.fit_mcc_frequency(txns), feat.fit_cold_start(txns)
    enc, fills = spark.createDataFrame(enc.collect(), enc.schema), spark.createDataFrame(fills.collect(), fills.schema)
    cut = F.lit(dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc))
    full = table(txns, enc, fills)
    early = table(txns.where(F.col("timestamp") < cut), enc, fills)
    assert early and all(full[k] == v for k, v in early.items())
