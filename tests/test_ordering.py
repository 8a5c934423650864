"""Bucket search of the global order."""

from __future__ import annotations

from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import _count_below


@pytest.mark.parametrize("points", [0, 1, 64, 65, 5000])
def test_bucket_of_a_key(spark, points):
    cuts = [float(i) for i in range(points)]
    keys = [None, -1.0, 0.0, 0.5, 63.0, 64.5, 4998.5, 4999.0, 9999.0]
    rows = spark.createDataFrame([(k,) for k in keys], "k double").select("k", _count_below(F.col("k"), cuts).alias("n")).collect()
    assert [r["n"] for r in rows] == [0 if k is None else bisect_left(cuts, k) for k in keys]
