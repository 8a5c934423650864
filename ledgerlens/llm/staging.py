"""Intermediate tables in the shared folder, and how texts reach Python tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_work_dir, shuffles_removed

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than space, tab and line or page breaks."""

ROWS_PER_BATCH = 1000
"""Rows handed to a Python task at once; texts can be long, so this stays far below Spark's 10,000."""

HOT_KEYS = 10_000
"""Keys that hold more than this part of all rows are spread over several tasks; there are fewer of them than this."""

_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_texts(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table with long text columns, set to reach Python in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def small_batches(spark: SparkSession) -> None:
    if not 0 < int(spark.conf.get(_BATCH)) <= ROWS_PER_BATCH:
        spark.conf.set(_BATCH, str(ROWS_PER_BATCH))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The files cut the lineage: when executors are lost, later steps reread them
    instead of repeating the work behind them.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    with shuffles_removed(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_spread(rows: DataFrame, facts: DataFrame, on: list[str], size: str, spread: list[str]) -> DataFrame:
    """Inner join of ``rows`` with one fact per key, where no key can fill a task.

    ``size`` is the fact's number of rows. The facts of frequent keys are repeated
    once per part, and ``spread`` names the columns that deal rows to the parts.
    ``facts`` is read three times and should be a stored table.
    """
    share = (facts.agg(F.sum(size)).first()[0] or 0) // HOT_KEYS + 1
    parts = F.ceil(F.col(size) / share).cast("int")
    hot = facts.filter(F.col(size) > share).select(*on, parts.alias("_parts"))
    dealt = rows.join(F.broadcast(hot), on, "left").withColumn("_part", F.pmod(F.xxhash64(*spread), F.coalesce("_parts", F.lit(1))).cast("int"))
    repeated = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(repeated, [*on, "_part"]).drop("_part")
