"""Reading the project's Parquet tables and period scans.

Tables live as ``<folder>/<name>.parquet``. Scans select columns and filter
on raw timestamp ranges so that Catalyst pushes both into the Parquet reader
(``year(ts) <= y`` would not be pushed down; ``ts < literal`` is).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.params import Period
from ledgerlens.session import ensure_utc

TABLES = (
    "card_txn_raw",
    "card_txns",
    "score_requests",
    "predictions",
    "scored_inputs",
    "risk_policies",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder; time fields are interpreted in UTC."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def year_start(year: int) -> Column:
    return F.lit(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc))


def in_years(ts: str | Column, period: Period) -> Column:
    """``ts`` within the inclusive year range, as a pushable range predicate."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= year_start(period.start)) & (col < year_start(period.end + 1))


SCAN_COLUMNS = ["transaction_id", "user_id", "card", "timestamp", "amount", "is_fraud"]


def scan_period(
    txns: DataFrame,
    period: Period = Period(2013, 2014),
    columns: list[str] | None = None,
    ts_col: str = "timestamp",
) -> DataFrame:
    """Chosen columns of the rows whose time lies in the inclusive year range."""
    cols = list(columns or SCAN_COLUMNS)
    return txns.where(in_years(ts_col, period)).select(*cols)


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as a file stream, be it one file or a folder of files to which more are added.

    The schema is fixed from the current files, as streaming sources require.
    """
    ensure_utc(spark)
    schema = spark.read.parquet(table_path(folder, name)).schema
    # A stream takes a single file only by a pattern; this one matches just the table.
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.{{parquet}}")
