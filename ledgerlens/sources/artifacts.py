"""Fitted artifacts (encodings, fill values, models) stored per model version.

Each artifact is a Parquet table under ``<root>/<version>/<name>``. Loading
an artifact that was never saved is an error, never an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException


class MissingArtifact(FileNotFoundError):
    pass


def artifact_path(root: str, version: str, name: str) -> str:
    return f"{root.rstrip('/')}/{version}/{name}"


def save(df: DataFrame, root: str, version: str, name: str) -> str:
    path = artifact_path(root, version, name)
    df.write.mode("overwrite").parquet(path)
    return path


def load(spark: SparkSession, root: str, version: str, name: str) -> DataFrame:
    path = artifact_path(root, version, name)
    found = read_if_written(spark, path)
    if found is None:
        raise MissingArtifact(f"artifact {name!r} of version {version!r} not found at {path}")
    return found


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written; other failures are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
