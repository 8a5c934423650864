"""Exact duplicates, combined in three steps so that no text can overload one task.

Equal rows meet first within each input partition, then within a salted part
of their digest group, and only one winner per salt reaches the last step.
The text itself is part of the key in every step, so a digest that two texts
share never merges them. The rows of a large group learn its winner in several
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import join_spread, stored

SALTS = 32


def sha256_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", digest=sha256_digest, salts: int = SALTS) -> DataFrame:
    """One row per input row: ``id_col``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    A null text counts as empty. The largest id of each group stays; a null id
    is smaller than any other. Rows that repeat an id together with its text are
    one document and share its verdict.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body")).withColumn("digest", digest(F.col("body")))
    # Map-side aggregation removes the copies within a partition; the salt is the partition they came from.
    salted = (rows.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "salt", "body").agg(F.max("id").alias("keep_id"), F.count("*").alias("n")))
    winners = stored(salted.groupBy("digest", "body").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")).drop("body"), "copies")

    light = rows.select("id", "digest")
    shared = winners.groupBy("digest").count().filter("count > 1").select("digest")
    if shared.isEmpty():
        judged = join_spread(light, winners, ["digest"], "group_size", ["id"])
    else:  # different texts with one digest: these rows are told apart by their text
        bodies = rows.join(winners.join(shared, "digest", "left_semi"), ["digest"]).filter(F.col("id").eqNullSafe(F.col("keep_id")))
        bodies = bodies.groupBy("digest", "body").agg(F.max(F.struct("keep_id", "group_size")).alias("top")).select("digest", "body", "top.*")
        judged = (join_spread(light, winners.join(shared, "digest", "left_anti"), ["digest"], "group_size", ["id"])
                  .unionByName(rows.join(bodies, ["digest", "body"]).drop("body")))
    return judged.select(F.col("id").alias(id_col), "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
