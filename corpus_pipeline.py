"""Prepare a document collection for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on,
with their columns unchanged; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exactdup, mixing, neardup, quality, tokens
from ledgerlens.llm.staging import read_texts, small_batches, stored

NEAR_COPY = 80
"""Percent of shingles that near copies share."""

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule; null, empty and very short texts go."""
    small_batches(spark)
    return quality.judge_quality(docs, quality.ANY_SCRIPT_RULES, name="_quality").filter("_quality.kept").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts the document with the largest id; a row that repeats an id and its text goes too."""
    kept = exactdup.exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    digest = exactdup.sha256_digest(F.coalesce("text", F.lit("")))
    rows = docs.withColumn("_digest_of", digest)
    same = rows["doc_id"].eqNullSafe(kept["_id"]) & (rows["_digest_of"] == kept["_digest"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest_of"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near duplicates the document with the smallest id; one without an id comes first.

    Different texts that share an id are judged separately. Texts without words are no one's copy.
    """
    small_batches(spark)
    key = F.xxhash64("doc_id", "text")
    ids = docs.groupBy(key.alias("_key")).agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select(key.alias("_key"), "text")
    groups = stored(neardup.near_duplicates(texts, "_key", similarity=NEAR_COPY).select("_key", "component_id").distinct(), "groups")
    first = groups.join(ids, "_key").groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key")
    dropped = groups.join(first, "_key", "left_anti")
    return docs.join(dropped, F.xxhash64(docs["doc_id"], docs["text"]) == dropped["_key"], "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the proportions of the source weights, repeated where a source is too small.

    A null source is a source of its own; null texts and texts without words count no words.
    """
    return mixing.mix_documents(docs, F.array("source"), SOURCE_WEIGHTS, MIX_SHARE)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids instead of texts, none for a null text; ``intact`` tells that they decode to the same bytes."""
    small_batches(spark)
    encoded = docs.withColumn("_encoded", tokens.encode_checked(F.col("text"), tokens.read_ranks(spark)))
    return encoded.select("doc_id", "lang", "source", "_encoded.token_ids", F.size("_encoded.token_ids").cast("long").alias("n_tokens"), "_encoded.intact")


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored before the next one starts."""
    docs = read_texts(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
