"""Jobs over a folder of text tables; each takes ``(spark, folder)`` and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exactdup, langid, licenses, mixing, neardup, passages, quality, ranking, tokens, toxicity, urlfilter, warc
from ledgerlens.llm.staging import read_texts

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
HELD_OUT_FOLD = 2
"""Of four folds by the id's checksum, the one that no language model sees."""

TOXICITY_FOLDS = 5
"""The first of these folds by the id's checksum is not used to learn toxicity."""


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of the other folds."""
    docs = read_texts(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_FOLD, F.lit(False))
    model = langid.train_languages(docs.filter(~held_out))
    return langid.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.pred").alias("lang_pred"), "language.score", "language.accepted")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    archives = warc.write_archives(read_texts(spark, folder, "pages"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = tokens.read_ranks(spark)
    encoded = tokens.encode_documents(read_texts(spark, folder, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(tokens.decode_tokens(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    sized = mixing.sized_documents(read_texts(spark, folder, "documents"), F.array("source"))
    plan, source_sizes, targets = mixing.plan_mix(sized, SOURCE_WEIGHTS, MIX_SHARE)
    sources = spark.createDataFrame([([s], source_sizes[s], targets[s]) for s in targets], "pattern array<string>, source_size long, target double")
    copies = F.col("copies") + F.coalesce((F.col("place") <= F.col("last_place")).cast("long"), F.lit(0))
    return (sized.join(F.broadcast(plan), "pattern").join(F.broadcast(sources), "pattern")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken")))


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exactdup.exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("digest", "text_sha256")


def check_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.judge_quality(read_texts(spark, folder, "documents").select("doc_id", "text"), counts=counts)
    failed = "quality.n_words < 10 or 100 * quality.n_repeat_words > 20 * quality.n_words"
    return judged.select("doc_id", *(f"quality.{c}" for c in counts), F.expr(failed).alias("base_failed"), "quality.kept")


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which allow or block rule decides about every page's URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return urlfilter.filter_urls(pages, URL_RULES).select("page_id", "url_match.*")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate texts that every document belongs to."""
    return neardup.near_duplicates(read_texts(spark, folder, "documents"), similarity=85)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages that occur more than once.

    ``text`` is the remaining text; bytes of a character that a cut has split are replaced in it, but not in the digest.
    """
    cut = passages.remove_repeats(read_texts(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match every benchmark item best."""
    queries = spark.read.parquet(f"{folder}/benchmark.parquet")
    return ranking.rank_documents(read_texts(spark, folder, "documents"), queries)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled documents of four folds in five."""
    docs = read_texts(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % TOXICITY_FOLDS == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    weights = toxicity.train_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
