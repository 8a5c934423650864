"""Language identification with interpolated Kneser-Ney character models.

Every language gets a trigram model of its lower-cased letters, with any run of
other characters read as one space. The models' log-probabilities lie in arrays
sorted by n-gram hash, one column per language. Every trigram is kept: arrays too
large for one broadcast are dealt to parts by the trigrams' middle character,
which all the shorter n-grams of a trigram's smoothing share, so that each part
is fitted and looked up by itself. A text gets the language with
the lowest cross-entropy per character; the score and the rejection limits are
calibrated on all labelled texts, each scored by models that have not seen it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stored

UNKNOWN = "und"
BLOCK = 500_000
"""Characters worked on at once."""

PART_VALUES = 8_000_000
"""Log-probabilities that one part of a model should hold."""

SHARPNESS = [2.0**i for i in range(9)]
"""How strongly differences in cross-entropy may count in the score; calibration chooses."""

_BITS = 21  # of a code point
_SPACE = np.uint64(32)
_LOW, _MID = (1 << _BITS) - 1, (1 << 2 * _BITS) - 1


class Table(NamedTuple):
    """Values per n-gram, sorted by the n-gram's hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, values: np.ndarray) -> Table:
        hashes = _mix(grams)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each n-gram, and whether it is there."""
        wanted = _mix(grams)
        rows = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return rows, self.hashes[rows] == wanted


class Letters(NamedTuple):
    """What single characters tell, for all parts."""

    unigrams: Table  # probability per language
    unseen: np.ndarray  # probability of an unknown character


class Part(NamedTuple):
    """The n-grams of some middle characters."""

    trigrams: Table  # log-probability per language
    bigrams: Table  # probability per language
    contexts: Table  # weight left for the shorter context, per language
    single: Table  # weight left after one character of context
    letters: Letters


class Model(NamedTuple):
    langs: list[str]
    parts: list[Broadcast]  # trigrams belong to the part that the code of their middle character leaves as remainder
    sharpness: float = 20.0
    limits: tuple[float, ...] = ()


def _mix(keys: np.ndarray) -> np.ndarray:
    """A one-to-one 64-bit hash."""
    keys = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _codes(text: str) -> np.ndarray:
    """Code points of the lower-cased letters between single spaces, with a space at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    space = ~_letters()[codes]
    keep = np.r_[True, ~(space[1:] & space[:-1])]
    return np.where(space, _SPACE, codes)[keep]


def _blocks(texts: Iterator[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Trigrams and the number of the text each comes from; texts without letters yield none."""
    grams, owners, held = [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text or ""), BLOCK):
            codes = _codes(text[start:start + BLOCK])  # a cut counts as a word's end
            if len(codes) > 2:
                grams.append(codes[:-2] << np.uint64(2 * _BITS) | codes[1:-1] << np.uint64(_BITS) | codes[2:])
                owners.append(np.full(len(codes) - 2, number))
                held += len(codes)
            if held >= BLOCK:
                yield np.concatenate(grams), np.concatenate(owners)
                grams, owners, held = [], [], 0
    if grams:
        yield np.concatenate(grams), np.concatenate(owners)


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """lang, gram and count over all texts; each task adds up its own texts first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for grams, _ in _blocks(texts):
                    found, counts = np.unique(grams, return_counts=True)
                    if lang in sums:
                        found, place = np.unique(np.concatenate([sums[lang][0], found]), return_inverse=True)
                        counts = np.bincount(place, np.concatenate([sums[lang][1], counts])).astype(np.int64)
                    sums[lang] = found, counts
        for lang, (found, counts) in sums.items():
            yield pd.DataFrame({"lang": lang, "gram": found.astype(np.int64), "n": counts})

    return (labelled.select("text", "lang").mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _discounts(counts: DataFrame, n: str, langs: list[str]) -> np.ndarray:
    """Per language, what Kneser-Ney smoothing takes from every count."""
    found = {r["lang"]: r for r in counts.groupBy("lang").agg(F.count_if(F.col(n) == 1).alias("once"), F.count_if(F.col(n) == 2).alias("twice")).collect()}
    return np.array([r["once"] / (r["once"] + 2 * r["twice"]) if r["once"] and r["twice"] else 0.5 for r in map(found.get, langs)])


def _smoothed(counts: np.ndarray, context: np.ndarray, less: float) -> tuple[np.ndarray, np.ndarray]:
    """Discounted share of each n-gram in its context, and what each context leaves for shorter ones."""
    total, kinds = np.bincount(context, counts), np.bincount(context)
    return (counts - less) / total[context], np.where(kinds > 0, less * kinds / np.maximum(total, 1), 1.0)


def _fit_letters(kinds: pd.DataFrame, less: np.ndarray, langs: list[str]) -> Letters:
    """Characters by the number of different ones before them; there are no more rows than letters in each language."""
    chars = np.unique(kinds["char"].to_numpy(np.uint64))
    values, unseen = np.empty((len(chars), len(langs))), np.empty(len(langs))
    for i, lang in enumerate(langs):
        own = kinds[kinds["lang"] == lang]
        share, left = _smoothed(own["kinds"].to_numpy(), np.zeros(len(own), int), less[i])
        unseen[i] = left[0] / (len(chars) + 1)
        values[:, i] = unseen[i]
        values[np.searchsorted(chars, own["char"].to_numpy(np.uint64)), i] += share
    return Letters(Table.of(chars, values), unseen)


def _fit_part(lang: np.ndarray, gram: np.ndarray, n: np.ndarray, letters: Letters, less3: np.ndarray, less2: np.ndarray) -> Part:
    """Interpolated Kneser-Ney models from all trigrams of some middle characters."""
    grams = np.unique(gram)
    pairs, ends = np.unique(grams & np.uint64(_MID), return_inverse=True)
    heads, starts = np.unique(grams >> np.uint64(_BITS), return_inverse=True)
    chars, first = np.unique(pairs >> np.uint64(_BITS), return_inverse=True)
    last = letters.unigrams.values[letters.unigrams.find(pairs & np.uint64(_LOW))[0]]
    shape = len(letters.unseen)
    p3, left3 = np.empty((len(grams), shape), np.float32), np.ones((len(heads), shape))
    p2, left2 = np.empty((len(pairs), shape)), np.ones((len(chars), shape))
    for i in range(shape):
        own = lang == i
        at = np.searchsorted(grams, gram[own])
        # Shorter n-grams count the different characters before them, not their occurrences.
        kinds = np.bincount(ends[at], minlength=len(pairs))
        seen = kinds > 0
        share, left = _smoothed(kinds[seen], first[seen], less2[i])
        left2[:len(left), i] = left
        p2[:, i] = left2[first, i] * last[:, i]
        p2[seen, i] += share
        share, left = _smoothed(n[own], starts[at], less3[i])
        left3[:len(left), i] = left
        whole = left3[starts, i] * p2[ends, i]
        whole[at] += share
        p3[:, i] = np.log(whole)
    return Part(Table.of(grams, p3), Table.of(pairs, p2), Table.of(heads, left3), Table.of(chars, left2), letters)


def fit_models(counts: DataFrame) -> Model:
    """Models of all languages from all their trigrams; the driver holds one part at a time."""
    spark = counts.sparkSession
    langs = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    if not langs:
        return Model([], [])
    pairs = counts.groupBy("lang", F.col("gram").bitwiseAND(F.lit(_MID)).alias("pair")).agg(F.count("*").alias("kinds"))
    singles = stored(pairs.groupBy("lang", F.col("pair").bitwiseAND(F.lit(_LOW)).alias("char")).agg(F.count("*").alias("kinds")), "letters")
    letters = _fit_letters(singles.toPandas(), _discounts(singles, "kinds", langs), langs)
    less3, less2 = _discounts(counts, "n", langs), _discounts(pairs, "kinds", langs)
    size = counts.agg(F.approx_count_distinct("gram")).first()[0] * len(langs)
    number = -(-size // PART_VALUES)
    place = F.array_position(F.lit(langs), F.col("lang")) - 1
    middle = F.shiftright("gram", _BITS).bitwiseAND(F.lit(_LOW))
    parts = []
    for part in range(number):
        rows = counts.filter(middle % number == part).select(place.cast("int").alias("lang"), "gram", "n").toArrow()
        lang, gram, n = (rows[c].to_numpy() for c in ("lang", "gram", "n"))
        parts.append(spark.sparkContext.broadcast(_fit_part(lang, gram.astype(np.uint64), n, letters, less3, less2)))
    return Model(langs, parts)


def _log_probabilities(part: Part, grams: np.ndarray) -> np.ndarray:
    """One row per trigram, one column per language; unknown trigrams fall back on shorter ones."""
    rows, known = part.trigrams.find(grams)
    out = part.trigrams.values[rows]
    if not known.all():
        rest = grams[~known]

        def look(table: Table, keys: np.ndarray, otherwise) -> np.ndarray:
            rows, there = table.find(keys)
            return np.where(there[:, None], table.values[rows], otherwise)

        pair = rest & np.uint64(_MID)
        shorter = look(part.single, pair >> np.uint64(_BITS), 1.0) * look(part.letters.unigrams, pair & np.uint64(_LOW), part.letters.unseen)
        out[~known] = np.log(look(part.contexts, rest >> np.uint64(_BITS), 1.0) * look(part.bigrams, pair, shorter))
    return out


def score_texts(part: Part, texts: list[str | None], number: int = 0, of: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Summed log-probability per language, and the number of characters scored, over the trigrams of part ``number``."""
    sums, sizes = np.zeros((len(texts), len(part.letters.unseen))), np.zeros(len(texts), int)
    for grams, owners in _blocks(texts):
        if of > 1:
            mine = (grams >> np.uint64(_BITS) & np.uint64(_LOW)) % np.uint64(of) == number
            grams, owners = grams[mine], owners[mine]
            if not len(grams):
                continue
        starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
        np.add.at(sums, owners[starts], np.add.reduceat(_log_probabilities(part, grams), starts, axis=0, dtype=np.float64))
        np.add.at(sizes, owners[starts], np.diff(np.r_[starts, len(owners)]))
    return sums, sizes


def _with_sums(docs: DataFrame, model: Model, text: str) -> DataFrame:
    """Add ``_fit``: sums and size over all parts. The rows are stored between two parts, so a task holds one part only."""

    def scorer(number: int):
        shared, of = model.parts[number], len(model.parts)

        @F.pandas_udf("sums array<double>, size long")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                sums, sizes = score_texts(shared.value, texts.tolist(), number, of)
                yield pd.DataFrame({"sums": list(sums), "size": sizes})

        return score

    docs = docs.withColumn("_fit", scorer(0)(F.col(text)))
    for number in range(1, len(model.parts)):
        docs = stored(docs, "language-sums").withColumn("_more", scorer(number)(F.col(text)))
        sums = F.zip_with("_fit.sums", "_more.sums", lambda a, b: a + b)
        docs = docs.withColumn("_fit", F.struct(sums.alias("sums"), (F.col("_fit.size") + F.col("_more.size")).alias("size"))).drop("_more")
    return docs


def _odds(sums: Column, size: Column, sharpness: float, place: Column) -> Column:
    """Confidence, from 0 to 1, in the language at ``place``."""
    best = F.array_max(sums)
    weight = lambda one: F.exp(sharpness * (one - best) / size)
    return weight(F.get(sums, place - 1)) / F.aggregate(sums, F.lit(0.0), lambda total, one: total + weight(one))


def _unseen_fits(model: Model, held: DataFrame) -> DataFrame:
    """Per text ``lang``, its cross-entropy there and the log-loss of each sharpness; null for texts without letters and unknown languages."""
    place = F.array_position(F.lit(model.langs), F.col("lang")).cast("int")
    sums, size = F.col("_fit.sums"), F.nullif(F.col("_fit.size"), F.lit(0))
    # No filter: it would have every text scored twice.
    return _with_sums(held.select("text", "lang"), model, "text").select(
        "lang", (-F.get(sums, place - 1) / size).alias("entropy"),
        *[(-F.log(_odds(sums, size, s, place) + 1e-9)).alias(f"loss_{i}") for i, s in enumerate(SHARPNESS)])


def _calibrate(model: Model, fits: DataFrame) -> Model:
    """Sharpness with the least log-loss on unseen texts, and each language's limit of cross-entropy."""
    rows = fits.groupBy("lang").agg(
        F.percentile_approx("entropy", 0.99, 10_000).alias("high"), F.stddev_pop("entropy").alias("spread"),
        *[F.sum(f"loss_{i}").alias(f"loss_{i}") for i in range(len(SHARPNESS))]).filter("high is not null").collect()
    limits = {r["lang"]: r["high"] + 3 * r["spread"] for r in rows}
    model = model._replace(limits=tuple(limits.get(lang, float("inf")) for lang in model.langs))
    if not rows:
        return model
    losses = [sum(r[f"loss_{i}"] for r in rows) for i in range(len(SHARPNESS))]
    return model._replace(sharpness=SHARPNESS[losses.index(min(losses))])


def train_languages(labelled: DataFrame) -> Model:
    """Models and calibration from rows with ``text`` and ``lang``; rows with a null in either are left out.

    All texts train and all calibrate: each half, split by the texts' hash, is scored by models of the other half.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    halves = [labelled.filter(F.pmod(F.xxhash64("text"), F.lit(2)) == i) for i in range(2)]
    counts = [stored(count_trigrams(half), "trigrams") for half in halves]
    model = fit_models(stored(counts[0].unionByName(counts[1]).groupBy("lang", "gram").agg(F.sum("n").alias("n")), "trigrams"))
    others = [(fit_models(count), half) for count, half in zip(counts, reversed(halves))]
    fits = [_unseen_fits(other, half) for other, half in others if other.langs]
    return _calibrate(model, reduce(DataFrame.unionByName, fits)) if fits else model


def identify_languages(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``language``: pred, score (0 to 1), cross_entropy and accepted.

    ``pred`` is ``und`` with score 0 when the text is null, has no letter or no
    language was learned. ``accepted`` is false where even the best language
    fits worse than its own texts do.
    """

    def language(pred: Column, score: Column, entropy: Column, accepted: Column) -> Column:
        return F.struct(pred.alias("pred"), score.alias("score"), entropy.alias("cross_entropy"), accepted.alias("accepted"))

    unknown = language(F.lit(UNKNOWN), F.lit(0.0), F.lit(None).cast("double"), F.lit(False))
    if not model.langs:
        return docs.withColumn("language", unknown)
    sums, size = F.col("_fit.sums"), F.col("_fit.size")
    best = F.array_max(sums)
    place = F.array_position(sums, best).cast("int")
    found = language(F.element_at(F.lit(model.langs), place), _odds(sums, size, model.sharpness, place), -best / size, -best / size <= F.element_at(F.lit(list(model.limits)), place))
    return _with_sums(docs, model, text).withColumn("language", F.when(size > 0, found).otherwise(unknown)).drop("_fit")
