"""Toxicity scores by FTRL-proximal logistic regression over hashed words, word pairs and skip-grams.

Every feature has its own learning rate, and an L1 penalty keeps all but the telling
ones at zero, so the fitted weights are few and go to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
"""Letters and digits, and all characters beyond ASCII, in lower-cased UTF-8."""

FEATURE_BITS = 20
"""Features are hashed into this many bits, which bounds the weights to a million."""

TRAIN_ROWS = 20_000
"""Labelled texts that a fit uses, about; of more, those with the lowest hashes."""

SEED = 11
EPOCHS = 3
ALPHA, BETA = 1.0, 1.0
"""Per-coordinate learning rate: ``ALPHA / (BETA + sqrt(sum of squared gradients))``."""

L1, L2 = 6.0, 0.1


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text with their values, which grow with the logarithm of how often they occur.

    Features are words, pairs of neighbours and pairs with one word between. A text without words has none.
    """
    words = WORD.findall(text.encode().lower()) if text is not None else []
    single = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]
    skips = single[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + single[2:]
    mixed = np.concatenate((single, pairs, skips)) * np.uint64(0xFF51AFD7ED558CCD)
    features, counts = np.unique((mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), return_counts=True)
    return features, 1 + np.log(counts)


def fit_ftrl(texts: list[str | None], labels: np.ndarray) -> np.ndarray:
    """One weight for every hashed feature, and the intercept last."""
    size = (1 << FEATURE_BITS) + 1
    z, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        rate = (BETA + np.sqrt(squares[at])) / ALPHA + L2
        return np.where(np.abs(z[at]) > L1, (np.sign(z[at]) * L1 - z[at]) / rate, 0.0)

    random = np.random.default_rng(SEED)
    for _ in range(EPOCHS):
        for i in random.permutation(len(texts)):
            at, values = text_features(texts[i])
            at, values = np.append(at, size - 1), np.append(values, 1.0)
            weight = weights(at)
            gradient = (1 / (1 + np.exp(-weight @ values)) - labels[i]) * values
            grown = squares[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * weight
            squares[at] = grown
    return weights(slice(None))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> DataFrame:
    """(feature, weight) of the features that tell toxic texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``, 0 or 1. Null labels and ids are left
    out; of several labels for one id the largest counts. Of more than ``rows`` labels a seeded sample of about that
    size is used, the same one on every run. Without any, no feature has a weight, and every text scores 0.5.
    """

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["doc_id", "text"])
        weights = fit_ftrl(sample["text"].to_list(), sample["toxic"].to_numpy(float))
        used = np.flatnonzero(weights)
        return pd.DataFrame({"feature": used, "weight": weights[used]})

    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    one_in = max(1.0, known.count() / rows)
    place = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.filter(place * one_in < 1)
    # About ``rows`` ids go to the texts, so that only the sample's texts are moved.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(2 * rows)
    return sample.groupBy().applyInPandas(fit, "feature long, weight double")


def toxicity_score(text: Column, weights: DataFrame) -> Column:
    """The probability, 0 to 1, that a text is toxic. Texts without words get that of the intercept alone."""
    fitted = weights.toPandas()
    known = weights.sparkSession.sparkContext.broadcast((fitted["feature"].to_numpy(), fitted["weight"].to_numpy()))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features, values = known.value
        weight = np.zeros((1 << FEATURE_BITS) + 1)
        weight[features] = values
        for texts in batches:
            rows = map(text_features, texts)
            sums = np.fromiter((weight[at] @ value for at, value in rows), float, len(texts))
            yield pd.Series(1 / (1 + np.exp(-sums - weight[-1])))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)
