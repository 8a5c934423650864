"""Odd documents that every text operator must handle; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, pattern string, id long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows and repeated texts, and extra columns with clashing names."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=n)) for n in (5, 40, 200, 200, 3000)]
    texts = [None, "", "   \n\t ", "x", "?!", *prose, prose[2], prose[2], prose[3] + " end", prose[3][:700], "ünï 漢字 \U0001f600 " * 30]
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 3 == 0 else f"s{i % 3}", None, "d", "p", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, prose[1], None, None, None, "d", "p", 7)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
