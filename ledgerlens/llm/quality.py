"""Quality rules as a short-circuit cascade.

A document stays only if it passes every rule, so the order of the rules
changes the work but never the verdict. Each rule's cost and the share of
documents it rejects are measured on a small sample; rules that reject most
per second run first, and the first failure ends a document's evaluation.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from time import perf_counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 5
"""Words in a window that counts as repeated when it occurs twice."""

SAMPLE_ROWS = 500
"""Documents on which costs and rejection shares are measured; they only set the order."""

UNSPACED = re.compile(
    "[\u0e00-\u0eff\u0f00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\ua9e0-\ua9ff\uaa60-\uaadf"  # Thai, Lao, Tibetan, Burmese, Khmer, Tai
    "\u2e80-\u312f\u31a0-\u9fff\uf900-\ufaff\uff00-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff]")  # Chinese and Japanese with their punctuation
"""Characters of scripts that put no spaces between words."""


class TextStats:
    """Counts of one text, each computed when first asked for. A null text has no words.

    Words are separated by ASCII white space; lines by newlines.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(self.text.count(c) for c in " \t\n\x0b\x0c\r")

    @cached_property
    def n_unspaced(self) -> int:
        return len(UNSPACED.findall(self.text))

    @cached_property
    def n_units(self) -> int:
        """Words, where every character of a script without spaces counts as one."""
        return self.n_words + self.n_unspaced

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(c) for c in "#*$%&|<>")

    @cached_property
    def n_lines(self) -> int:
        return sum(1 for line in self.text.split("\n") if line.strip(" \t\x0b\x0c\r"))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = self.text.split("\n")
        if len(set(lines)) == len(lines):
            return 0
        return sum(n - 1 for line, n in Counter(lines).items() if n > 1 and line.strip(" \t\x0b\x0c\r"))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows that occur at least twice, the first occurrence included."""
        words = self.words
        windows = list(zip(*(words[i:] for i in range(WINDOW))))
        found = Counter(windows)
        if len(found) == len(windows):
            return 0
        covered = end = 0
        for start, window in enumerate(windows):
            if found[window] > 1:
                covered += start + WINDOW - max(start, end)
                end = start + WINDOW
        return covered


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextStats], bool]


BASE_RULES = (
    Rule("too few words", lambda t: t.n_words < 10),
    Rule("repeated passages", lambda t: 100 * t.n_repeat_words > 20 * t.n_words),
)


def odd_word_length(stats: TextStats) -> bool:
    """Fewer than 2 or more than 20 characters a word; where a script has no spaces, every character may be a word."""
    if stats.word_chars <= 20 * stats.n_words:
        return stats.word_chars < 2 * stats.n_words
    return stats.word_chars > 20 * stats.n_units


EXTRA_RULES = (
    Rule("odd word length", odd_word_length),
    Rule("symbols", lambda t: 10 * t.n_symbols > 3 * t.n_words and 10 * t.n_symbols > 3 * t.n_units),
    Rule("repeated lines", lambda t: 10 * t.n_dup_lines > 4 * t.n_lines),
)

RULES = BASE_RULES + EXTRA_RULES

ANY_SCRIPT_RULES = (Rule("too few words", lambda t: t.n_words < 10 and t.n_units < 10), *RULES[1:])
"""The same rules for collections with Chinese, Japanese or Thai, where one paragraph may hold no space at all."""


def passes(stats: TextStats, rules: Sequence[Rule]) -> bool:
    return not any(rule.rejects(stats) for rule in rules)


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by documents rejected per second, as measured on up to ``sample_rows`` rows in one task."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for number, rule in enumerate(rules):
                began = perf_counter()
                rejected = sum(rule.rejects(TextStats(t)) for t in batch["text"])
                rows.append((number, perf_counter() - began, rejected))
            yield pd.DataFrame(rows, columns=["rule", "seconds", "rejected"])

    measured = (docs.select(F.col(text).alias("text")).limit(sample_rows)
                .mapInPandas(measure, "rule int, seconds double, rejected long")
                .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    gain = {row["rule"]: (row["rejected"] + 0.5) / (row["seconds"] + 1e-9) for row in measured}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i))]


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", counts: Sequence[str] = (), name: str = "quality") -> DataFrame:
    """Add a struct column ``name`` with ``kept`` and the requested ``counts`` of :class:`TextStats`.

    The cascade stops at a document's first failing rule; only the requested
    counts are computed for every document. Null and empty texts have no words
    and are judged like any other text.
    """
    ordered = order_rules(docs, rules, text)

    @F.pandas_udf(", ".join(["kept boolean", *(f"{c} long" for c in counts)]))
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                stats = TextStats(value)
                rows.append((passes(stats, ordered), *(getattr(stats, c) for c in counts)))
            yield pd.DataFrame(rows, columns=["kept", *counts])

    return docs.withColumn(name, judge(F.col(text)))
