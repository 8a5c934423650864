"""Spelling variants: rare words that are one edit away from a far more frequent one.

Words one edit apart agree in two of three pieces, so every word joins the groups
of the words that it shares two pieces with. A group is a sorted list. Each of its
words scans that list with three cells of the edit matrix for every letter. Cells of
a prefix that the next word shares are used again, and once a prefix is more
than one edit away, the scan skips all words that start with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES_RARER = 10
"""How often a form must occur for each occurrence of its variant."""

PIECES = 3
DISTINCT_WORDS = 300_000
"""Different words that a task counts before it hands the counts on."""

SCAN_CELLS = 2_000_000
"""Letters of the groups that are scanned together."""


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often every run of Latin letters occurs in ``text``: (word, n).

    A to Z are lower-cased. Shorter runs, and null or empty texts, give nothing.
    """
    long_word = re.compile("[a-zÀ-ÿ]{%d,}" % least_letters)

    def table(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": np.array(list(counts), object), "n": np.fromiter(counts.values(), np.int64, len(counts))})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                # Bytes lower-case only A to Z.
                counts.update(long_word.findall(text.encode().lower().decode()))
                if len(counts) >= DISTINCT_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _shared_pieces(words: DataFrame) -> DataFrame:
    """Every word under the keys of two of its pieces: ``short`` is the length of the shorter word of a pair."""
    keyed = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("short"))
    keyed = keyed.select("*", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("piece"))
    start = F.expr(f"short * piece div {PIECES}").cast("int")
    rest = (F.col("short") - F.expr(f"short * (piece + 1) div {PIECES}")).cast("int")
    shared = F.xxhash64("short", "piece", F.substring("word", F.lit(1), start), F.substring("word", F.length("word") - rest + 1, rest))
    return keyed.select("short", "piece", shared.alias("shared"), "word", "n")


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join batches until they hold enough letters, and cut them where a group ends."""
    held, cells = [], 0
    for batch in batches:
        held.append(batch)
        cells += int(batch["short"].sum())
        if cells < SCAN_CELLS:
            continue
        rows = pd.concat(held, ignore_index=True)
        same = (rows[["short", "piece", "shared"]] == rows[["short", "piece", "shared"]].iloc[-1]).all(axis=1).to_numpy()
        cut = int(same.argmax())
        yield rows.iloc[:cut]
        held = [rows.iloc[cut:]]
        cells = int(held[0]["short"].sum())
    if held:
        yield pd.concat(held, ignore_index=True)


def scan_sorted(letters: np.ndarray, lengths: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions whose words are exactly one edit apart.

    ``letters`` holds one word a row, padded with zeros; word i is compared with the
    sorted words from ``first[i]`` to before ``end[i]``. All words scan at once, each
    at its own place.
    """
    size, width = letters.shape
    common = np.zeros(size + 1, np.int64)
    common[1:size] = np.logical_and.accumulate(letters[1:] == letters[:-1], axis=1).sum(axis=1)
    common[first] = 0
    places = np.arange(size + 1)
    after = np.empty((width, size), np.int64)
    for depth in range(width):
        # The next word that shares at most ``depth`` letters with the one before it.
        stops = np.where(common <= depth, places, size)
        after[depth] = np.minimum.accumulate(stops[::-1])[::-1][1:]
    padded = np.zeros((size, width + 2), letters.dtype)
    padded[:, 1:-1] = letters
    cells = np.full((size, width + 1, 3), 2, np.int8)
    cells[:, 0] = (2, 0, 1)
    word, at, depth = np.arange(size), first.copy(), np.zeros(size, np.int64)
    found = []
    while len(word):
        letter = letters[at, depth]
        left, here, right = cells[word, depth].T
        one = np.minimum(left + (padded[word, depth] != letter), here + 1)
        two = np.minimum(np.minimum(here + (padded[word, depth + 1] != letter), right + 1), one + 1)
        three = np.minimum(right + (padded[word, np.minimum(depth + 2, width + 1)] != letter), two + 1)
        row = np.minimum(np.stack((one, two, three), axis=1), 2)
        depth += 1
        cells[word, depth] = row
        near = row.min(axis=1) <= 1
        ended = lengths[at] == depth
        cell = lengths[word] - depth + 1
        hit = near & ended & (cell >= 0) & (cell <= 2)
        hit[hit] = row[hit, cell[hit]] == 1
        found.append((word[hit], at[hit]))
        moves = ended | ~near
        at = np.where(near, at + ended, after[depth - 1, at])
        depth = np.where(moves, common[at], depth)
        going = at < end[word]
        word, at, depth = word[going], at[going], depth[going]
    return tuple(np.concatenate(part) for part in zip(*found))


def _agree(letters: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Whether the letters from ``start`` to before ``stop``, counted from the end, are equal."""
    same = np.ones(len(a), bool)
    for place in range(int((stop - start).max(initial=0))):
        back = start + place + 1
        same &= (back > stop) | (letters[a, lengths[a] - back] == letters[b, lengths[b] - back])
    return same


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every word with near words in its group: how many, and the most frequent of them."""
    for groups in _whole_groups(batches):
        for short, rows in groups.groupby("short", sort=False):
            words = rows["word"].to_numpy()
            letters = np.array(words, dtype=f"U{short + 1}").view(np.uint32).reshape(len(words), short + 1)
            lengths = (letters > 0).sum(axis=1)
            shared, piece, n = (rows[c].to_numpy() for c in ("shared", "piece", "n"))
            edges = np.flatnonzero(np.r_[True, (shared[1:] != shared[:-1]) | (piece[1:] != piece[:-1]), True])
            sizes = np.diff(edges)
            a, b = scan_sorted(letters, lengths, np.repeat(edges[:-1], sizes), np.repeat(edges[1:], sizes))
            # A pair can meet in groups of several pieces; the first of them reports it.
            start, stop = short - short * (piece[a] + 1) // PIECES, short - short * piece[a] // PIECES
            again = (piece[a] > 0) & _agree(letters, lengths, a, b, start, stop)
            counts = ~again & (np.minimum(lengths[a], lengths[b]) == short)
            a, b = a[counts], b[counts]
            order = np.lexsort((words[b].astype("U"), -n[b], a)) if len(a) else a
            a, b = a[order], b[order]
            best = np.flatnonzero(np.r_[True, a[1:] != a[:-1]][:len(a)])
            yield pd.DataFrame({"word": words[a[best]], "n_near": np.diff(np.r_[best, len(a)]), "near": words[b[best]], "near_n": n[b[best]]})


def near_words(words: DataFrame) -> DataFrame:
    """For every (word, n) that has near words: their number, and the one of largest ``n`` (ties: the smallest)."""
    groups = _shared_pieces(words).repartition("short", "piece", "shared").sortWithinPartitions("short", "piece", "shared", "word")
    part = groups.mapInPandas(_near_words, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    return part.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of forms end. Every join doubles the steps; a step multiplies the count by ten or more."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        roots = moved.select("word", "root")
        if moved.filter("_moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame) -> DataFrame:
    """Words of ``text``, each with the form that it is a variant of and the root that its forms lead to.

    Words are runs of at least seven Latin letters that occur twice or more; near words
    differ in exactly one inserted, deleted or replaced letter. The form is the near word that occurs
    most often, if at least ten times as often as the word. Null and empty texts
    add nothing, repeated rows count each time, and other columns are not read.
    """
    words = stored(count_words(docs).filter(F.col("n") >= LEAST_COUNT), "words")
    form = F.when(F.col("near_n") >= TIMES_RARER * F.col("n"), F.col("near"))
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"), F.when(form.isNotNull(), F.col("near_n")).alias("form_n"))
    found = stored(found, "forms")
    return found.join(_follow(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
