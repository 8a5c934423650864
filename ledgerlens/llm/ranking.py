"""Ranked word search with range-maximum tables over posting lists.

Documents are indexed in blocks. Each posting list has a table of its largest impacts
over stretches of power-of-two length, so the largest impact in any interval of
documents is known from two entries. Added up over a query's words, these
bound the score of every document in the interval. The search opens the interval with
the largest bound first, scores the document where the largest single impact lies,
and splits the interval there. It ends when the best documents exceed every bound.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stored

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
"""Letters and digits, and all characters beyond ASCII, in lower-cased UTF-8."""

LENGTH_SHARE = 75
"""Percent by which a document's length counts."""

QUERIES_AT_ONCE = 1000
"""Queries whose words go to all tasks together; more queries are searched in blocks."""

BLOCK_POSTINGS = 1_000_000
"""Postings that a task indexes at once; the table takes some 80 bytes for each."""


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text; only A to Z are lower-cased. Null has none."""
    return TERM.findall(text.encode().lower()) if text is not None else []


def _postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and which of ``terms`` it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        wanted, rows = known.value, []
        for text in texts:
            words = terms_of(text)
            held = {wanted[w]: n for w, n in Counter(words).items() if w in wanted}
            rows.append((len(words), list(held), list(held.values())))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return stored(docs.select("doc_id", count("text").alias("held")).select("doc_id", "held.*"), "postings")


class _Block:
    """The posting lists of some documents, and their range-maximum table."""

    def __init__(self, lengths: np.ndarray, holds: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        """``lengths`` are the documents' length factors, ``holds`` how many of the ``terms`` and ``counts`` belong to each."""
        self.size = len(lengths)
        doc = np.repeat(np.arange(self.size), holds)
        self.keys = terms.astype(np.int64) * self.size + doc
        order = np.argsort(self.keys)
        self.keys = np.append(self.keys[order], np.iinfo(np.int64).max)
        times = counts[order].astype(np.int64)
        self.impacts = np.append(1_000_000_000 * times // (1000 * times + 8 * lengths[doc[order]]), 0)
        longest = int(np.bincount(terms).max(initial=1))
        self.best = [np.arange(len(self.keys), dtype=np.int32)]
        for level in range(longest.bit_length() - 1):
            left, right = self.best[-1], np.roll(self.best[-1], -(1 << level))
            self.best.append(np.where(self.impacts[left] >= self.impacts[right], left, right))
        self.best = np.stack(self.best)

    def place(self, terms: np.ndarray, doc: np.ndarray | int) -> np.ndarray:
        """Where each term's postings from ``doc`` on begin."""
        return np.searchsorted(self.keys, terms * self.size + doc).astype(np.int32)

    def largest(self, start: np.ndarray, stop: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For a row of posting ranges: the sum of their largest impacts, and the document of the largest one."""
        size = stop - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        left, right = self.best[level, start], self.best[level, np.maximum(stop - (1 << level), 0)]
        best = np.where(self.impacts[left] >= self.impacts[right], left, right)
        impacts = np.where(size > 0, self.impacts[best] * weights, 0)
        top = best[np.arange(len(best)), impacts.argmax(axis=1)]
        return impacts.sum(axis=1), self.keys[top] % self.size

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, floors: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(query, document, score) of the ``top`` best documents of every query that reach its floor.

        Each query is a row of ``terms`` with their ``weights``. All queries open one interval
        a turn. Equal scores go by position.
        """
        start, stop = self.place(terms, 0), self.place(terms, self.size)
        bounds, splits = self.largest(start, stop, weights)
        # Entries: largest possible score, first document, then the interval or, for a scored document, nothing.
        queues = [[(-int(b), 0, (int(s), i, j))] if b >= max(f, 1) else [] for b, s, f, i, j in zip(bounds, splits, floors, start, stop)]
        found = [[] for _ in queues]
        left = np.full(len(queues), top)
        while True:
            opened = []
            for query, queue in enumerate(queues):
                while queue and left[query]:
                    score, first, interval = heapq.heappop(queue)
                    if interval:
                        opened.append((query, first, *interval))
                        break
                    left[query] -= 1
                    yield query, first, -score
            if not opened:
                return
            query, first, split, start, stop = (np.array(part) for part in zip(*opened))
            words, weigh = terms[query], weights[query]
            at = self.place(words, split[:, None])
            hit = self.keys[at] == words * self.size + split[:, None]
            scores = np.where(hit, self.impacts[at] * weigh, 0).sum(axis=1)
            halves = self.largest(np.concatenate((start, at + hit)), np.concatenate((at, stop)), np.concatenate((weigh, weigh)))
            (low, high), (low_split, high_split) = (part.reshape(2, -1) for part in halves)
            for i, q in enumerate(query):
                queue, best = queues[q], found[q]
                if scores[i] >= floors[q]:
                    heapq.heappush(queue, (-int(scores[i]), int(split[i]), None))
                    heapq.heappush(best, int(scores[i]))
                    if len(best) > top:
                        heapq.heappop(best)
                    if len(best) == top:
                        floors[q] = max(floors[q], best[0])
                least = max(floors[q], 1)
                if low[i] >= least:
                    heapq.heappush(queue, (-int(low[i]), int(first[i]), (int(low_split[i]), start[i], at[i])))
                if high[i] >= least:
                    heapq.heappush(queue, (-int(high[i]), int(split[i]) + 1, (int(high_split[i]), at[i] + hit[i], stop[i])))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch.column("terms").flatten())
        if postings >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(held)
            held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search_block(docs: DataFrame, queries: list[list[bytes]], top: int) -> DataFrame:
    """(query, doc_id, score): candidates for the ``top`` documents of every query, from every block of documents."""
    terms = {term: i for i, term in enumerate(sorted({t for q in queries for t in q}))}
    postings = _postings(docs, terms)
    n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # The last place is a term that no document holds: it fills the rows of shorter queries.
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency.get(i, 0) + 1))) for i in range(len(terms))] + [0]
    counts = [Counter(terms[t] for t in q) for q in queries]
    widest = max(map(len, counts), default=0)
    words = np.array([[*c, *[len(terms)] * (widest - len(c))] for c in counts], np.int64).reshape(len(counts), widest)
    times = np.array([[*c.values(), *[0] * (widest - len(c))] for c in counts], np.int64).reshape(len(counts), widest)
    searched = docs.sparkSession.sparkContext.broadcast((words, times * np.array(weight, np.int64)[words]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights = searched.value
        floors = np.zeros(len(words), np.int64)
        for block in _blocks(batches):
            block = block.sort_by("doc_id").combine_chunks()
            held = block.column("terms").combine_chunks()
            lengths = 100 - LENGTH_SHARE + LENGTH_SHARE * block.column("n").to_numpy() * n_docs // n_terms
            index = _Block(lengths, held.value_lengths().to_numpy(), held.flatten().to_numpy(),
                           block.column("counts").combine_chunks().flatten().to_numpy())
            found = np.array(list(index.search(words, weights, top, floors)), np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[:, 0]), block.column("doc_id").combine_chunks().take(pa.array(found[:, 1])), pa.array(found[:, 2])],
                ["query", "doc_id", "score"])

    with_terms = postings.filter(F.size("terms") > 0)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_terms.mapInArrow(search, f"query long, doc_id {id_type}, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of highest score above 0 for every query: (item_id, rank, doc_id, score).

    ``queries`` has ``item_id`` and ``text``. A document's score adds up the rarity of the query's
    words times their saturated frequency in it. Equal scores go by ascending ``doc_id``, null last. Every row
    counts as a document or a query of its own, repeated ones too; null texts and
    texts without terms match nothing. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = queries.select("item_id", "text").toLocalIterator()
    results = []
    while block := list(islice(rows, QUERIES_AT_ONCE)):
        found = _search_block(docs, [terms_of(q.text) for q in block], top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        ids = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(block)],
                                    f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        results.append(stored(best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"), "ranked"))
    if not results:
        return docs.join(queries, F.lit(False)).select(queries["item_id"], F.lit(0).alias("rank"), docs["doc_id"], F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionAll, results)
