"""Near duplicates by a chosen-path similarity join over minwise tokens.

A tree branches the documents by minwise tokens: every node picks the token
position that its documents are split by, and sometimes a second one, so that a
similar pair is expected to stay together along one path. Small nodes are
compared exhaustively, large ones branch on, and independent trees repeat this
until hardly a pair is missed. A similar pair is the likelier to part the deeper
its nodes lie, so documents of nodes that branch on get more trees. Every link is confirmed on the full shingle sets.

Documents with equal shingle sets are one class and enter the trees once. Within
a node, all documents are compared with its smallest one first; after that only
pairs that these links have not brought together remain, so that a large group
of similar documents costs a comparison for each document, not for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructType

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.staging import stored

SHINGLE = 5
SIMILARITY = 85
"""Percent of the union that two sets must share, unless a caller sets another limit."""

MISSED = 1 / 37_000
"""Share of the pairs at the limit that no tree may bring together."""

START_LEVEL = 5
"""Levels that every tree branches at once, before nodes are measured."""

TOKENS = 512
"""Minwise tokens of a set, a byte each."""

NODE_PAIRS = 500_000
"""Pairs up to which a node is compared exhaustively: some 1,000 documents, half a megabyte of tokens."""

_RANDOM = np.random.default_rng(20240229)
_LETTERS = _RANDOM.integers(0, 2**64, 256, np.uint64)
_MASKS = _RANDOM.integers(0, 2**32, TOKENS, np.uint32)
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def _mix(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(32))


def least_share(similarity: int) -> float:
    """Share of equal tokens five standard deviations below the limit, which hardly a similar pair falls short of."""
    limit = similarity / 100
    return limit - 5 * (limit * (1 - limit) / TOKENS) ** 0.5


def second_share(similarity: int) -> int:
    """Of 1000 nodes, those that branch by a second token, so that a pair at the limit keeps one common path on average."""
    return int((100 / similarity - 1) * 1000)


@lru_cache
def trees_needed(similarity: int, level: int) -> int:
    """Independent trees in which all but ``MISSED`` of the pairs at the limit share a node of this level.

    The share of equal tokens varies from pair to pair, and with it the odds of staying together.
    """
    limit, second = similarity / 100, second_share(similarity) / 1000
    equal = np.arange(TOKENS + 1)
    ways = np.array([math.lgamma(TOKENS + 1) - math.lgamma(k + 1) - math.lgamma(TOKENS - k + 1) for k in equal.tolist()])
    weight = np.exp(ways + equal * math.log(limit) + (TOKENS - equal) * math.log(1 - limit))
    apart = np.zeros(TOKENS + 1)
    for _ in range(level):
        lost = 1 - equal / TOKENS * (1 - apart)
        apart = lost * (1 - second + second * lost)
    trees = 1
    while weight @ apart**trees > MISSED:
        trees += 1
    return trees


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest text has needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            steps = 1 << (size - 1).bit_length()
            self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(steps, b, np.uint64)]) for b in (_BASE, _INVERSE))
        return self.up, self.down


_POWERS = _Powers()


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; without words it has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _POWERS.upto(len(line) + 1)
    sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum(_LETTERS[line] * up[:len(line)], out=sums[1:])
    gaps = np.flatnonzero(line == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(line)]
    size = min(SHINGLE, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    return np.unique(_mix((sums[ends] - sums[starts]) * down[starts]))


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` hash functions one byte of the smallest value over the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 512):
        mixed = (values[start:start + 512, None] ^ _MASKS) * np.uint32(0x85EBCA6B)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0xC2B2AE35)
        np.minimum(best, mixed.min(axis=0), out=best)
    return (best * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def descend(rows: np.ndarray, nodes: np.ndarray, tokens: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """The children that each (row, node) goes to: by the node's token position, and by a second one in some nodes."""
    pick = _mix(nodes)
    second = (pick >> np.uint64(20)) % np.uint64(1000) < second_share(similarity)
    rows, nodes = np.r_[rows, rows[second]], np.r_[nodes, ~nodes[second]]
    position = (_mix(nodes) >> np.uint64(40)) % np.uint64(TOKENS)
    return rows, _mix(nodes * np.uint64(3) + tokens[rows, position.astype(int)])


def _start_nodes(tokens: np.ndarray, similarity: int, trees: range) -> list[np.ndarray]:
    """The nodes of ``START_LEVEL`` that each row reaches in the trees of these numbers."""
    roots = _mix(np.arange(trees.start + 1, trees.stop + 1, dtype=np.uint64) * np.uint64(_BASE))
    rows, nodes = np.repeat(np.arange(len(tokens)), len(roots)), np.tile(roots, len(tokens))
    for _ in range(START_LEVEL):
        rows, nodes = descend(rows, nodes, tokens, similarity)
    order = np.argsort(rows, kind="stable")
    return np.split(nodes[order].astype(np.int64), np.flatnonzero(np.diff(rows[order])) + 1)


_FEATURES = (StructType().add("n_shingles", LongType()).add("set_digest", BinaryType())
             .add("tokens", BinaryType()).add("nodes", ArrayType(LongType())))


def _features(text: str, similarity: int, trees: range) -> Column:
    @F.pandas_udf(_FEATURES)
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_hashes(text) for text in texts]
            tokens = np.stack([minwise_tokens(s) for s in sets])
            yield pd.DataFrame({"n_shingles": [len(s) for s in sets], "set_digest": [xxhash.xxh3_128_digest(s) for s in sets],
                                "tokens": [t.tobytes() for t in tokens], "nodes": _start_nodes(tokens, similarity, trees)})

    return features(text)


@F.pandas_udf(BinaryType())
def _shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([shingle_hashes(text).tobytes() for text in texts], dtype=object)


def _share_enough(a: np.ndarray, b: np.ndarray, similarity: int) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= similarity * (len(both) - shared)


def _similar(left: str, right: str, similarity: int) -> Column:
    @F.pandas_udf(BooleanType())
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series([_share_enough(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), similarity) for a, b in zip(left, right)], dtype=bool)

    return similar(left, right)


def _whole_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut rows that arrive ordered by node where a node ends."""
    waiting = None
    for batch in batches:
        waiting = batch if waiting is None else pd.concat([waiting, batch])
        done = (waiting["node"] != waiting["node"].iloc[-1]).to_numpy() if len(waiting) else np.zeros(0, bool)
        if done.any():
            yield waiting[done]
            waiting = waiting[~done]
    if waiting is not None:
        yield waiting


def _likely_partners(batches: Iterator[pd.DataFrame], similarity: int) -> Iterator[pd.DataFrame]:
    """Per node, the documents in a likely pair: one of different labels that shares enough minwise tokens.

    ``others`` holds the partners, each pair once. A pair that meets in several nodes belongs to the smallest of them.
    """
    least = least_share(similarity)
    for rows in _whole_nodes(batches):
        node, label, ids = (rows[c].to_numpy() for c in ("node", "label", "id"))
        tokens = np.frombuffer(b"".join(rows["tokens"]), np.uint8).reshape(-1, TOKENS)
        meets = [set(nodes.tolist()) for nodes in rows["compared"]]
        pairs = [np.zeros((0, 2), np.int64)]
        for apart in range(1, len(rows)):  # every row with the one so many places on
            together = node[apart:] == node[:-apart]
            if not together.any():
                break
            first = np.flatnonzero(together & (label[apart:] != label[:-apart]))
            first = first[(tokens[first] == tokens[first + apart]).mean(axis=1) >= least]
            first = np.array([i for i in first.tolist() if min(meets[i] & meets[i + apart]) == node[i]], np.int64)
            pairs.append(np.stack([first, first + apart], axis=1))
        pairs = np.concatenate(pairs)
        one, other = pairs[np.argsort(pairs[:, 0], kind="stable")].T
        paired = np.unique(pairs)
        partners = np.split(ids[other], np.searchsorted(one, paired[1:]))
        yield pd.DataFrame({"node": node[paired], "id": ids[paired], "label": label[paired], "others": pd.Series(partners[:len(paired)], dtype=object)})


def _confirm_partners(batches: Iterator[pd.DataFrame], similarity: int) -> Iterator[pd.DataFrame]:
    """Links between partners whose full sets are similar enough; pairs that earlier links of their node have joined are not compared."""
    for nodes in _whole_nodes(batches):
        links = []
        for _, rows in nodes.groupby("node", sort=False):
            sets = {i: np.frombuffer(s, np.uint64) for i, s in zip(rows["id"], rows["shingles"])}
            group = dict(zip(rows["id"], rows["label"]))
            for one, others in zip(rows["id"], rows["others"]):
                for other in others.tolist():
                    if group[one] != group[other] and _share_enough(sets[one], sets[other], similarity):
                        links.append((max(one, other), min(one, other)))
                        old, new = group[other], group[one]
                        group.update({i: new for i, g in group.items() if g == old})
        yield pd.DataFrame(links, columns=["high", "low"], dtype=np.int64)


def _branch(batches: Iterator[pd.DataFrame], similarity: int) -> Iterator[pd.DataFrame]:
    """The next level below nodes that are still too large."""
    for batch in batches:
        tokens = np.frombuffer(b"".join(batch["tokens"]), np.uint8).reshape(-1, TOKENS)
        rows, nodes = descend(np.arange(len(batch)), batch["node"].to_numpy().astype(np.uint64), tokens, similarity)
        yield pd.DataFrame({"node": nodes.astype(np.int64), "id": batch["id"].to_numpy()[rows], "label": batch["label"].to_numpy()[rows]})


def _plant(batches: Iterator[pd.DataFrame], similarity: int, trees: range) -> Iterator[pd.DataFrame]:
    """The nodes that classes start from in further trees."""
    for batch in batches:
        nodes = _start_nodes(np.frombuffer(b"".join(batch["tokens"]), np.uint8).reshape(-1, TOKENS), similarity, trees) if len(batch) else []
        yield pd.DataFrame({"node": nodes, "id": batch["id"]}).explode("node").dropna()


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose full sets are similar enough, as ``(high, low)`` links."""
    return stored(pairs.join(sets.select(F.col("id").alias("high"), F.col("shingles").alias("a")), "high")
                  .join(sets.select(F.col("id").alias("low"), F.col("shingles").alias("b")), "low")
                  .filter(_similar("a", "b", similarity)).select("high", "low"), "links")


def _open_links(members: DataFrame, classes: DataFrame, sets: DataFrame, similarity: int) -> tuple[DataFrame, DataFrame | None, int]:
    """Links between documents of one node with different labels; nodes with too many pairs to compare branch on first.

    Full sets are compared inside the node's task, so rows grow with the documents of a node, not with its pairs.
    Also returns the ids in nodes that branched on, if any, and the deepest level reached.
    """
    found = deep = None
    level = START_LEVEL
    tokens = classes.select("id", "tokens")
    while True:
        kinds = members.groupBy("node", "label").count().groupBy("node").agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("same"))
        kinds = kinds.select("node", ((F.col("n") * F.col("n") - F.col("same")) / 2).alias("pairs")).filter("pairs > 0")
        compared = F.collect_set(F.when(F.col("pairs") <= NODE_PAIRS, F.col("node"))).over(Window.partitionBy("id"))
        members = stored(members.join(kinds, "node").select("node", "id", "label", "pairs", compared.alias("compared")), "nodes")
        partners = (members.filter(F.col("pairs") <= NODE_PAIRS).drop("pairs").join(tokens, "id").repartition("node").sortWithinPartitions("node")
                    .mapInPandas(partial(_likely_partners, similarity=similarity), "node long, id long, label long, others array<long>"))
        links = (partners.join(sets, "id").repartition("node").sortWithinPartitions("node")
                 .mapInPandas(partial(_confirm_partners, similarity=similarity), "high long, low long"))
        found = links if found is None else found.unionByName(links)
        large = members.filter(F.col("pairs") > NODE_PAIRS)
        if large.isEmpty():
            return stored(found.distinct(), "links"), deep, level
        deep = large.select("id").distinct() if deep is None else deep  # deeper nodes hold no others
        level += 1
        members = stored(large.join(tokens, "id").mapInPandas(partial(_branch, similarity=similarity), "node long, id long, label long"), "nodes")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id and kept.

    Two documents are linked when they share at least ``similarity`` percent of the union of their shingles.
    ``component_id`` is the smallest id that a chain of links reaches; the
    document with that id is kept. Null texts and texts without words have no
    shingles and stand alone, as do rows without an id. Rows that repeat an id
    and its text share one verdict.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    trees = range(trees_needed(similarity, START_LEVEL))
    features = stored(rows.withColumn("f", _features("text", similarity, trees)).select("id", "f.*"), "minwise")
    usable = features.filter("n_shingles > 0 and id is not null")
    classes = stored(usable.groupBy("set_digest").agg(F.min(F.struct("id", "tokens", "nodes")).alias("first")).select("set_digest", "first.*"), "classes")

    paths = classes.select("id", F.explode("nodes").alias("node"))
    heads = paths.groupBy("node").agg(F.min("id").alias("head"), F.max("id").alias("last")).filter("head < last").drop("last")
    members = stored(paths.join(heads, "node"), "nodes")
    sets = stored(rows.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).select("id", _shingles("text").alias("shingles")), "shingles")
    links = _confirmed(members.filter("id > head").select(F.col("id").alias("high"), F.col("head").alias("low")).distinct(), sets, similarity)

    components = connected_components(links)
    deep, deepest = None, START_LEVEL
    while trees:
        labelled = members.join(components, "id", "left").select("node", "id", F.coalesce("component", "id").alias("label"))
        links, large, level = _open_links(labelled, classes, sets, similarity)
        if not links.isEmpty():
            components = connected_components(links.unionByName(components.toDF("high", "low")))
        deep, deepest = large if deep is None else deep, max(deepest, level)
        trees = range(trees.stop, trees_needed(similarity, deepest))
        if trees:
            members = classes.select("id", "tokens").join(deep, "id").mapInPandas(partial(_plant, similarity=similarity, trees=trees), "node long, id long")
            members = stored(members, "nodes")
    found = (classes.select("set_digest", "id").join(components, "id", "left")
             .select("set_digest", F.coalesce("component", "id").alias("component")))
    return (features.join(found, "set_digest", "left")
            .withColumn("component_id", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
