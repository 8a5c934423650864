"""Mix overlapping sources to target weights with a min-cost flow.

Documents are summed by membership pattern (the set of sources they belong to).
A min-cost flow routes the patterns' words to the sources' quotas; each further
repetition of a pattern costs more than the one before, so text is repeated
only where fresh text runs out. Within a pattern, a seeded order of the
documents decides which of them get the extra copy.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import WORD, stored

MAX_PATTERNS = 100_000
"""Membership patterns accepted; the driver holds one number for each."""

BUCKETS = 4096
"""Parts of the seeded order; only the part where the selection ends is ordered row by row."""


def count_words(text: Column) -> Column:
    """Words of a text, 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: Mapping, weights: Mapping, total: float, max_copies: int = 2) -> dict:
    """Split ``total`` by weight; what exceeds ``max_copies`` times a source's size is shared again among the others."""
    targets, open_sources, left = {}, list(sizes), total
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if left * weights[s] > max_copies * sizes[s] * weight]
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        targets |= {s: float(max_copies * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def _push_flow(heads: Sequence[int], room: list[int], leaving: Sequence[Sequence[int]]) -> None:
    """Send all that fits from node 0 to node 1, along many shortest paths in each pass; arc ``a`` and its reverse ``a ^ 1`` share their room."""
    while True:
        depth = [-1] * len(leaving)
        depth[0] = 0
        queue = deque([0])
        while queue:
            here = queue.popleft()
            for arc in leaving[here]:
                if room[arc] and depth[heads[arc]] < 0:
                    depth[heads[arc]] = depth[here] + 1
                    queue.append(heads[arc])
        if depth[1] < 0:
            return
        tried = [0] * len(leaving)  # arcs of each node that lead no further in this pass
        path: list[int] = []
        while True:
            here = heads[path[-1]] if path else 0
            if here == 1:
                amount = min(room[arc] for arc in path)
                for arc in path:
                    room[arc] -= amount
                    room[arc ^ 1] += amount
                del path[next(i for i, arc in enumerate(path) if not room[arc]):]
                continue
            arcs = leaving[here]
            while tried[here] < len(arcs) and not (room[arcs[tried[here]]] and depth[heads[arcs[tried[here]]]] == depth[here] + 1):
                tried[here] += 1
            if tried[here] < len(arcs):
                path.append(arcs[tried[here]])
            elif path:
                tried[heads[path.pop() ^ 1]] += 1
            else:
                break


def route_words(patterns: Mapping[tuple, int], quotas: Mapping[object, int], max_copies: int = 2) -> dict[tuple, int]:
    """Words to take from each pattern so that the quotas fill at the least cost of repetition.

    Copy ``k`` of a pattern costs ``k - 1`` a word, and nothing else costs
    anything. So the cheapest flow fills the quotas with first copies as far as
    they go, then makes room for second copies, and so on; words already routed
    may change their source, never their pattern.
    """
    sources = {source: 2 + len(patterns) + i for i, source in enumerate(quotas)}
    heads: list[int] = []
    room: list[int] = []
    leaving: list[list[int]] = [[] for _ in range(2 + len(patterns) + len(sources))]

    def connect(tail: int, head: int, capacity: int) -> None:
        leaving[tail].append(len(heads))
        leaving[head].append(len(heads) + 1)
        heads.extend((head, tail))
        room.extend((capacity, 0))

    for here, pattern in enumerate(patterns, 2):  # the first arcs, so that pattern i has arc 2 i
        connect(0, here, 0)
    for here, (pattern, size) in enumerate(patterns.items(), 2):
        for source in pattern:
            if source in sources:
                connect(here, sources[source], max_copies * size)
    for source, quota in quotas.items():
        connect(sources[source], 1, quota)
    for _ in range(max_copies):
        for i, size in enumerate(patterns.values()):
            room[2 * i] += size
        _push_flow(heads, room, leaving)
    return {pattern: room[2 * i + 1] for i, pattern in enumerate(patterns)}


def seeded_order(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def sized_documents(docs: DataFrame, sources: Column, id_col: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """A stored light table of id, pattern (distinct sorted sources), size in words and seeded place."""
    return stored(docs.select(id_col, F.array_sort(F.array_distinct(sources)).alias("pattern"), count_words(F.col(text)).alias("size"),
                              seeded_order(id_col, seed).alias("place")), "sizes")


def pattern_sizes(sized: DataFrame) -> dict[tuple, int]:
    rows = sized.groupBy("pattern").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources; merge small sources first")
    return {tuple(row["pattern"]): row["size"] for row in rows}


def plan_copies(sized: DataFrame, taken: Mapping[tuple, int], sizes: Mapping[tuple, int]) -> DataFrame:
    """Per pattern: copies that every document gets, and the seeded place up to which documents get one more.

    The selection ends at the document that brings the pattern nearest to its
    words; at most ``MAX_PATTERNS`` rows.
    """
    spark = sized.sparkSession
    rows = [(list(p), taken[p] // sizes[p], taken[p] % sizes[p]) if sizes[p] else (list(p), 0, 0) for p in sizes]
    kind = sized.schema["pattern"].dataType.simpleString()
    wanted = F.broadcast(spark.createDataFrame(rows, f"pattern {kind}, copies long, rest long"))
    bucket = F.shiftright("place", 64 - BUCKETS.bit_length() + 1)
    cut = sized.withColumn("bucket", bucket)
    before = Window.partitionBy("pattern").orderBy("bucket")
    last = (cut.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"))
            .withColumn("until", F.sum("words").over(before)).join(wanted, "pattern")
            .filter("rest > 0 and until - words < rest and until >= rest")
            .select("pattern", "bucket", (F.col("until") - F.col("words")).alias("before"), "rest"))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("place"))
    ends = (cut.join(F.broadcast(last), ["pattern", "bucket"]).withColumn("running", running)
            .groupBy("pattern", "bucket", "place", "running", "rest").agg(F.sum("size").alias("size"))
            .groupBy("pattern", "bucket").agg(F.max(F.when(F.col("running") - F.col("size") / 2 <= F.col("rest"), F.col("place"))).alias("inside")))
    # When even the first document of the last bucket is too much, the selection ends before that bucket.
    first = F.shiftleft(F.col("bucket").cast("long"), 64 - BUCKETS.bit_length() + 1)
    earlier = F.when(F.col("bucket") > -BUCKETS // 2, first - 1)
    return wanted.select("pattern", "copies").join(
        ends.select("pattern", F.coalesce("inside", earlier).alias("last_place")), "pattern", "left")


def weighted_targets(sizes: Mapping[tuple, int], weights: Sequence[float], share: float, max_copies: int = 2) -> tuple[dict, dict]:
    """Size and target of each source; weights repeat over the sources in code-point order, null last."""
    by_source: dict = {}
    for pattern, size in sizes.items():
        for source in pattern:
            by_source[source] = by_source.get(source, 0) + size
    ordered = sorted(by_source, key=lambda s: (s is None, s or ""))
    targets = share_targets(by_source, {s: weights[i % len(weights)] for i, s in enumerate(ordered)}, share * sum(sizes.values()), max_copies)
    return by_source, targets


def plan_mix(sized: DataFrame, weights: Sequence[float], share: float, max_copies: int = 2) -> tuple[DataFrame, dict, dict]:
    """Copies per pattern (see :func:`plan_copies`), and the size and target of each source.

    The mix holds ``share`` times the words of all documents, split by weight.
    """
    sizes = pattern_sizes(sized)
    by_source, targets = weighted_targets(sizes, weights, share, max_copies)
    taken = route_words(sizes, {source: round(target) for source, target in targets.items()}, max_copies)
    return plan_copies(sized, taken, sizes), by_source, targets


def mix_documents(docs: DataFrame, sources: Column, weights: Sequence[float], share: float, max_copies: int = 2,
                  id_col: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """The mixed rows themselves: a document appears as often as the mix takes it, with its columns unchanged."""
    plan, _, _ = plan_mix(sized_documents(docs, sources, id_col, text, seed), weights, share, max_copies)
    times = F.col("_plan.copies") + F.coalesce((seeded_order(id_col, seed) <= F.col("_plan.last_place")).cast("long"), F.lit(0))
    planned = plan.select(F.col("pattern").alias("_pattern"), F.struct("copies", "last_place").alias("_plan"))
    return (docs.withColumn("_pattern", F.array_sort(F.array_distinct(sources))).join(F.broadcast(planned), "_pattern")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select(*docs.columns))
