"""Passages that occur more than once in a collection, found with suffix arrays.

A passage is repeated where a string of ``LENGTH`` bytes also starts anywhere
else. Each such window belongs to an anchor: the place with the smallest hash
among its first ``REACH`` starts, which depends on the window's bytes alone. The
``CORE`` bytes from the anchor on lie in all of its windows, so equal windows
have equal cores, and only cores that occur twice need a closer look.

Pieces (the windows of one anchor) that equal another piece are repeated as a
whole. For all others, the pieces with one core are joined to a text in which
the core is a single symbol, and its suffix array brings equal windows together.
Where very many different pieces have one core, each is halved: the windows of a
half have more bytes in common, and these become the core of a smaller group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.staging import join_spread, stored
from ledgerlens.llm.suffixes import suffix_array

LENGTH = 400
REACH = 128
"""Starts that an anchor is chosen from; a power of two."""

CORE = LENGTH - REACH + 1
EDGE = REACH - 1
"""Bytes of a window outside its core, on both sides together."""

BLOCK = 1 << 20
"""Window starts worked on at once."""

TEXT_SYMBOLS = 200_000
"""Symbols after which a suffix array is closed at the next core."""

GROUP_PIECES = 2_000
"""Different pieces of one core that are sorted together; larger groups are halved first."""

_ANCHORS = "doc long, text_hash long, core long, piece long, at int, first int, last int"
_SPANS = "doc long, text_hash long, first int, last int"
_EDGES = "core long, doc long, text_hash long, at int, first int, last int, before binary, after binary"


def _anchors(data: bytes) -> Iterator[tuple[int, int, int]]:
    """Anchor, first and last window start of every piece of a text."""
    for begin in range(0, len(data) - LENGTH + 1, BLOCK):
        part = data[begin:begin + BLOCK + LENGTH - 1]
        size = len(part) - 7
        grams = np.empty(size, np.uint64)
        for shift in range(8):
            inside = np.frombuffer(part, "<u8", (len(part) - shift) // 8, shift)
            grams[shift::8] = inside[:len(grams[shift::8])]
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        # Hash above, place below: the smallest value is the first place with the smallest hash.
        grams = (grams & ~np.uint64((1 << 21) - 1)) | np.arange(size, dtype=np.uint64)
        width = 1
        while width < REACH:
            grams = np.minimum(grams[:-width], grams[width:])
            width *= 2
        places = (grams[:len(part) - LENGTH + 1] & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
        last = np.r_[first[1:], len(places)] - 1
        yield from zip((places[first] + begin).tolist(), (first + begin).tolist(), (last + begin).tolist())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _list_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in _ANCHORS.split(", ")]
    for batch in batches:
        rows = []
        for doc, text_hash, text in zip(batch["doc"].tolist(), batch["text_hash"].tolist(), batch["text"]):
            data = text.encode("utf-8", "surrogatepass")
            rows += [(doc, text_hash, _signed(xxh3_64_intdigest(data[at:at + CORE])),
                      _signed(xxh3_64_intdigest(data[first:last + LENGTH], at - first)), at, first, last)
                     for at, first, last in _anchors(data)]
            if len(rows) > 100_000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)


def _shared(strings: list[bytes]) -> list[int]:
    """For each string, the longest start that it has in common with another one."""
    order, best = sorted(range(len(strings)), key=strings.__getitem__), [0] * len(strings)
    for a, b in zip(order, order[1:]):
        length = len(os.path.commonprefix([strings[a], strings[b]]))
        best[a], best[b] = max(best[a], length), max(best[b], length)
    return best


def _repeated_starts(groups: list[pd.DataFrame]) -> Iterator[tuple[int, int]]:
    """Row and offset before the anchor of every window that the pieces of one core share."""
    text: list[int] = []
    owners: list[tuple[int, int, int, int]] = []  # where a piece begins in the text, its row, its bytes before the core, and its group's edge
    for core, group in enumerate(groups):
        before, after, edge = group["before"].tolist(), group["after"].tolist(), int(group["edge"].iloc[0])
        left, right = _shared([b[::-1] for b in before]), _shared(after)
        for row, b, a, l, r in zip(group.index, before, after, left, right):
            if l + r >= edge:  # otherwise no window has a match
                owners.append((len(text), row, l, edge))
                text += [c + 2 for c in b[len(b) - l:]] + [258 + core] + [c + 2 for c in a[:r]] + [1]
    if not owners:
        return
    text.append(0)
    order = suffix_array(text)
    line = np.array(text, np.uint32).tobytes()
    found = bytearray(len(text))
    widths = np.zeros(len(text), np.int64)  # bytes of the window that starts here, 0 for none
    for (begin, _, l, edge), end in zip(owners, [*(o[0] for o in owners[1:]), len(text) - 1]):
        widths[begin:max(begin, min(begin + l, end - 2 - edge) + 1)] = 4 * (edge + 1)
    widths = widths.tolist()
    order = [at for at in order if widths[at]]  # equal windows stay neighbours
    for a, b in zip(order, order[1:]):
        if line[4 * a:4 * a + widths[a]] == line[4 * b:4 * b + widths[a]]:
            found[a] = found[b] = 1
    for begin, row, l, _ in owners:
        for offset in range(l + 1):
            if found[begin + offset]:
                yield row, l - offset


def _sort_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of repeated windows; rows arrive ordered by core, and a core may go on in the next batch."""

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        out, groups, symbols = [], [], 0
        for _, group in [*rows.groupby("core", sort=False), (None, None)]:
            if group is None or symbols > TEXT_SYMBOLS:
                out += _repeated_starts(groups)
                groups, symbols = [], 0
            if group is not None and len(group) > 1:
                groups.append(group)
                symbols += len(group) * (EDGE + 2)
        index, offset = np.array(out, np.int64).reshape(-1, 2).T
        starts = rows["at"].to_numpy()[index] - offset
        # Neighbouring starts of a piece become one span.
        order = np.lexsort((starts, index))
        index, starts = index[order], starts[order]
        opens = np.flatnonzero(np.r_[True, (np.diff(index) != 0) | (np.diff(starts) != 1)][:len(index)])
        closes = np.r_[opens[1:], len(index)][:len(opens)] - 1
        own = rows.iloc[index[opens]]
        return pd.DataFrame({"doc": own["doc"].to_numpy(), "text_hash": own["text_hash"].to_numpy(), "first": starts[opens], "last": starts[closes]})

    waiting = None
    for batch in batches:
        waiting = batch if waiting is None else pd.concat([waiting, batch])
        done = waiting["core"] != waiting["core"].iloc[-1] if len(waiting) else []
        if np.count_nonzero(done) * (EDGE + 2) > TEXT_SYMBOLS:
            yield spans(waiting[done])
            waiting = waiting[~done]
    if waiting is not None and len(waiting):
        yield spans(waiting)


def _list_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around the core of each listed piece of a text."""
    names = [column.split()[0] for column in _EDGES.split(", ")]
    for batch in batches:
        rows = []
        for doc, text_hash, text, pieces in zip(batch["doc"].tolist(), batch["text_hash"].tolist(), batch["text"], batch["pieces"]):
            data = text.encode("utf-8", "surrogatepass")
            for piece in pieces:
                at, first, last = piece["at"], piece["first"], piece["last"]
                rows.append((piece["core"], doc, text_hash, at, first, last, data[first:at], data[at + CORE:last + LENGTH]))
            if len(rows) > 50_000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)


def _halves(pieces: DataFrame, edge: int) -> DataFrame:
    """Each piece as up to two: windows with few bytes before the core, whose core grows to the right, and the others, whose core grows to the left."""
    half = edge // 2
    later = pieces.filter(f"last >= at - {half}").withColumn("start", F.expr(f"greatest(first, at - {half})")).selectExpr(
        f"xxhash64(core, 'after', substring(after, 1, {half + 1})) as core", "doc", "text_hash", "at", "start as first", "last",
        "substring(before, start - first + 1) as before", f"substring(after, {half + 2}) as after")
    earlier = pieces.filter(f"first < at - {half}").withColumn("stop", F.expr(f"least(last, at - {half + 1})")).selectExpr(
        f"xxhash64(core, 'before', substring(before, at - first - {half}, {half + 1})) as core", "doc", "text_hash", f"at - {half + 1} as at",
        "first", "stop as last", f"substring(before, 1, at - first - {half + 1}) as before", f"substring(after, 1, stop - at + {edge}) as after")
    return later.unionByName(earlier)


def _small_groups(pieces: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Different pieces in groups that one task can sort, and the spans that halving has already shown to be repeated.

    Halving ends at single windows, where a group holds no different pieces any more.
    """
    edge, groups, repeated = EDGE, [], []
    while True:
        sizes = stored(pieces.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1"), "sizes")
        sized = join_spread(pieces, sizes, ["core"], "n", ["doc", "text_hash", "at", "first"])
        groups.append(sized.filter(F.col("n") <= GROUP_PIECES).drop("n").withColumn("edge", F.lit(edge)))
        if sizes.filter(F.col("n") > GROUP_PIECES).isEmpty():
            break
        halves = stored(_halves(sized.filter(F.col("n") > GROUP_PIECES), edge), "halves")
        edge //= 2
        same = ["core", "before", "after"]
        kinds = stored(halves.groupBy(same).agg(F.count("*").alias("copies"), F.min(F.struct("doc", "text_hash", "at", "first", "last")).alias("place")), "kinds")
        copied = join_spread(halves, kinds.filter("copies > 1").drop("place"), same, "copies", ["doc", "text_hash", "at", "first"])
        repeated.append(copied.select("doc", "text_hash", "first", "last"))
        pieces = kinds.select("core", "place.*", "before", "after")
    return reduce(DataFrame.unionByName, groups), repeated


def _keyed(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Rows by id and text hash, so that rows sharing an id are not mixed up; a null id gets a place of its own."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("doc"),
                       F.xxhash64(body).alias("text_hash"), body.alias("text"))


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of window starts (doc, text_hash, first, last) whose ``LENGTH`` bytes also start elsewhere.

    Texts count as UTF-8 bytes and matches never cross from one text into the
    next. Null, empty and short texts have no windows. Spans of a text may touch.
    """
    rows = _keyed(docs, id_col, text).drop("id")
    pieces = stored(rows.filter(F.octet_length("text") >= LENGTH).mapInPandas(_list_pieces, _ANCHORS), "pieces")
    cores = stored(pieces.groupBy("core").agg(F.count("*").alias("n"), (F.min("piece") != F.max("piece")).alias("mixed")).filter("n > 1"), "cores")
    places = stored(join_spread(pieces, cores, ["core"], "n", ["doc", "text_hash", "at"]).drop("n"), "places")

    # One place of each different piece stands for all; what equals another piece is repeated as a whole.
    mixed = places.filter("mixed")
    kinds = stored(mixed.groupBy("core", "piece").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "text_hash", "at", "first", "last")).alias("place")), "kinds")
    copied = join_spread(mixed, kinds.filter("copies > 1").drop("place"), ["core", "piece"], "copies", ["doc", "text_hash", "at"])
    whole = copied.unionByName(places.filter("not mixed"), allowMissingColumns=True).select("doc", "text_hash", "first", "last")

    wanted = (kinds.select("core", "place.*").groupBy("doc", "text_hash")
              .agg(F.collect_list(F.struct("core", "at", "first", "last")).alias("pieces")))
    edges = stored(rows.join(wanted, ["doc", "text_hash"]).mapInPandas(_list_edges, _EDGES), "edges")
    groups, halved = _small_groups(edges)
    found = groups.repartition("core").sortWithinPartitions("core").mapInPandas(_sort_groups, _SPANS)
    return reduce(DataFrame.unionByName, [whole, *halved, found])


_CUT = StructType().add("kept", BinaryType()).add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType())


@F.pandas_udf(_CUT)
def _cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, spans in batches:
        rows = []
        for text, found in zip(texts, spans):
            data = text.encode("utf-8", "surrogatepass")
            kept, end, runs = [], 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in found) if found is not None else ():
                if first > end or not runs:
                    kept.append(data[end:first])
                    runs += 1
                end = max(end, last + LENGTH)
            kept = b"".join([*kept, data[end:]])
            rows.append((kept, len(data), len(data) - len(kept), runs))
        yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id_col``, kept (the remaining bytes), n_bytes, n_removed and n_spans.

    Every byte inside a repeated window goes, the first occurrence included.
    ``kept`` is binary, since a cut may fall inside a character.
    """
    spans = (repeated_windows(docs, id_col, text).groupBy("doc", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    return (_keyed(docs, id_col, text).join(spans, ["doc", "text_hash"], "left")
            .select(F.col("id").alias(id_col), _cut("text", "spans").alias("cut")).select(id_col, "cut.*"))
