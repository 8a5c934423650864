"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The split pattern that belongs to the rank files."""

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

CHUNK = 50_000
"""Characters after which a long text is cut at the next safe boundary."""

SPACE = r"[^\S\x1c-\x1f]"
"""What the split pattern takes as white space; Python's ``\\s`` has four separators more."""

_CUT = re.compile(rf"(?<=\S){SPACE}")
_LONG_GAP = re.compile(rf"{SPACE}{{{CHUNK},}}")


@lru_cache(maxsize=4)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; built once per Python process."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def read_ranks(spark, path: str | None = None) -> bytes:
    """Content of a rank file (about a megabyte), read once; the folder defaults to ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def split_safely(text: str, chunk: int = CHUNK) -> Iterator[tuple[str, bool]]:
    """Cut a long text where the split pattern always ends a match; true marks a piece that is one match.

    No match spans a character and white space after it, so such places are
    safe. A gap of ``chunk`` or more white-space characters is itself one match
    but for its last character, which belongs to the word after it.
    """
    start = 0
    while len(text) - start > chunk:
        found = _CUT.search(text, start + chunk)
        end = found.start() if found else len(text)
        yield from _without_gaps(text[start:end])
        start = end
    yield from _without_gaps(text[start:])


def _without_gaps(text: str) -> Iterator[tuple[str, bool]]:
    start = 0
    for gap in _LONG_GAP.finditer(text):
        end = gap.end() if gap.end() == len(text) else gap.end() - 1
        if start < gap.start():
            yield text[start:gap.start()], False
        yield text[gap.start():end], True
        start = end
    if start < len(text):
        yield text[start:], False


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """Token ids of a whole text; a null counts as empty."""
    if not text:
        return []
    if len(text) <= CHUNK:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    for piece, whole in split_safely(text):
        ids += encoding._encode_single_piece(piece) if whole else encoding.encode_ordinary(piece)
    return ids


def encode_compact(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids in four bytes each; as Python numbers those of a batch would take ten times the memory."""
    return np.array(encode_text(encoding, text), dtype=np.int32)


def encode_tokens(text: Column, ranks: bytes) -> Column:
    """Token ids (``array<int>``) of a text column."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks)
        for texts in batches:
            yield pd.Series([encode_compact(encoding, text) for text in texts], dtype=object)

    return encode(text)


def decode_tokens(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for; not decoded as text, since a token may hold part of a character."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks)
        for rows in batches:
            yield pd.Series([b"" if row is None else encoding.decode_bytes(row.tolist()) for row in rows], dtype=object)

    return decode(ids)


def encode_checked(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column (``token_ids``), and whether they decode to the same bytes (``intact``).

    One Python process does both, so a task holds the tokenizer and its batches once.
    """

    @F.pandas_udf("token_ids array<int>, intact boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks)
        for texts in batches:
            ids = [encode_compact(encoding, text) for text in texts]
            intact = [encoding.decode_bytes(row.tolist()) == (text or "").encode() for row, text in zip(ids, texts)]
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "intact": pd.Series(intact, dtype=bool)})

    return encode(text)


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Replace the text column by ``token_ids``; every other column stays."""
    return docs.withColumn("token_ids", encode_tokens(F.col(text), ranks)).drop(text)
