from __future__ import annotations

import base64
import hashlib
import io
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import tokens, warc


@pytest.fixture(scope="module")
def ranks(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.read_ranks(spark)


def test_tokens_decode_to_the_same_bytes(odd_docs, ranks):
    rows = odd_docs.withColumn("ids", tokens.encode_tokens(F.col("text"), ranks)).withColumn("back", tokens.decode_tokens(F.col("ids"), ranks)).collect()
    encoding = tokens.load_encoding(ranks)
    for row in rows:
        assert bytes(row["back"]).decode() == (row["text"] or "")
        assert row["ids"] == encoding.encode_ordinary(row["text"] or "")


def test_cut_texts_give_the_same_tokens(ranks, monkeypatch):
    encoding = tokens.load_encoding(ranks)
    text = "It's we'll  \n\n end\x1cof 12three   été—? " * 40 + " " * 70 + "x" + "\n" * 60
    want = encoding.encode_ordinary(text)
    monkeypatch.setattr(tokens, "CHUNK", 7)
    pieces = [tokens.split_safely(text, size) for size in (7, 50, 333)]
    for piece in pieces:
        ids = []
        for part, whole in piece:
            ids += encoding._encode_single_piece(part) if whole else encoding.encode_ordinary(part)
        assert ids == want
    gap = " " * 300_000 + "word"
    assert encoding.decode(tokens.encode_text(encoding, gap)) == gap


def test_archives_round_trip(spark):
    html = ["<p>one</p>", None, "", "<p>one</p>", "é" * 100_000, "<p>one</p>"]
    pages = spark.createDataFrame([(i, f"http://example.org/{i}\r\nX: y", h, i) for i, h in enumerate(html)] + [(None, None, "alone", 0)],
                                  "page_id long, url string, html string, copies int")
    rows = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert len(rows) == 7
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert rows[i]["payload_bytes"] == len(data)
        assert rows[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[i]["payload"] is None or bytes(rows[i]["payload"]) == data
    assert {i: r["refers_to"] for i, r in rows.items()} == {0: 5, 1: 2, 2: None, 3: 5, 4: None, 5: None, None: None}
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_damaged_records_are_refused():
    member = next(warc.read_members(io.BytesIO(warc._encode_record(1, None, b"body", None, "2024-01-01T00:00:00Z"))))
    assert warc.parse_record(member).headers["WARC-Type"] == "response"
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(member.replace(b"body", b"bady"))
    with pytest.raises(ValueError, match="Content-Length"):
        warc.parse_record(member[:-6])
