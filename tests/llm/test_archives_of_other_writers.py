"""Records as other programs write them; all are made up for the tests."""

from __future__ import annotations

import pytest

from ledgerlens.llm import warc


def record(kind: str, block: bytes, *lines: str) -> bytes:
    head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:0a1b>", *lines, f"Content-Length:{len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def read(member: bytes) -> tuple:
    return warc._read_page(warc.parse_record(member))


def test_records_without_digests_or_http_length():
    assert read(record("warcinfo", b"software: x\r\n"))[2:4] == ("warcinfo", 13)
    page = read(record("response", b"HTTP/1.1 200 OK\r\nX-Content-Length: 9\r\n\r\nabc", "Content-Type: application/http; msgtype=response"))
    assert page == (None, None, "response", 3, warc.payload_digest(b"abc"), None, b"abc")


def test_a_wrong_payload_is_refused():
    http = "Content-Type: application/http; msgtype=response"
    with pytest.raises(ValueError):
        read(record("response", b"HTTP/1.1 200 OK\r\ncontent-length: 4\r\n\r\nabc", http))
    with pytest.raises(ValueError):
        read(record("response", b"HTTP/1.1 200 OK\r\n\r\nabc", http, "WARC-Payload-Digest: sha1:" + warc.payload_digest(b"abd")))
