"""WARC archives: one gzip member per record, written per partition and read back in sequence."""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stored
from ledgerlens.session import new_work_dir

READ_SIZE = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "<urn:page:{}>"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def payload_digest(data: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it."""
    return base64.b32encode(sha1(data).digest()).decode()


def _encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A gzip member with one record; a revisit keeps the HTTP head and leaves out the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_RECORD_ID.format('' if page_id is None else page_id)}", f"WARC-Date: {date}"]
    if url is not None:  # white space and control characters would break the header line
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_RECORD_ID.format(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"WARC-Block-Digest: sha1:{payload_digest(block)}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def read_members(stream) -> Iterator[bytes]:
    """Content of each gzip member, decompressed piece by piece."""
    waiting = stream.read(READ_SIZE)
    while waiting:
        inflater, parts = zlib.decompressobj(31), []
        while not inflater.eof:
            if not waiting and not (waiting := stream.read(READ_SIZE)):
                raise ValueError("the archive ends inside a record")
            parts.append(inflater.decompress(waiting))
            waiting = inflater.unused_data
        yield b"".join(parts)
        waiting = waiting or stream.read(READ_SIZE)


def _stated_sha1(headers: dict[str, str], name: str) -> str | None:
    """A digest that a record states; null if it has none or one of another kind."""
    kind, _, digest = headers.get(name, "").partition(":")
    return digest if kind == "sha1" else None


def parse_record(member: bytes) -> Record:
    """Headers and block of a record; the block is exactly as long as its Content-Length says."""
    end = member.find(b"\r\n\r\n")
    lines = member[:end].decode("utf-8", "surrogatepass").split("\r\n")
    if end < 0 or not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {name: value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    start, length = end + 4, int(headers["Content-Length"])
    block = member[start:start + length]
    if len(block) != length or member[start + length:] != b"\r\n\r\n":
        raise ValueError(f"record {headers.get('WARC-Record-ID')} is not as long as its Content-Length")
    if _stated_sha1(headers, "WARC-Block-Digest") not in (None, payload_digest(block)):
        raise ValueError(f"record {headers.get('WARC-Record-ID')} does not match its digest")
    return Record(headers, block)


def _page_of(record_id: str | None) -> int | None:
    """The page number in a record id written by :func:`write_archives`; null for other ids."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def _read_page(record: Record) -> tuple:
    """Columns of :func:`read_archives`; a payload must match the length and the digest that its record states.

    Only HTTP records have a head before the payload. A revisit has no payload of its own.
    """
    headers, payload, length = record.headers, record.block, None
    kind, digest = headers["WARC-Type"], _stated_sha1(headers, "WARC-Payload-Digest")
    if headers.get("Content-Type", "").startswith("application/http"):
        head, _, payload = record.block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", head)
        length = int(stated[1]) if stated else None
    if kind == "revisit":
        payload = None
    else:
        own = payload_digest(payload)
        if length not in (None, len(payload)) or digest not in (None, own):
            raise ValueError(f"payload of {headers.get('WARC-Record-ID')} does not match its length or digest")
        length, digest = len(payload), own
    return (_page_of(headers.get("WARC-Record-ID")), headers.get("WARC-Target-URI"), kind, length, digest,
            _page_of(headers.get("WARC-Refers-To")), payload)


PAGE_SCHEMA = ("page_id long, target_uri string, record_type string, payload_bytes long, payload_digest string, "
               "refers_to long, payload binary")


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest page_id with the same payload, null for that page itself.

    Payloads are the html in UTF-8, a null counting as empty; those below
    ``min_bytes`` never refer to another. Rows without a page_id are responses.
    """
    keyed = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumn("payload_key", F.sha2(F.col("html").cast("binary"), 256))
    shared = (keyed.filter(F.octet_length("html") >= min_bytes).groupBy("payload_key")
              .agg(F.max("page_id").alias("first_page"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    return (keyed.join(shared, "payload_key", "left")
            .withColumn("refers_to", F.when(F.col("page_id") != F.col("first_page"), F.col("first_page"))))


def write_archives(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write every page (page_id, url, html) to gzipped WARC files; returns one row per file: path, records.

    Each attempt of a task writes a file of its own and only files of successful
    tasks are listed, so retries after a lost executor leave no double records.
    """
    folder = new_work_dir(pages.sparkSession, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                    out.write(_encode_record(None if pd.isna(page_id) else int(page_id), url, html.encode("utf-8", "surrogatepass"),
                                             None if pd.isna(refers_to) else int(refers_to), date))
                    records += 1
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

    linked = find_revisits(pages.select("page_id", "url", "html"), min_bytes).select(
        F.col("page_id").cast("decimal(20,0)"), "url", "html", F.col("refers_to").cast("decimal(20,0)"))
    return stored(linked.mapInPandas(write, "path string, records long"), "warc-files")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the files listed in ``path``, each in sequence by one task, and verify every digest.

    Returns one row per record, as in ``PAGE_SCHEMA``. Revisits carry the length
    and digest of the full payload, but not the payload.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for member in read_members(stream):
                        rows.append(_read_page(parse_record(member)))
                        size += len(member)
                        if size > 8 * READ_SIZE:
                            yield _frame(rows)
                            rows, size = [], 0
                    yield _frame(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, PAGE_SCHEMA)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [column.split()[0] for column in PAGE_SCHEMA.split(", ")]
    return pd.DataFrame({name: pd.Series([row[i] for row in rows], dtype=object) for i, name in enumerate(names)})
