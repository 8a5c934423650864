"""Allow and block lists for URLs, matched by a broadcast trie.

Entries are a host and a path, such as ``example.net/en/``. The trie holds the
host's labels from the top-level domain inwards, then the path's segments, so
one walk along a URL meets every entry that fits it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000
"""Entries accepted in one broadcast trie (about a kilobyte each at most)."""

_PATH, _RULE, _PREFIXES = 0, 1, 2  # keys beside the labels and segments, which are strings
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = {ord(a): ord(a.lower()) for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for a null or a text without ``://``."""
    found = _PARTS.search(url) if url else None
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def _segments(path: str) -> list[str]:
    """``/en/369`` as ``/``, ``en/``, ``369``: every whole segment keeps its slash."""
    return re.findall(r"[^/]*/|[^/]+", path)


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Trie of ``(verdict, entry)`` rules; for the same entry, block outranks allow."""
    root: dict = {}
    for count, (verdict, entry) in enumerate(rules, 1):
        if count > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} URL rules do not fit one broadcast; split the list")
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"unknown verdict {verdict!r}")
        slash = entry.find("/")
        host, path = (entry, "") if slash < 0 else (entry[:slash], entry[slash:])
        node = root
        for label in reversed(host.translate(_LOWER).split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(_PATH, {})
        parts = _segments(path)
        rest = parts.pop() if parts and not parts[-1].endswith("/") else ""
        for part in parts:
            node = node.setdefault(part, {})
        if rest:  # the entry ends inside a segment
            node = node.setdefault(_PREFIXES, {}).setdefault(rest, {})
        if node.get(_RULE, ("", ALLOW))[1] == ALLOW:
            node[_RULE] = (entry, verdict)
    return root


def _deepest(node: dict, parts: list[str]) -> tuple[str, str] | None:
    """The rule with the longest path that starts ``parts``."""
    best = node.get(_RULE)
    for part in [*parts, ""]:
        prefixes = node.get(_PREFIXES, {})
        if fits := [p for p in prefixes if part.startswith(p)]:
            best = prefixes[max(fits, key=len)][_RULE]
        node = node.get(part)
        if node is None:
            break
        best = node.get(_RULE, best)
    return best


def match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The fitting rule with the longest host, and of these the one with the longest path."""
    best, node, parts = None, trie, _segments(path)
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if _PATH in node:
            best = _deepest(node[_PATH], parts) or best
    return best


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Add ``url_match`` (host, path, rule, verdict) to every row.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path; the longest fitting rule decides. URLs without a fitting rule,
    nulls and texts that are no URL get ``otherwise`` and a null rule.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            rows = []
            for value in urls:
                host, path = split_url(value)
                rule = match(trie.value, host, path)
                rows.append((host, path, *(rule or (None, otherwise))))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return pages.withColumn("url_match", judge(F.col(url)))
