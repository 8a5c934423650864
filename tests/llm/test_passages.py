from __future__ import annotations

import random
from hashlib import sha256

from ledgerlens.llm import jobs, passages
from ledgerlens.llm.passages import LENGTH, remove_repeats
from ledgerlens.llm.suffixes import suffix_array


def test_suffixes_are_sorted():
    rng = random.Random(5)
    for _ in range(500):
        text = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 20))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(texts: list[str | None]) -> list[bytes]:
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for b in data:
        for i in range(len(b) - LENGTH + 1):
            seen[b[i:i + LENGTH]] = seen.get(b[i:i + LENGTH], 0) + 1
    kept = []
    for b in data:
        covered = bytearray(len(b))
        for i in range(len(b) - LENGTH + 1):
            if seen[b[i:i + LENGTH]] > 1:
                covered[i:i + LENGTH] = b"\1" * LENGTH
        kept.append(bytes(c for c, gone in zip(b, covered) if not gone))
    return kept


def passages_and_noise() -> list[str | None]:
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdef é", k=n))
    shared = [noise(n) for n in (399, 400, 401, 900)]
    texts = [noise(rng.randint(0, 300)) + rng.choice(shared) + noise(rng.randint(0, 300)) for _ in range(40)]
    return [*texts, None, "", "a" * 1500, "ab" * 500, shared[3][100:700], shared[3] + shared[3]]


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    want = brute_force(texts)
    assert [bytes(got[i]["kept"]) for i in range(len(texts))] == want
    assert all(got[i]["n_bytes"] - got[i]["n_removed"] == len(w) for i, w in enumerate(want))


def test_repeated_passages_match_brute_force(spark):
    check(spark, passages_and_noise())


def test_cores_with_many_pieces_are_counted_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(passages, "GROUP_PIECES", 3)
    check(spark, passages_and_noise())


def test_odd_rows(odd_docs, no_docs):
    rows = remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count() and sum(r["doc_id"] is None for r in rows) == 1
    assert remove_repeats(no_docs).count() == 0


def test_job_returns_the_remaining_texts(spark, tmp_path):
    texts = passages_and_noise()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in jobs.cut_repeated_passages(spark, str(tmp_path)).collect()}
    want = brute_force(texts)
    assert [got[i]["kept_sha256"] for i in range(len(texts))] == [sha256(w).hexdigest() for w in want]
    assert [got[i]["text"] for i in range(len(texts))] == [w.decode(errors="replace") for w in want]
