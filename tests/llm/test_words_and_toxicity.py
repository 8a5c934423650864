"""Spelling variants and ranked search against brute force, and toxicity on held-out texts. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import ranking, spelling, toxicity

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def spellings_by_hand(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def misspelt(spark):
    """Words over few letters, so that many lie one edit apart, with counts far apart."""
    rng = random.Random(5)
    stems = ["".join(rng.choices("abÀé", k=rng.randint(6, 9))) for _ in range(300)]
    chain = ["gardener"] * 400 + ["gardenerr"] * 30 + ["gardnerr"] * 2 + ["banana" * 40] * 25 + ["banana" * 40 + "s"] * 2
    words = chain + [w for w in stems for _ in range(rng.choice((1, 2, 3, 40)))]
    rng.shuffle(words)
    texts = [", ".join(words[i:i + 50]).title() for i in range(0, len(words), 50)]
    return [*texts, None, "", "short"]


def test_spellings_equal_brute_force(spark, misspelt):
    found = spelling.group_spellings(spark.createDataFrame([(t, "w") for t in misspelt], "text string, word string").repartition(5))
    found = set(map(tuple, found.select("word", "form", "root", "n", "n_near", "form_n").collect()))
    assert found == spellings_by_hand(misspelt)
    assert ("gardnerr", "gardenerr", "gardener", 2, 1, 30) in found


def test_small_scan_groups_change_nothing(misspelt, monkeypatch):
    import pandas as pd

    rows = pd.DataFrame([(7, 0, g, f"word{i}", 1) for g in range(5) for i in range(g)], columns=["short", "piece", "shared", "word", "n"])
    monkeypatch.setattr(spelling, "SCAN_CELLS", 10)
    parts = list(spelling._whole_groups(rows[i:i + 2] for i in range(0, len(rows), 2)))
    assert pd.concat(parts)["word"].tolist() == rows["word"].tolist()
    assert len(parts) > 2 and all(set(a["shared"]).isdisjoint(b["shared"]) for a, b in zip(parts, parts[1:]))


def test_spellings_of_odd_and_no_texts(spark, odd_docs, no_docs):
    found = spelling.group_spellings(odd_docs)
    texts = [r.text for r in odd_docs.select("text").collect()]
    assert set(map(tuple, found.select("word", "form", "root", "n", "n_near", "form_n").collect())) == spellings_by_hand(texts)
    assert spelling.group_spellings(no_docs).count() == 0


def ranks_by_hand(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    held = [(i, Counter(re.findall(pattern, (t or "").translate(LOWER)))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        asked, scores = Counter(re.findall(pattern, (text or "").translate(LOWER))), []
        for doc_id, c in held:
            m = 25 + 75 * c.total() * n_docs // max(n_terms, 1)
            scores.append((-sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                                for t, n in asked.items()), doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1)]
    return sorted(out, key=str)


def test_ranks_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünï", "漢字"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i * 7 % 401, " ".join(rng.choices(vocabulary, weights, k=rng.choice((0, 1, 5, 60))))) for i in range(400)]
    docs += [(1000 + i, docs[5][1] or "w3 w3") for i in range(30)] + [(2000, None)]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(25)] + [(3, "W3 w3!"), (90, None), (91, "unheard")]
    table = spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, doc_id int")
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", 10)
    found = ranking.rank_documents(table, asked, top=10)
    assert sorted(map(tuple, found.collect()), key=str) == ranks_by_hand(docs, queries, 10)


def test_ranks_of_odd_and_no_rows(spark, odd_docs, no_docs):
    asked = odd_docs.select((odd_docs.doc_id + 50).alias("item_id"), "text")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = ranking.rank_documents(odd_docs, asked, top=3)
    assert sorted(map(tuple, found.collect()), key=str) == ranks_by_hand(docs, [(r.item_id, r.text) for r in asked.collect()], 3)
    assert ranking.rank_documents(no_docs, asked).count() == 0
    assert ranking.rank_documents(odd_docs, asked.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def toxic_texts(n: int, seed: int) -> list[tuple]:
    """Every fourth text insults: by one word, or by two harmless words that are rude only together."""
    rng, out = random.Random(seed), []
    for i in range(n):
        words = [f"w{rng.randint(0, 300)}" for _ in range(rng.randint(20, 200))]
        if i % 4 == 0:
            words[10:10] = rng.choice((["blockhead"], ["empty", "vessel"]))
        elif i % 4 == 1:
            words[10:10] = ["empty"]
            words[3:3] = ["vessel"]
        out.append((i, " ".join(words), int(i % 4 == 0), "x"))
    return out


def test_toxicity_of_held_out_texts(spark):
    schema = "doc_id long, text string, toxic int, weight string"
    known = spark.createDataFrame([*toxic_texts(2000, 1), (None, None, None, None)], schema)
    weights = toxicity.train_toxicity(known, known.select("doc_id", "toxic", "text"))
    assert 0 < weights.count() < 2000
    held_out = spark.createDataFrame(toxic_texts(400, 2), schema)
    rows = held_out.select("toxic", toxicity.toxicity_score(held_out["text"], weights).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in rows]) > 0.97


def test_a_fit_uses_a_bounded_sample(spark, monkeypatch):
    docs = spark.createDataFrame(toxic_texts(3000, 4), "doc_id long, text string, toxic int, weight string")
    sizes = spark.sparkContext.accumulator(0)

    def fit(texts, labels):
        sizes.add(len(texts))
        return np.ones(3)

    monkeypatch.setattr(toxicity, "fit_ftrl", fit)
    toxicity.train_toxicity(docs.select("doc_id", "text"), docs, rows=500).collect()
    assert 400 < sizes.value < 600


def test_toxicity_of_odd_and_no_texts(spark, odd_docs, no_docs):
    labelled = odd_docs.selectExpr("*", "cast(doc_id % 2 as int) toxic")
    weights = toxicity.train_toxicity(odd_docs, labelled)
    scores = [r.s for r in odd_docs.select(toxicity.toxicity_score(odd_docs["text"], weights).alias("s")).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    nothing = toxicity.train_toxicity(odd_docs, no_docs.selectExpr("*", "1 toxic"))
    assert {r.s for r in odd_docs.select(toxicity.toxicity_score(odd_docs["text"], nothing).alias("s")).collect()} == {0.5}
    assert no_docs.select(toxicity.toxicity_score(no_docs["text"], weights)).count() == 0
