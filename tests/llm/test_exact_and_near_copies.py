from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import neardup
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.exactdup import exact_duplicates
from ledgerlens.llm.neardup import near_duplicates, shingle_hashes


def by_text(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["text"] or ""].append(row["doc_id"])
    return groups


def test_exact_copies_keep_the_largest_id(odd_docs):
    groups = by_text(odd_docs.collect())
    want = sorted((i or -1, max((x for x in ids if x is not None), default=-1), len(ids)) for ids in groups.values() for i in ids)
    got = exact_duplicates(odd_docs).collect()
    assert sorted((r["doc_id"] or -1, r["keep_id"], r["group_size"]) for r in got) == want
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)


def test_texts_that_share_a_digest_stay_apart(odd_docs):
    def coarse(text):
        return F.length(text).cast("string")

    strict = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_duplicates(odd_docs).collect()}
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_duplicates(odd_docs, digest=coarse).collect()} == strict


def brute_force_groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for _ in texts:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_copies_match_brute_force(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(900)]
    texts, number = {}, 0
    for size in (1, 1, 2, 6, 25):
        base = rng.choices(words, k=rng.randint(150, 300))
        for copy in range(size):
            edited = list(base)
            for _ in range(rng.randint(0, 6)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts[number] = " ".join(edited).upper() if copy % 5 == 4 else " ".join(edited)
            number += 1
    texts |= {100: None, 101: "", 102: "two words", 103: "two  words", 104: "Two\nWords"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == brute_force_groups(texts)
    assert got[100]["n_shingles"] == 0 and got[104]["component_id"] == 102


def test_near_copies_from_the_asked_similarity_on(spark):
    words = [f"w{i}" for i in range(240)]
    other = [f"x{i}" for i in range(20)]
    # 216 of 256 shingles are shared: 84 percent.
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:220] + other))], "doc_id long, text string")
    groups = {s: sorted(r["component_id"] for r in near_duplicates(docs, similarity=s).collect()) for s in (80, 85)}
    assert groups == {80: [1, 1], 85: [1, 2]}


def test_the_pipeline_drops_near_copies_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(240)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:220] + [f"x{i}" for i in range(20)]))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]


def test_pairs_inside_a_large_family_get_more_trees(spark, monkeypatch):
    monkeypatch.setattr(neardup, "NODE_PAIRS", 10)
    monkeypatch.setattr(neardup, "trees_needed", lambda similarity, level: 4 if level == neardup.START_LEVEL else 20)
    family, texts = [f"f{i}" for i in range(354)], {}
    for pair in range(50):  # 60 percent alike, the two of a pair 86 percent
        own = [f"p{pair}x{i}" for i in range(117)]
        for one in range(2):
            texts[2 * pair + one] = " ".join(family + own[:83] + [f"{w}y{one}" for w in own[83:]])
    sets = [set(shingle_hashes(t).tolist()) for t in texts.values()]
    want = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert want == {(i, i + 1) for i in range(0, len(texts), 2)}
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    found = {(r["component_id"], r["doc_id"]) for r in rows if not r["kept"]}
    assert found <= want and len(found) >= 49


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert sum(r["doc_id"] is None and r["kept"] for r in rows) == 1
    assert near_duplicates(no_docs).count() == exact_duplicates(no_docs).count() == 0


def test_shingles_lower_case_only_ascii():
    assert (shingle_hashes("A b C d E") == shingle_hashes("a B c D e")).all()
    assert (shingle_hashes("É") != shingle_hashes("é")).all()
    assert len(shingle_hashes("a b c d e f")) == 2


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i + 1, i) for i in range(40)]
    star = [(i, 100) for i in range(101, 160)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(chain + star, "high long, low long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
