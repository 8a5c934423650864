"""Quality rules, URL lists, license notices, source mixing and language identification."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import langid, licenses, mixing, quality, urlfilter


def test_text_counts():
    stats = quality.TextStats("a b c d e\na b c d e\n\n\nx # $\n ")
    assert (stats.n_words, stats.word_chars, stats.n_symbols, stats.n_dup_lines, stats.n_repeat_words) == (13, 13, 2, 1, 10)
    empty = quality.TextStats(None)
    assert (empty.n_words, empty.n_repeat_words, empty.n_dup_lines) == (0, 0, 0)
    assert quality.TextStats("a a a a a a").n_repeat_words == 6


@pytest.mark.parametrize("sentence", [
    "我们在第{}天沿着河边走了很久，看见许多人在树下喝茶聊天，孩子们在旁边放风筝。",
    "{}日目の朝、私たちは川沿いの道をゆっくり歩いて、古い橋のそばにある小さな店でお茶を飲みました。",
    "ในวันที่{}เราเดินเลียบแม่น้ำไปจนถึงตลาดเก่าและนั่งดื่มชากับเพื่อนบ้านใต้ต้นไม้ใหญ่"])
def test_prose_without_spaces_between_words_is_kept(sentence):
    assert quality.passes(quality.TextStats("\n".join(sentence.format(i) for i in range(12))), quality.RULES)
    paragraph = quality.TextStats("".join(sentence.format(i) for i in range(12)) + "&")
    assert quality.passes(paragraph, quality.ANY_SCRIPT_RULES) and not quality.passes(paragraph, quality.RULES)


def test_short_texts_are_rejected_in_any_script():
    assert not any(quality.passes(quality.TextStats(t), quality.ANY_SCRIPT_RULES) for t in (None, "", "nine words " * 4, "你好，世界"))


def test_endless_words_are_rejected_in_any_company():
    stats = quality.TextStats(" ".join(f"{i}" + "qx7" * 40 for i in range(12)) + " 我们在河边")
    assert quality.odd_word_length(stats) and quality.odd_word_length(quality.TextStats("a " * 12))


def test_rule_order_does_not_change_the_verdict(odd_docs, no_docs):
    judged = quality.judge_quality(odd_docs, counts=("n_words",)).collect()
    assert [r["quality"]["kept"] for r in judged] == [quality.passes(quality.TextStats(r["text"]), quality.RULES) for r in judged]
    assert quality.judge_quality(no_docs).count() == 0


@pytest.mark.parametrize(("url", "rule"), [
    ("http://a.example.net/en/1", "example.net/en/"), ("http://a.example.net/fr/1", "net/"), ("http://EXAMPLE.com/de/?x", "example.com/de/"),
    ("http://example.com/den", None), ("http://x.org/fr/", "org/fr/"), ("http://net", None), ("net/", None), (None, None), ("x://net/#/en/", "net/")])
def test_longest_url_rule_wins(url, rule):
    trie = urlfilter.build_trie([("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")])
    found = urlfilter.match(trie, *urlfilter.split_url(url))
    assert (found and found[0]) == rule


def test_url_rules_may_end_inside_a_segment(spark):
    pages = spark.createDataFrame([("http://a.b/xyz/1",), ("http://a.b/x",), (None,)], "url string")
    rows = urlfilter.filter_urls(pages, [("allow", "b/xy"), ("block", "b/xy"), ("block", "b/xyz/1")]).select("url_match.*").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [("b/xyz/1", "block"), (None, "allow"), (None, "allow")]


def test_license_phrases_and_notices(spark, odd_docs, no_docs):
    texts = ["Released Under the MIT license; under-the mit LICENSE", "under the mit x license", None, "cc by nc cc by-nc",
             "This is licensed under the new GNU General Public License, version 3"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in rows] == [
        (9, 2, 1, 5, "mit", "mit"), (5, 0, None, None, "", ""), (0, 0, None, None, "", ""), (6, 2, 0, 3, "cc-by-nc", "cc-by-nc"), (12, 0, None, None, "", "gpl")]
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count() and licenses.scan_licenses(no_docs).count() == 0


HEADERS = {
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
            "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"],
    "lgpl": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
             "either version 2.1 of the License, or (at your option) any later version.",
             "This library is licensed under the GNU Lesser General Public License, version 3"],
    "agpl": ["it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "apache-2": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed"],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
            "copyright notice and this permission notice appear in all copies.",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
            "copyright notice and this permission notice appear in all copies."],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "bsd": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc-sa": ["This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
}


def test_usual_license_headers_get_their_own_label_only(spark):
    rows = [(label, f"Copyright 2020. {text} See below.") for label, texts in HEADERS.items() for text in texts]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, want string, text string")
    got = licenses.scan_licenses(docs).join(docs, "doc_id").collect()
    assert [(r["text"], r["labels"]) for r in got if r["labels"] != r["want"]] == []
    both = spark.createDataFrame([(1, " ".join(HEADERS["apache-2"] + HEADERS["agpl"]))], "doc_id int, text string")
    assert licenses.scan_licenses(both).first()["labels"] == "agpl,apache-2"


def test_flow_repeats_only_where_fresh_text_runs_out():
    taken = mixing.route_words({("a",): 10, ("a", "b"): 10, ("b",): 2}, {"a": 12, "b": 12})
    assert sum(taken.values()) == 24 and taken["a", "b"] >= 10 and taken["a",] == 10
    assert mixing.share_targets({"a": 10, "b": 100}, {"a": 1, "b": 1}, 90) == {"a": 20.0, "b": 70.0}


def test_words_are_routed_at_the_least_repetition():
    rng = random.Random(6)
    for _ in range(60):
        patterns = {p: rng.randint(0, 3) for p in (("a",), ("b",), ("a", "b"), ("b", "c"))}
        quotas = {s: rng.randint(0, 5) for s in "abc"}
        # Amounts fit the quotas if no set of patterns needs more than its sources hold together.
        fits = [taken for taken in itertools.product(*(range(2 * n + 1) for n in patterns.values()))
                if all(sum(n for p, n in zip(patterns, taken) if set(p) <= set(some)) <= sum(quotas[s] for s in some)
                       for k in (1, 2, 3) for some in itertools.combinations("abc", k))]
        repeated = lambda taken: sum(max(0, n - size) for n, size in zip(taken, patterns.values()))
        best = min((-sum(taken), repeated(taken)) for taken in fits)
        got = tuple(mixing.route_words(patterns, quotas).values())
        assert got in fits and (-sum(got), repeated(got)) == best


def test_many_source_combinations_are_routed():
    rng = random.Random(7)
    patterns = {tuple(sorted(rng.sample(range(200), rng.randint(1, 5)))): rng.randint(1, 10**6) for _ in range(20_000)}
    quotas = {s: rng.randint(1, 3 * 10**8) for s in range(200)}
    taken = mixing.route_words(patterns, quotas)
    assert all(0 <= taken[p] <= 2 * n for p, n in patterns.items())
    assert sum(taken.values()) <= sum(quotas.values())


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.array(F.concat(F.lit("s"), (F.col("id") % 3).cast("string"))).alias("of"),
                                    F.repeat(F.lit("w "), (F.col("id") % 17).cast("int")).alias("text"))
    sized = mixing.sized_documents(docs, F.col("of"))
    _, sizes, targets = mixing.plan_mix(sized, (3, 1, 2), 1.5)
    mixed = mixing.mix_documents(docs, F.col("of"), (3, 1, 2), 1.5)
    got = {r["s"]: r["n"] for r in mixed.groupBy(F.col("of")[0].alias("s")).agg(F.sum(mixing.count_words(F.col("text"))).alias("n")).collect()}
    assert all(abs(got[s] - t) <= 17 for s, t in targets.items()) and sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    assert mixing.mix_documents(odd_docs, F.array("source"), (1,), 1.0).columns == odd_docs.columns
    assert mixing.mix_documents(no_docs, F.array("source"), (1,), 1.0).count() == 0


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(2)
    syllables = {"aa": ["lo", "mi", "ta", "re"], "bb": ["sch", "ung", "ei", "der"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    labelled = spark.createDataFrame([(text(lang), lang) for lang in syllables for _ in range(300)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = langid.train_languages(labelled)
    new = spark.createDataFrame([(text(lang), lang) for lang in syllables for _ in range(50)] + [(None, "und"), ("12 ?", "und")], "text string, lang string")
    rows = langid.identify_languages(new, model).collect()
    assert all(r["language"]["pred"] == r["lang"] and 0 <= r["language"]["score"] <= 1 for r in rows)
    assert langid.identify_languages(odd_docs, model).count() == odd_docs.count()
    nothing = langid.train_languages(no_docs)
    assert {r["language"]["pred"] for r in langid.identify_languages(odd_docs, nothing).collect()} == {"und"}


def test_rare_trigrams_of_many_characters_count(spark, monkeypatch):
    rng = random.Random(4)
    letters = {"aa": [chr(0x4E00 + i) for i in range(3000)], "bb": [chr(0x4E00 + i) for i in range(2000, 5000)]}
    text = lambda lang, size: "".join(rng.choices(letters[lang], k=size))
    labelled = spark.createDataFrame([(text(lang, 6000), lang) for lang in letters for _ in range(110)], "text string, lang string")
    known = [r["text"][:300] for r in labelled.limit(5).collect()]
    new = spark.createDataFrame([(text(lang, 100), lang) for lang in letters for _ in range(20)] + [(t, "aa") for t in known], "text string, lang string")
    model = langid.train_languages(labelled)
    trigrams = model.parts[0].value.trigrams
    assert len(model.parts) == 1 and len(trigrams.hashes) > 1_200_000
    whole = {r["text"]: r for r in langid.identify_languages(new, model).collect()}
    assert all(r["language"]["pred"] == r["lang"] for r in whole.values())
    monkeypatch.setattr(langid, "PART_VALUES", 1_000_000)
    model = langid.train_languages(labelled)
    assert len(model.parts) > 1
    for row in langid.identify_languages(new, model).collect():
        assert row["language"]["cross_entropy"] == pytest.approx(whole[row["text"]]["language"]["cross_entropy"], rel=1e-5)


def test_every_language_of_a_sorted_table_is_calibrated(spark):
    rng = random.Random(6)
    text = lambda letters: "".join(rng.choices(letters, k=60))
    labelled = spark.createDataFrame([(text(letters), letters[:2]) for letters in ("abcd ", "efgh ", "ijkl ") for _ in range(1500)], "text string, lang string")
    assert all(limit < float("inf") for limit in langid.train_languages(labelled.coalesce(1)).limits)


def test_every_labelled_text_trains_and_calibrates(spark, monkeypatch):
    rng = random.Random(8)
    texts = [("".join(rng.choices(letters, k=60)), letters[:2]) for letters in ("abcd ", "efgh ") for _ in range(40)]
    seen, calibrate = [], langid._calibrate
    monkeypatch.setattr(langid, "_calibrate", lambda model, fits: seen.append(fits.filter("entropy is not null").count()) or calibrate(model, fits))
    labelled = spark.createDataFrame(texts, "text string, lang string")
    model = langid.train_languages(labelled)
    assert seen == [len(texts)] and len(model.parts[0].value.trigrams.hashes) == langid.count_trigrams(labelled).select("gram").distinct().count()
