"""Every stage of the corpus pipeline on odd rows, repeated ids and an empty table; all texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from ledgerlens.llm import quality

WORDS = [f"w{i}" for i in range(240)]
COPY = " ".join(WORDS[:235] + ["x"] * 5)
OTHER = " ".join(f"y{i}" for i in range(240))


@pytest.mark.parametrize("name_and_stage", corpus_pipeline.STAGES, ids=lambda s: s[0].replace(" ", "_"))
def test_stages_accept_an_empty_table(spark, no_docs, name_and_stage):
    name, stage = name_and_stage
    result = stage(spark, no_docs, "")
    assert result.count() == 0 and (name == "token ids" or result.columns == no_docs.columns)


def test_good_texts_stay_in_any_script(spark, odd_docs):
    rows = odd_docs.collect()
    want = Counter(r for r in rows if quality.passes(quality.TextStats(r["text"]), quality.ANY_SCRIPT_RULES))
    assert want and Counter(corpus_pipeline.keep_good_texts(spark, odd_docs, "").collect()) == want
    chinese = spark.createDataFrame([(1, "我们沿着河边走了很久，看见许多人在树下喝茶聊天。")], "doc_id long, text string")
    assert corpus_pipeline.keep_good_texts(spark, chinese, "").count() == 1


def test_one_row_stays_of_every_text(spark, odd_docs):
    rows = odd_docs.collect()
    best = {}
    for row in rows:
        best[row["text"] or ""] = max(best.get(row["text"] or "", -1), -1 if row["doc_id"] is None else row["doc_id"])
    kept = corpus_pipeline.drop_exact_copies(spark, odd_docs, "").collect()
    assert {r["text"] or "": r["doc_id"] for r in kept} == best and len(kept) == len(best)


def test_texts_that_share_an_id_are_judged_separately(spark):
    docs = spark.createDataFrame([(1, " ".join(WORDS)), (2, COPY), (2, OTHER), (3, None), (3, ""), (None, "a b")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter(map(tuple, docs.collect())) - Counter([(2, COPY)])


def test_token_ids_of_odd_rows_decode_to_their_texts(spark, odd_docs):
    rows = corpus_pipeline.encode_texts(spark, odd_docs, "").collect()
    assert len(rows) == odd_docs.count() and all(r["intact"] and r["n_tokens"] == len(r["token_ids"]) for r in rows)
    assert [r["n_tokens"] for r in rows if r["doc_id"] in (0, 1)] == [0, 0]


def test_one_python_process_a_task_encodes_and_checks(spark, odd_docs):
    encoded = corpus_pipeline.encode_texts(spark, odd_docs, "")
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
