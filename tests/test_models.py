"""Model jobs: quality law, saved-model reload, split counts and isolation-forest laws."""

from __future__ import annotations

import inspect

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation, models
from ledgerlens.plans import models as jobs
from ledgerlens.sources.tables import in_years


@pytest.fixture(scope="module")
def trained(spark, sf001):
    path, rows = jobs.fit_v1(spark, sf001)
    return path, rows


def test_quality_law_and_reload(spark, sf001, trained):
    path, rows = trained
    test = rows.where(in_years("timestamp", jobs.V1.test))
    a = models.fraud_scores(PipelineModel.load(path), test, ["transaction_id", "is_fraud"])
    b = models.fraud_scores(PipelineModel.load(path), test, ["transaction_id", "is_fraud"])
    pa, pb = a.toPandas().sort_values("transaction_id"), b.toPandas().sort_values("transaction_id")
    assert np.array_equal(pa["score"].to_numpy(), pb["score"].to_numpy())
    assert pa["score"].between(0, 1).all()
    summary = evaluation.curve_summary(a.withColumnRenamed("is_fraud", "label")).first()
    base = pa["is_fraud"].mean()
    assert summary["pr_auc"] >= 2 * base and summary["roc_auc"] >= 0.7


def test_saved_model_and_encodings_are_reused(spark, sf001, trained, monkeypatch):
    def no_fit(*args):
        raise AssertionError("fitted again")

    monkeypatch.setattr(jobs, "fit_v1", no_fit)
    monkeypatch.setattr(jobs.artifacts, "save", no_fit)
    _, path, rows = jobs.load_or_fit_v1(spark, sf001)
    assert path == trained[0] and rows is None
    saved = jobs.saved_feature_rows(spark, sf001)
    assert saved.exceptAll(trained[1].select(*saved.columns)).isEmpty()


def test_split_counts_match_the_trees(spark, trained):
    path, _ = trained
    counts = models.split_counts(spark, path).toPandas()
    assert len(counts) == 38 and counts["rank"].tolist() == list(range(1, 39))
    nodes = spark.read.parquet(f"{path}/stages/*GBTClassifier*/data")
    internal = nodes.where(F.col("nodeData.leftChild") != -1).count()
    assert counts["splits"].sum() == internal
    assert (counts["top10"] == ((counts["rank"] <= 10) & (counts["splits"] > 0))).all()


def test_early_stopping_rule():
    assert models.early_stopping_rounds([5, 4, 3, 3.5, 3.6], patience=2) == 3
    assert models.early_stopping_rounds([5, 4, 3], patience=50) == 3
    assert models.early_stopping_rounds([1.0] + [2.0] * 60, patience=50) == 1


def test_batch_score_laws(spark, sf0001):
    from ledgerlens.sources.tables import read_table

    out = jobs.batch_score(spark, sf0001).toPandas()
    txns = read_table(spark, sf0001, "card_txns").where(F.col("timestamp") < F.lit("2015-01-01").cast("timestamp"))
    amounts = {r["transaction_id"]: r["amount"] for r in txns.select("transaction_id", "amount").collect()}
    assert len(out) == len(amounts) == out["transaction_id"].nunique()
    policy = read_table(spark, sf0001, "risk_policies").where("model_version = 'v1'").toPandas()
    bounds = sorted(zip(policy["lower_bound"], policy["risk_tier"], policy["severity_weight"]))
    for r in out.itertuples():
        p = r.fraud_probability
        near_edge = any(abs(p - b) <= 5e-7 for b, _, _ in bounds)
        if near_edge:
            continue
        tier, weight = [(t, w) for b, t, w in bounds if b <= p][-1]
        assert r.risk_tier == tier and r.is_alert == (p >= 0.6)
        assert abs(r.expected_exposure - p * amounts[r.transaction_id] * weight) <= 0.01 + abs(amounts[r.transaction_id]) * 1e-6
        assert r.model_version == "v1" and r.inference_latency == 0.0


def test_search_ranks_fifty_trials(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs.models, "fit_classifier", lambda rows, params: params)
    monkeypatch.setattr(jobs.models, "fraud_scores", lambda params, rows, keep: rows.select(*keep))
    monkeypatch.setattr(jobs.evaluation, "curve_summary", lambda scored: spark.range(1).select(F.lit(0.5).alias("pr_auc")))
    rows = jobs.tune_classifier(spark, sf0001).collect()
    assert sorted(r["rank"] for r in rows) == sorted(r["trial"] + 1 for r in rows) == list(range(1, 51))


def test_boosting_may_stop_early_after_a_late_best_round():
    defaults = inspect.signature(jobs.retrain_early_stopping).parameters
    cap, patience = defaults["cap"].default, defaults["patience"].default
    losses = [1 / k if k <= 3 * patience else 1.0 for k in range(1, cap + 1)]
    assert models.early_stopping_rounds(losses, patience) == 3 * patience and cap > 4 * patience
