"""Evaluation metrics on hand-made score sets with known answers."""

from __future__ import annotations

import random

import pytest

from ledgerlens.operators import evaluation as ev


def scored(spark, pairs, amounts=None):
    rows = [(f"R{i:04d}", label, float(score), float(amounts[i] if amounts else 10.0))
            for i, (label, score) in enumerate(pairs)]
    return spark.createDataFrame(rows, "transaction_id string, label int, score double, amount double")


def one(df):
    return df.first().asDict()


def labels():
    return [1] * 10 + [0] * 90


def test_average_precision_is_a_step_sum(spark):
    df = scored(spark, [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.1)])
    s = one(ev.curve_summary(df))
    assert s["pr_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert s["roc_auc"] == pytest.approx(0.75)
    ap = ev.pr_curve_ap(df).collect()
    assert len(ap) == 4 and all(r["average_precision"] == pytest.approx(5 / 6) for r in ap)


def test_perfect_scores(spark):
    df = scored(spark, [(y, y) for y in labels()])
    m = one(ev.evaluation_metrics(df, 0.5))
    assert (m["recall"], m["precision"], m["roc_auc"], m["pr_auc"], m["fpr"]) == (1.0, 1.0, 1.0, 1.0, 0.0)


def test_worst_scores(spark):
    df = scored(spark, [(y, 1 - y) for y in labels()])
    m = one(ev.confusion_metrics(df, 0.5))
    assert (m["recall"], m["precision"], m["fpr"]) == (0.0, 0.0, 1.0)


def test_threshold_extremes(spark):
    df = scored(spark, [(y, y) for y in labels()])
    high = one(ev.confusion_metrics(df, 1.01))
    low = one(ev.confusion_metrics(df, 0.0))
    assert (high["recall"], high["fpr"]) == (0.0, 0.0)
    assert (low["recall"], low["fpr"]) == (1.0, 1.0)


def test_random_scores_monotone_and_small_k(spark):
    rng = random.Random(42)
    df = scored(spark, [(y, rng.random()) for y in labels()])
    a, b = one(ev.confusion_metrics(df, 0.3)), one(ev.confusion_metrics(df, 0.7))
    assert b["recall"] <= a["recall"] and b["fpr"] <= a["fpr"]
    assert {r["k"]: r["precision"] for r in ev.precision_at_k(df).collect()} == {1000: 0.0, 5000: 0.0, 10000: 0.0}


def test_one_class_only(spark):
    df = scored(spark, [(0, s / 10) for s in range(10)])
    s = one(ev.curve_summary(df))
    assert (s["roc_auc"], s["pr_auc"]) == (0.0, 0.0)


def test_ties_form_one_point(spark):
    df = scored(spark, [(1, 0.5), (0, 0.5), (1, 0.5), (0, 0.2)])
    roc = ev.roc_curve_auc(df).orderBy("score").collect()
    assert [(r["score"], r["tpr"], r["fpr"]) for r in roc] == [(0.2, 1.0, 1.0), (0.5, 1.0, 0.5)]
    assert roc[0]["roc_auc"] == pytest.approx(0.75)


def test_sweep_and_selection(spark):
    # Scores on grid points: a score equal to a threshold is flagged at it.
    pairs = [(1, 0.5), (1, 0.3), (0, 0.3), (0, 0.1), (1, 0.95)]
    df = scored(spark, pairs, amounts=[100.0, 50.0, 10.0, 10.0, 500.0])
    sweep = {round(r["threshold"], 2): r for r in ev.threshold_sweep(df).collect()}
    assert len(sweep) == 89
    assert sweep[0.3]["fp_count"] == 1 and sweep[0.3]["fn_count"] == 0
    assert sweep[0.31]["fn_count"] == 1 and sweep[0.31]["fn_loss"] == 50.0
    assert sweep[0.98]["fn_loss"] == 650.0 and sweep[0.98]["fp_loss"] == 0.0
    best = one(ev.select_threshold(ev.threshold_sweep(df)))
    assert best["feasible"] and best["threshold"] == pytest.approx(0.11) and best["total_loss"] == 2.0


def test_selection_without_feasible_threshold(spark):
    pairs = [(1, 0.05), (1, 0.05), (0, 0.99)]
    df = scored(spark, pairs, amounts=[1.0, 1.0, 1.0])
    best = one(ev.select_threshold(ev.threshold_sweep(df)))
    assert best["feasible"] is False
    assert best["threshold"] == pytest.approx(0.10) and best["total_loss"] == 4.0


def test_calibration_caps_at_critical(spark):
    df = scored(spark, [(0, s / 100) for s in range(100)])
    chosen = spark.createDataFrame([(0.5,)], "threshold double")
    tiers = {r["risk_tier"]: r["lower_bound"] for r in ev.calibrate_risk_tiers(df, chosen).collect()}
    assert tiers == {"minimal": 0.0, "low": 0.5, "medium": 0.5, "high": 0.5, "critical": 0.5}


def test_precision_at_k_with_and_without_ties(spark):
    rng = random.Random(2)
    rows = [(f"T{i:04d}", rng.randint(0, 1), rng.choice((0.1, 0.5, 0.5, 0.9, i / 5000))) for i in range(3000)]
    rows += [(f"U{i}", 1, 0.95) for i in range(5)]
    ks = (3, 5, 700, 1500, 3005, 3006)
    ranked = sorted(rows, key=lambda r: (-r[2], r[0]))
    expected = {k: round(sum(r[1] for r in ranked[:k]) / k, 5) if k <= len(rows) else 0 for k in ks}
    scored = spark.createDataFrame(rows, "transaction_id string, label int, score double").repartition(5)
    assert {r["k"]: r["precision"] for r in ev.precision_at_k(scored, ks).collect()} == pytest.approx(expected, abs=1.1e-5)
    assert {r["precision"] for r in ev.precision_at_k(scored.limit(0), ks).collect()} == {0}
