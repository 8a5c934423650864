"""Fits that repeat, ensembles cut short, two model versions side by side, and releases."""

from __future__ import annotations

import time
from functools import partial

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ledgerlens.operators import models
from ledgerlens.params import FEATURE_COLUMNS
from ledgerlens.plans import models as jobs
from ledgerlens.sources.tables import read_table


def scores(model, rows) -> dict:
    return {r["transaction_id"]: r["score"] for r in models.fraud_scores(model, rows, ["transaction_id"]).collect()}


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    return jobs.feature_rows(spark, sf0001)


def test_two_fits_and_the_saved_model_agree(rows, tmp_path):
    fitted = models.fit_classifier(rows, max_iter=4)
    again = models.fit_classifier(rows.orderBy("amount").repartition(5), max_iter=4)
    fitted.write().save(str(tmp_path / "model"))
    expected = scores(fitted, rows)
    assert len(set(expected.values())) > 3
    assert scores(again, rows) == expected == scores(PipelineModel.load(str(tmp_path / "model")), rows)


def test_a_fit_shuffles_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(number):
        read.add(1)
        return float(number)

    amount = F.udf(counted, "double")(F.col("id"))
    rows = spark.range(50).select(F.col("id").cast("string").alias("transaction_id"), (F.col("id") % 5 == 0).cast("int").alias("is_fraud"), *[
        (amount if c == "amount" else F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS])
    models.fit_classifier(rows, max_iter=1)
    assert read.value == 50


def test_a_stored_table_leaves_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffle_files()
    table = jobs.materialize(spark, spark.range(1000).repartition(3, "id"), "numbers")
    for _ in range(50):  # executors delete their files on their own time
        if not shuffle_files() - before:
            break
        time.sleep(0.1)
    assert not shuffle_files() - before and table.count() == 1000


def test_first_trees_equal_a_shorter_fit(rows):
    assert scores(models.first_trees(models.fit_classifier(rows, max_iter=5), 2), rows) == scores(models.fit_classifier(rows, max_iter=2), rows)


def test_retraining_fits_once_and_keeps_the_best_rounds(spark, sf0001, monkeypatch):
    fits, fit = [], models.fit_classifier
    monkeypatch.setattr(jobs.models, "fit_classifier", lambda *args, **kwargs: fits.append(1) or fit(*args, **kwargs))
    monkeypatch.setattr(jobs.models, "validation_losses", lambda *args: [3.0, 1.0, 2.0, 2.5])
    report = jobs.retrain_early_stopping(spark, sf0001, cap=4, patience=2).first()
    assert (report["model_version"], report["trees_used"], len(fits)) == ("v2", 2, 1)
    assert report["class_weight"] > 1 and 0 <= report["test_average_precision"] <= 1


@pytest.mark.parametrize(("losses", "fitted", "kept"), [([3, 1, 2, 2.5, 3, 3, 3, 3], [4], 2), ([5, 4, 3, 2, 1, 2, 3, 4], [4, 8], 5)])
def test_boosting_ends_soon_after_the_best_round(spark, monkeypatch, losses, fitted, kept):
    number = F.col("id")
    few = spark.range(60).select(number.cast("string").alias("transaction_id"), (number % 5 == 0).cast("int").alias("is_fraud"),
                                 *[F.lit(0.0).alias(c) if c == "is_refund" else (number % (i + 2)).cast("double").alias(c) for i, c in enumerate(FEATURE_COLUMNS)])
    rounds, fit = [], models.fit_classifier
    monkeypatch.setattr(models, "fit_classifier", lambda train, max_iter: rounds.append(max_iter) or fit(train, max_iter=max_iter))
    monkeypatch.setattr(models, "validation_losses", lambda model, *args: losses[:model.stages[-1].getNumTrees])
    model = models.fit_early_stopping(few, few, cap=8, patience=2)
    assert (rounds, model.stages[-1].getNumTrees) == (fitted, kept)


def test_both_versions_score_every_transaction(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs, "fit_v2", partial(jobs.fit_v2, cap=3))
    built, build = [], jobs.feat.feature_table
    monkeypatch.setattr(jobs.feat, "feature_table", lambda *args, **kwargs: built.append(1) or build(*args, **kwargs))
    both = jobs.switch_to_v2(spark, sf0001).toPandas().set_index("transaction_id")
    assert len(built) == 1
    assert len(both) == read_table(spark, sf0001, "card_txns").count() and both.index.is_unique
    batch = jobs.batch_score(spark, sf0001).toPandas().set_index("transaction_id")
    shared = both.loc[batch.index]
    assert (shared["v1_probability"] == batch["fraud_probability"]).all() and (shared["v1_exposure"] == batch["expected_exposure"]).all()
    assert (both["v2_alert"] == (both["v2_probability"] >= 0.39)).mean() > 0.999  # but for scores that rounding moves over the threshold
    alerts = {"kept": (True, True), "lost": (True, False), "gained": (False, True), "none": (False, False)}
    assert all((a, b) == alerts[c] for a, b, c in zip(both["v1_alert"], both["v2_alert"], both["alert_change"]))


def test_new_data_gets_a_new_model(spark, tmp_path):
    table = str(tmp_path / "card_txns.parquet")
    spark.range(5).write.parquet(table)
    before = jobs.model_root(spark, str(tmp_path))
    assert jobs.model_root(spark, f"{tmp_path}/") == before
    spark.range(5).write.mode("append").parquet(table)
    assert jobs.model_root(spark, str(tmp_path)) != before


def test_a_model_of_the_same_years_gains_nothing(spark, sf0001, monkeypatch):
    fit = models.fit_classifier
    monkeypatch.setattr(jobs.models, "fit_classifier", lambda rows: fit(rows, max_iter=2))
    years = {r["year"]: r for r in jobs.yearly_backtest(spark, sf0001).collect()}
    counts = read_table(spark, sf0001, "card_txns").groupBy(F.year("timestamp")).count().collect()
    assert {y: r["rows"] for y, r in years.items()} == {y: n for y, n in counts if y > 2010}
    assert years[2011]["gain"] == 0 and any(r["gain"] for r in years.values())
    assert all(r["gain"] == r["retrained_ap"] - r["frozen_ap"] and 0 <= r["retrained_ap"] <= 1 for r in years.values())
