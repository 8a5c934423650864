"""Model jobs: train and reload v1, retrain v2 with early stopping, batch scoring,
split-based importance and the isolation forest.

Fitted models and artifacts live under ``<checkpoint root>/models/<data id>``,
one folder per model version, so a later job (batch scoring, streaming)
loads exactly what training saved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation, explain, isolation, models, sampling, scoring
from ledgerlens.operators import features as feat
from ledgerlens.params import FEATURE_COLUMNS, PERIODS, Period
from ledgerlens.session import checkpoint_root, new_work_dir, shuffles_removed
from ledgerlens.sources import artifacts
from ledgerlens.sources.raw import write_predictions
from ledgerlens.sources.tables import in_years, read_table, table_path, year_start

V1, V2 = PERIODS["v1"], PERIODS["v2"]
CONTEXT = ["transaction_id", "user_id", "card", "timestamp", "amount", "is_fraud", "is_refund"]


def model_root(spark: SparkSession, folder: str) -> str:
    """Folder of the models trained on the present transactions of ``folder``; new files there mean new models."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(folder, "card_txns"))
    # Only the listing is read, one row per file.
    present = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    digest = hashlib.sha1(f"{folder.rstrip('/')} {present}".encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/models/{digest}"


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the checkpoint root and read it back (cuts lineage before iterative fits)."""
    return materialize_parts(spark, [df], purpose)


def materialize_parts(spark: SparkSession, parts: Iterable[DataFrame], purpose: str) -> DataFrame:
    """The rows of all ``parts``, written one after the other; the shuffles of each are dropped before the next begins."""
    path = f"{new_work_dir(spark, purpose)}/data"
    for part in parts:
        with shuffles_removed(spark):
            part.write.mode("append").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def feature_rows(spark: SparkSession, folder: str, version: str | None = None, unfilled: DataFrame | None = None) -> DataFrame:
    """The filled feature table for a fit; its encodings and fill values are fitted on 1991-2010.

    With ``version`` they are saved beside the model of that version, which is fitted with them. The history features
    are taken from ``unfilled``, if given (see :func:`unfilled_rows`), and computed otherwise.
    """
    txns = read_table(spark, folder, "card_txns")
    enc = feat.fit_mcc_frequency(txns)
    fills = feat.fit_cold_start(txns)
    if version:
        root = model_root(spark, folder)
        artifacts.save(enc, root, version, "mcc_frequency")
        artifacts.save(fills, root, version, "cold_start")
        return saved_feature_rows(spark, folder, version, unfilled)
    return _filled_rows(spark, txns, materialize(spark, enc, "mcc_frequency"), materialize(spark, fills, "cold_start"))


def saved_feature_rows(spark: SparkSession, folder: str, version: str = "v1", unfilled: DataFrame | None = None) -> DataFrame:
    """The feature table filled with the encodings and values that were saved with the model."""
    root = model_root(spark, folder)
    saved = [artifacts.load(spark, root, version, name) for name in ("mcc_frequency", "cold_start")]
    return _filled_rows(spark, read_table(spark, folder, "card_txns"), *saved) if unfilled is None else fill_rows(unfilled, *saved)


def _filled_rows(spark: SparkSession, txns: DataFrame, encoding: DataFrame, fills: DataFrame) -> DataFrame:
    columns = [*CONTEXT, *[c for c in FEATURE_COLUMNS if c not in CONTEXT]]
    return materialize_parts(spark, (feat.feature_table(part, encoding, fills, places=False).select(*columns)
                                     for part in feat.user_ranges(txns)), "features")


def fit_v1(spark: SparkSession, folder: str, unfilled: DataFrame | None = None) -> tuple[str, DataFrame]:
    """Fit v1 on the training years, save it with its feature order; returns (path, features)."""
    root = model_root(spark, folder)
    rows = feature_rows(spark, folder, "v1", unfilled)
    model = models.fit_classifier(rows.where(in_years("timestamp", V1.train)))
    path = f"{root}/v1/model"
    model.write().overwrite().save(path)
    return path, rows


def fit_v2(spark: SparkSession, folder: str, unfilled: DataFrame | None = None, cap: int = 300, patience: int = 50) -> tuple[str, DataFrame]:
    """Fit v2 on 1991-2017, keep the trees before validation (2018) stops improving, save it; returns (path, features)."""
    rows = feature_rows(spark, folder, "v2", unfilled)
    train, validation = (rows.where(in_years("timestamp", period)) for period in (V2.train, V2.val))
    path = f"{model_root(spark, folder)}/v2/model"
    models.fit_early_stopping(train, validation, cap, patience).write().overwrite().save(path)
    return path, rows


def load_or_fit(spark: SparkSession, folder: str, version: str, unfilled: DataFrame | None = None) -> tuple[PipelineModel, str, DataFrame | None]:
    """The saved model of a version, fitted first if there is none; also its path and, after a fit, the features."""
    path = f"{model_root(spark, folder)}/{version}/model"
    rows = None
    if artifacts.read_if_written(spark, f"{path}/stages/*/data") is None:
        path, rows = {"v1": fit_v1, "v2": fit_v2}[version](spark, folder, unfilled)
    return PipelineModel.load(path), path, rows


def load_or_fit_v1(spark: SparkSession, folder: str) -> tuple[PipelineModel, str, DataFrame | None]:
    return load_or_fit(spark, folder, "v1")


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit v1, reload the saved model and score the test years: transaction_id, label, score."""
    path, rows = fit_v1(spark, folder)
    reloaded = PipelineModel.load(path)
    test = rows.where(in_years("timestamp", V1.test))
    scored = models.fraud_scores(reloaded, test, ["transaction_id", "is_fraud"])
    return scored.select("transaction_id", F.col("is_fraud").cast("int").alias("label"), "score")


def retrain_early_stopping(spark: SparkSession, folder: str, cap: int = 300, patience: int = 50) -> DataFrame:
    """Retrain v2 with early stopping, reload it and report its trees and average precision on later years."""
    path, rows = fit_v2(spark, folder, cap=cap, patience=patience)
    reloaded = PipelineModel.load(path)

    def precision(period: Period, name: str) -> DataFrame:
        scored = models.fraud_scores(reloaded, rows.where(in_years("timestamp", period)), ["is_fraud"])
        return evaluation.curve_summary(scored.withColumnRenamed("is_fraud", "label")).select(F.col("pr_auc").alias(name))

    weight = models.class_weight_value(rows.where(in_years("timestamp", V2.train)))
    return weight.crossJoin(precision(V2.val, "val_average_precision")).crossJoin(precision(V2.test, "test_average_precision")).select(
        F.lit("v2").alias("model_version"), F.col("_class_weight").alias("class_weight"),
        F.lit(reloaded.stages[-1].getNumTrees).cast("int").alias("trees_used"), "val_average_precision", "test_average_precision",
    )


def unfilled_rows(spark: SparkSession, txns: DataFrame) -> DataFrame:
    """The feature table before encodings and fill values, which differ between models while the costly history features do not."""
    encoding = materialize(spark, feat.fit_mcc_frequency(txns), "mcc_frequency")
    columns = [*CONTEXT, "mcc", *[c for c in FEATURE_COLUMNS if c not in (*CONTEXT, "mcc_frequency")]]
    return materialize_parts(spark, (feat.feature_table(part, encoding, places=False).select(*columns)
                                     for part in feat.user_ranges(txns)), "features")


def fill_rows(unfilled: DataFrame, encoding: DataFrame, fills: DataFrame) -> DataFrame:
    return feat.apply_cold_start(feat.apply_mcc_frequency(unfilled, encoding), fills)


def yearly_backtest(spark: SparkSession, folder: str, at_once: int = 4) -> DataFrame:
    """Average precision per year since 2011 of a model fitted once on 1991-2010 and of one refitted on all earlier years.

    Each model has the encodings, fill values and class weight of its own training years. Some years run side by
    side, as one fit leaves most of a cluster idle.
    """
    txns = read_table(spark, folder, "card_txns")
    unfilled = unfilled_rows(spark, txns)
    years = txns.where(F.col("timestamp") >= year_start(V1.train.end + 1)).groupBy(F.year("timestamp").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_fraud").alias("frauds")).collect()

    def fit(last: int) -> Callable[[int], float]:
        """Fit on the years up to ``last``; the result gives the average precision of a later year."""
        period = Period(V1.train.start, last)
        encoding, fills = feat.fit_mcc_frequency(txns, period), feat.fit_cold_start(txns, period)
        model = models.fit_classifier(fill_rows(unfilled.where(in_years("timestamp", period)), encoding, fills))

        def precision(year: int) -> float:
            scored = models.fraud_scores(model, fill_rows(unfilled.where(in_years("timestamp", Period(year, year))), encoding, fills), ["is_fraud"])
            return evaluation.pr_curve_ap(scored.withColumnRenamed("is_fraud", "label")).first()["average_precision"]

        return precision

    frozen = fit(V1.train.end)

    def compare(row) -> tuple:
        once = frozen(row["year"]) if row["frauds"] else 0.0
        retrained = fit(row["year"] - 1)(row["year"]) if row["frauds"] and row["year"] > V1.train.end + 1 else once
        return (*row, once, retrained, retrained - once)

    with ThreadPool(at_once) as pool:
        results = pool.map(inheritable_thread_target(spark)(compare), years, chunksize=1)
    return spark.createDataFrame(results, "year int, rows long, frauds long, frozen_ap double, retrained_ap double, gain double")


def _log_scores(spark: SparkSession, folder: str, scored: DataFrame, version: str) -> DataFrame:
    """Replace the version's batch output by ``transaction_id``, ``amount`` and ``score`` under its own policy; read it back."""
    out = scoring.apply_policy(scored, read_table(spark, folder, "risk_policies"), version).select(
        "transaction_id", F.lit(version).alias("model_version"),
        F.round("score", 6).alias("fraud_probability"), "risk_tier", "expected_exposure",
        F.lit(0.0).alias("inference_latency"), "is_alert",
    )
    path = f"{model_root(spark, folder)}/{version}/batch_predictions"
    write_predictions(out, path, "overwrite")
    return spark.read.parquet(path).drop("predicted_at")


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every transaction before 2015 with the saved v1 model; replace the batch output."""
    model, _, rows = load_or_fit_v1(spark, folder)
    if rows is None:
        rows = saved_feature_rows(spark, folder)
    period = Period(1900, V1.test.end)
    scored = models.fraud_scores(model, rows.where(in_years("timestamp", period)), ["transaction_id", "amount"])
    return _log_scores(spark, folder, scored, "v1")


def switch_to_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction under both model versions, and whether its alert is gained, lost or kept with v2.

    Each version has its own model, encodings, fill values and policy. The v2 scores go to v2's part of the
    prediction log; v1's part stays as it is. The history features are computed once, for both fits and both scorings.
    """
    unfilled = unfilled_rows(spark, read_table(spark, folder, "card_txns"))
    scored = {}
    for version in PERIODS:
        model = load_or_fit(spark, folder, version, unfilled)[0]
        scored[version] = models.fraud_scores(model, saved_feature_rows(spark, folder, version, unfilled), ["transaction_id", "amount"])
    logged = {"v1": materialize(spark, scoring.apply_policy(scored["v1"], read_table(spark, folder, "risk_policies"), "v1")
                                .withColumn("fraud_probability", F.round("score", 6)), "v1_scores"),
              "v2": _log_scores(spark, folder, scored["v2"], "v2")}
    columns = {"fraud_probability": "probability", "risk_tier": "tier", "expected_exposure": "exposure", "is_alert": "alert"}
    v1, v2 = (rows.select("transaction_id", *[F.col(c).alias(f"{v}_{short}") for c, short in columns.items()]) for v, rows in logged.items())
    change = (F.when(F.col("v1_alert") & F.col("v2_alert"), "kept").when(F.col("v2_alert"), "gained")
              .when(F.col("v1_alert"), "lost").otherwise("none"))
    return v1.join(v2, "transaction_id").withColumn("alert_change", change)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    _, path, _ = load_or_fit_v1(spark, folder)
    return models.split_counts(spark, path)


def anomaly_scores(spark: SparkSession, folder: str, params: isolation.ForestParams = isolation.ForestParams()
                   ) -> DataFrame:
    """Isolation-forest score of each 2011-2014 transaction, forest fitted on 1991-2010."""
    rows = feature_rows(spark, folder)
    nodes = isolation.fit_forest(rows.where(in_years("timestamp", V1.train)), FEATURE_COLUMNS,
                                 "transaction_id", params)
    # The node table is bounded by n_trees * (2^(max_depth + 1) - 1) rows.
    forest = nodes.collect()
    scored_rows = rows.where(in_years("timestamp", Period(V1.val.start, V1.test.end)))
    return isolation.score_forest(scored_rows, forest, FEATURE_COLUMNS, ["transaction_id"], params.sample_size)


def normalize_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scaled anomaly scores: rows and mean per class, and average precision."""
    scores = anomaly_scores(spark, folder)
    txns = read_table(spark, folder, "card_txns").select("transaction_id", "is_fraud")
    joined = materialize(spark, scores.join(txns, "transaction_id"), "anomaly")
    bounds = joined.agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    scaled = joined.crossJoin(F.broadcast(bounds)).select(
        "transaction_id", "is_fraud",
        F.when(F.col("_hi") > F.col("_lo"), (F.col("score") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
        .otherwise(F.lit(0.0)).alias("scaled"),
    )
    ap = evaluation.curve_summary(
        scaled.select(F.col("is_fraud").cast("int").alias("label"), F.col("scaled").alias("score"))
    ).select(F.col("pr_auc").alias("average_precision"))
    per_class = scaled.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("rows"), F.avg("scaled").alias("mean_scaled"))
    return per_class.crossJoin(ap)


EXPLAINED_TIERS = ("high", "critical")


def explain_transactions(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Shapley attributions of the v1 scores in the high and critical tiers, largest ``top`` per row.

    Covers every transaction the batch scorer covers (before 2015); the tier
    filter runs before the Python step, which Catalyst cannot push through.
    """
    model, path, rows = load_or_fit_v1(spark, folder)
    if rows is None:
        rows = saved_feature_rows(spark, folder)
    period = Period(1900, V1.test.end)
    scored = models.fraud_scores(model, rows.where(in_years("timestamp", period)),
                                 ["transaction_id", "amount", *FEATURE_COLUMNS])
    tiered = scoring.apply_policy(scored, read_table(spark, folder, "risk_policies"), "v1")
    risky = tiered.where(F.col("risk_tier").isin(*EXPLAINED_TIERS))
    explained = explain.explain_rows(risky, explain.load_ensemble(spark, path), FEATURE_COLUMNS,
                                     ["transaction_id", "score", "risk_tier"])
    return explain.top_attributions(explained, FEATURE_COLUMNS, top).select(
        "transaction_id", F.col("score").alias("fraud_probability"), "risk_tier", "base_value", "attributions"
    )


def global_attribution(spark: SparkSession, folder: str, n: int = 5000, top: int = 20) -> DataFrame:
    """Mean absolute attribution per feature over a fraud-enriched sample of training rows."""
    _, path, rows = load_or_fit_v1(spark, folder)
    if rows is None:
        rows = saved_feature_rows(spark, folder)
    train = rows.where(in_years("timestamp", V1.train)).withColumn("is_fraud", F.col("is_fraud").cast("boolean"))
    sample_ids = sampling.fraud_enriched_sample(train, n).select("transaction_id")
    sample = train.join(sample_ids, "transaction_id", "left_semi")
    explained = explain.explain_rows(sample, explain.load_ensemble(spark, path), FEATURE_COLUMNS, ["transaction_id"])
    return explain.mean_abs_attribution(explained, FEATURE_COLUMNS, top)


def tune_classifier(spark: SparkSession, folder: str, trials: int = 50, sample_rows: int = 1_000_000,
                    seed: int = 42, at_once: int = 4) -> DataFrame:
    """Seeded parameter search: each trial fits on a stratified training sample, ranked by validation AP.

    Training rows are years 1991-2010 (a stratified sample of ``sample_rows``),
    validation rows 2011-2012; the time split is fixed, never shuffled folds.
    ``at_once`` trials run side by side, as one fit leaves most of a cluster idle.
    """
    rows = feature_rows(spark, folder)
    train = rows.where(in_years("timestamp", V1.train)).withColumn("is_fraud", F.col("is_fraud").cast("boolean"))
    sample_ids = sampling.stratified_sample(train, sample_rows, seed).select("transaction_id")
    sample = materialize(spark, rows.join(sample_ids, "transaction_id", "left_semi"), "tuning_sample")
    val = rows.where(in_years("timestamp", V1.val))

    def run(numbered: tuple[int, models.TreeParams]) -> tuple:
        trial, params = numbered
        scored = models.fraud_scores(models.fit_classifier(sample, params), val, ["is_fraud"]).withColumnRenamed("is_fraud", "label")
        return (trial, params.max_depth, params.step_size, params.max_iter, params.min_instances_per_node, params.feature_subset,
                evaluation.curve_summary(scored).first()["pr_auc"])

    with ThreadPool(at_once) as pool:
        results = pool.map(inheritable_thread_target(spark)(run), enumerate(models.trial_params(trials, seed)), chunksize=1)
    table = spark.createDataFrame(results, "trial int, max_depth int, step_size double, max_iter int, min_instances_per_node int, "
                                           "feature_subset string, val_average_precision double")
    # One row per trial: a bounded window.
    return table.select("*", F.row_number().over(
        Window.orderBy(F.desc("val_average_precision"), F.asc("trial"))).cast("int").alias("rank"))


BLEND_WEIGHTS = [0.5, 0.6, 0.7, 0.8, 0.9, 1.0]


def blend_weight_search(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC and average precision of ``w * classifier + (1 - w) * scaled anomaly`` per weight.

    Rows: v1 test years (2013-2014) scored by the saved v1 model and by the
    isolation forest (min-max scaled over those rows). ``best`` marks the
    weight of highest average precision (ties: larger weight).
    """
    model, _, rows = load_or_fit_v1(spark, folder)
    if rows is None:
        rows = saved_feature_rows(spark, folder)
    test = rows.where(in_years("timestamp", V1.test))
    clf = models.fraud_scores(model, test, ["transaction_id", "is_fraud"])
    params = isolation.ForestParams()
    nodes = isolation.fit_forest(rows.where(in_years("timestamp", V1.train)), FEATURE_COLUMNS,
                                 "transaction_id", params).collect()
    anomaly = isolation.score_forest(test, nodes, FEATURE_COLUMNS, ["transaction_id"], params.sample_size)
    both = materialize(spark, clf.join(anomaly.withColumnRenamed("score", "anomaly"), "transaction_id"), "blend")
    bounds = both.agg(F.min("anomaly").alias("_lo"), F.max("anomaly").alias("_hi"))
    scaled = both.crossJoin(F.broadcast(bounds)).withColumn(
        "anomaly", F.when(F.col("_hi") > F.col("_lo"), (F.col("anomaly") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
        .otherwise(F.lit(0.0)))
    weights = F.array(*[F.lit(w) for w in BLEND_WEIGHTS])
    blended = scaled.select(
        F.col("is_fraud").cast("int").alias("label"), F.explode(weights).alias("weight"), "score", "anomaly"
    ).select("label", "weight", (F.col("weight") * F.col("score") + (1 - F.col("weight")) * F.col("anomaly")).alias("score"))
    summary = evaluation.curve_summary(blended, groups=["weight"]).select(
        "weight", F.round("roc_auc", 5).alias("roc_auc"), F.round("pr_auc", 5).alias("average_precision"))
    # One row per weight (six rows): a bounded window.
    best = F.row_number().over(Window.orderBy(F.desc("average_precision"), F.desc("weight"))) == 1
    return summary.select("weight", "roc_auc", "average_precision", best.alias("best"))
