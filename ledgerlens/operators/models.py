"""Fraud classifier: class-weighted gradient-boosted trees on the 38 features.

The fitted ``PipelineModel`` holds the ``VectorAssembler`` as its first
stage, so the feature order is saved with the model and inputs bind by
name when it is reloaded. Training reads a materialized feature table
(lineage cut), because boosting makes one pass over the data per tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import round_half_up
from ledgerlens.params import FEATURE_COLUMNS, SEED


@dataclass(frozen=True)
class TreeParams:
    max_iter: int = 30
    max_depth: int = 5
    step_size: float = 0.1
    min_instances_per_node: int = 1
    feature_subset: str = "all"
    max_bins: int = 32
    seed: int = SEED


DEFAULT_TREES = TreeParams()


def class_weight_value(train: DataFrame) -> DataFrame:
    """One row ``_class_weight``: round(non-fraud / max(fraud, 1), 4) over non-refund rows."""
    rows = train.where(F.col("is_refund") == 0)
    agg = rows.agg(F.count_if(F.col("is_fraud") == 0).alias("_n"), F.count_if(F.col("is_fraud") == 1).alias("_f"))
    return agg.select(round_half_up(F.col("_n") / F.greatest(F.col("_f"), F.lit(1)), 4).alias("_class_weight"))


def with_weights(train: DataFrame, class_weight: DataFrame | None = None) -> DataFrame:
    """Add ``label`` (0/1) and ``weight`` (the class weight for frauds, by default that of the rows; 1 otherwise)."""
    cw = class_weight_value(train) if class_weight is None else class_weight
    return train.crossJoin(F.broadcast(cw)).select(
        "*",
        F.col("is_fraud").cast("double").alias("label"),
        F.when(F.col("is_fraud") == 1, F.col("_class_weight")).otherwise(F.lit(1.0)).alias("weight"),
    ).drop("_class_weight")


def assembler(columns: list[str] = FEATURE_COLUMNS) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features", handleInvalid="keep")


def classifier(params: TreeParams = DEFAULT_TREES, max_iter: int | None = None,
               validation_col: str | None = None) -> GBTClassifier:
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", weightCol="weight",
        maxIter=max_iter or params.max_iter, maxDepth=params.max_depth, stepSize=params.step_size,
        minInstancesPerNode=params.min_instances_per_node, featureSubsetStrategy=params.feature_subset,
        maxBins=params.max_bins, seed=params.seed, lossType="logistic",
    )
    if validation_col:
        gbt.setValidationIndicatorCol(validation_col)
    return gbt


def fit_classifier(train: DataFrame, params: TreeParams = DEFAULT_TREES, max_iter: int | None = None) -> PipelineModel:
    """Fit assembler + boosted trees on labelled rows with class weights.

    Rows are dealt by ``transaction_id`` and sorted, so two fits on equal rows see them in the same order.
    """
    labelled = train.where(F.col("is_fraud").isNotNull()).select(*dict.fromkeys(("transaction_id", "is_fraud", *FEATURE_COLUMNS)))
    dealt = labelled.repartition("transaction_id").sortWithinPartitions("transaction_id")
    return Pipeline(stages=[assembler(), classifier(params, max_iter)]).fit(_planned_once(with_weights(dealt, class_weight_value(labelled))))


def _planned_once(rows: DataFrame) -> DataFrame:
    """The same rows, whose shuffles all later queries share; a fit makes several, and each would shuffle them anew."""
    spark, planned = rows.sparkSession, rows._jdf
    return DataFrame(spark._jsparkSession.createDataFrame(planned.javaRDD(), planned.schema()), spark)


def fraud_scores(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``score``, the model's fraud probability."""
    out = model.transform(rows)
    return out.select(*keep, vector_to_array("probability")[1].alias("score"))


def trial_params(trials: int, seed: int = SEED) -> list[TreeParams]:
    """A seeded list of tree parameter sets for the search (depth, rate, size, leaf size, feature share)."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trials):
        out.append(TreeParams(
            max_iter=int(rng.integers(10, 41)),
            max_depth=int(rng.integers(3, 9)),
            step_size=float(np.round(np.exp(rng.uniform(np.log(0.02), np.log(0.3))), 4)),
            min_instances_per_node=int(rng.integers(1, 101)),
            feature_subset=str(rng.choice(["all", "sqrt", "0.5", "0.7"])),
            seed=seed,
        ))
    return out


def early_stopping_rounds(losses: list[float], patience: int = 50) -> int:
    """Trees to keep: the best validation round before ``patience`` rounds without gain."""
    best, best_k = float("inf"), 1
    for k, loss in enumerate(losses, start=1):
        if loss < best:
            best, best_k = loss, k
        elif k - best_k >= patience:
            break
    return best_k


def validation_losses(model: PipelineModel, rows: DataFrame, class_weight: DataFrame) -> list[float]:
    """Validation log-loss after each boosting round (one small list per model), under the ``class_weight`` of the training rows."""
    data = model.stages[0].transform(with_weights(rows, class_weight))
    return list(model.stages[-1].evaluateEachIteration(data))


def first_trees(model: PipelineModel, kept: int) -> PipelineModel:
    """The model as it was after ``kept`` boosting rounds; boosting adds trees without changing earlier ones."""
    fitted = model.stages[-1]._java_obj
    gateway = SparkContext._active_spark_context._gateway
    ml = gateway.jvm.org.apache.spark.ml
    trees, weights = gateway.new_array(ml.regression.DecisionTreeRegressionModel, kept), gateway.new_array(gateway.jvm.double, kept)
    for i, (tree, weight) in enumerate(zip(fitted.trees()[:kept], fitted.treeWeights()[:kept])):
        trees[i], weights[i] = tree, weight
    shorter = ml.classification.GBTClassificationModel(fitted.uid(), trees, weights, fitted.numFeatures(), fitted.numClasses())
    return PipelineModel(stages=[*model.stages[:-1], GBTClassificationModel(fitted.copyValues(shorter, ml.param.ParamMap()))])


def fit_early_stopping(train: DataFrame, validation: DataFrame, cap: int = 300, patience: int = 50) -> PipelineModel:
    """The trees up to the best validation round of a fit of ``cap`` rounds, see :func:`early_stopping_rounds`.

    A first fit has ``2 * patience`` rounds. Only where ``patience`` rounds without gain do not lie in it, all rounds are fitted.
    """
    weight = class_weight_value(train)
    for rounds in (min(cap, 2 * patience), cap):
        model = fit_classifier(train, max_iter=rounds)
        kept = early_stopping_rounds(validation_losses(model, validation, weight), patience)
        if rounds == cap or kept + patience <= rounds:
            break
    return first_trees(model, kept)


def split_counts(spark: SparkSession, model_path: str, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Internal nodes per feature over all trees, read from the saved node table.

    One row per model input: splits (0 when unused), rank by splits then
    name, and whether it is in the top ten with at least one split.
    """
    nodes = spark.read.parquet(f"{model_path}/stages/*GBTClassifier*/data")
    internal = nodes.where(F.col("nodeData.leftChild") != -1)
    counts = internal.groupBy(F.col("nodeData.split.featureIndex").alias("idx")).agg(
        F.count(F.lit(1)).alias("splits")
    )
    names = spark.createDataFrame(list(enumerate(columns)), "idx int, feature string")
    joined = names.join(counts, "idx", "left").select("feature", F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits"))
    # One row per model input (38 rows): a bounded window.
    ranked = joined.select(
        "feature", "splits",
        F.row_number().over(Window.orderBy(F.desc("splits"), F.asc("feature"))).cast("int").alias("rank"),
    )
    return ranked.withColumn("top10", (F.col("rank") <= 10) & (F.col("splits") > 0))
