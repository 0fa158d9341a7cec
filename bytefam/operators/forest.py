"""The random forest: fitting, scoring, and the evaluation aggregates."""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Settings of the forest; the rest are MLlib's defaults, stated here so they cannot drift.
FOREST_DEFAULTS = dict(numTrees=500, seed=42, maxDepth=5, maxBins=32, impurity="gini",
                       featureSubsetStrategy="sqrt", subsamplingRate=1.0, bootstrap=True,
                       minInstancesPerNode=1, minInfoGain=0.0)


#: Partitions of a training set up to which more of them shorten a fit, and rows in each of a very large one.
FEW_PARTITIONS, PARTITION_ROWS = 8, 50_000
#: Training rows from which split statistics are gathered for few tree nodes at a time, and MLlib's own MB for them.
MANY_ROWS, ALL_STATISTICS_MB = 40_000, 256


def forest(label_col: str = "label", features_col: str = "features", num_trees: int = 500,
           seed: int = 42, **params) -> RandomForestClassifier:
    """A multiclass forest; labels must be whole numbers from 0."""
    if isinstance(num_trees, bool) or not isinstance(num_trees, int) or num_trees < 1:
        raise ValueError(f"num_trees must be a positive integer, got {num_trees!r}")
    if isinstance(seed, bool) or not isinstance(seed, int):
        raise ValueError(f"seed must be an integer, got {seed!r}")
    settings = {**FOREST_DEFAULTS, "numTrees": num_trees, "seed": seed, **params}
    return RandomForestClassifier(labelCol=label_col, featuresCol=features_col, **settings)


def layout_partitions(n_rows: int) -> int:
    """Partitions for a training set of ``n_rows``, the same on every cluster.

    MLlib draws its bootstrap per partition, so the count may depend on nothing but the data. Small
    sets are worth spreading, since each row feeds every tree's statistics. But every partition also
    sends full split statistics for each tree level, so there are few, and more only in proportion
    to the rows of a very large set.
    """
    return max(1, min(FEW_PARTITIONS, math.isqrt(n_rows) // 3), n_rows // PARTITION_ROWS)


def stable_layout(df: DataFrame, partitions: int | None = None, id_col: str = "id") -> DataFrame:
    """Hash-partition by id into a fixed number of partitions and sort each one.

    MLlib draws bootstrap samples per partition in row order, so a fixed layout makes a
    seeded fit repeat exactly. Without ``partitions`` the count follows the row count.
    """
    n = partitions or layout_partitions(df.count())
    return df.repartition(n, id_col).sortWithinPartitions(id_col, "label")


def statistics_mb(n_rows: int, n_classes: float) -> int:
    """Memory for the split statistics that one pass over a training set gathers.

    Each row changes statistics of every tree at random places. With many rows it is faster to pass
    over them more often with statistics that stay in a processor's cache; with few rows the passes
    themselves take longest. A node's statistics grow with the classes, and so does the memory.
    """
    return int(min(ALL_STATISTICS_MB, max(8, n_classes))) if n_rows >= MANY_ROWS else ALL_STATISTICS_MB


def fit_forest(estimator: Estimator, df: DataFrame, partitions: int | None = None) -> Model:
    """Fit a forest, or a pipeline with one, on the rows of ``df`` in their stable layout."""
    n_rows, top_label = df.agg(F.count(F.lit(1)), F.max("label")).first()
    stages = estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]
    memory = statistics_mb(n_rows, (top_label or 0) + 1)
    params = {s.maxMemoryInMB: memory for s in stages if isinstance(s, RandomForestClassifier) and not s.isSet("maxMemoryInMB")}
    return estimator.fit(stable_layout(df, partitions or layout_partitions(n_rows)), params)


def train_forest(df: DataFrame, num_trees: int = 500, seed: int = 42, features_col: str = "features",
                 label_col: str = "label", **params):
    """Fit a forest on ``label, features`` rows."""
    return fit_forest(forest(label_col, features_col, num_trees, seed, **params), df)


def predict(model, df: DataFrame) -> DataFrame:
    """Adds ``rawPrediction, probability, prediction``; the class with the highest mean leaf probability wins."""
    return model.transform(df)


def accuracy(predictions: DataFrame, label_col: str = "label",
             prediction_col: str = "prediction") -> DataFrame:
    """One row: ``n_test, n_correct, accuracy``; accuracy is null without rows."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.coalesce(F.sum((F.col(label_col) == F.col(prediction_col)).cast("bigint")),
                   F.lit(0).cast("bigint")).alias("n_correct"),
    ).select("n_test", "n_correct",
             F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy"))


def confusion_matrix(predictions: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """``label, prediction, n`` for each pair that occurs."""
    return (predictions.groupBy(F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def per_class_recall(predictions: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """Per true label: ``n_test, n_correct, recall``."""
    return (predictions.groupBy(F.col(label_col).alias("label"))
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.sum((F.col(label_col) == F.col(prediction_col)).cast("bigint")).alias("n_correct"))
            .withColumn("recall", F.col("n_correct") / F.col("n_test")))


def majority_baseline(train: DataFrame, test: DataFrame, label_col: str = "label") -> DataFrame:
    """One row: ``label, n_test, n_majority, accuracy`` of always predicting the most frequent
    training label (ties: the smallest label). Only that one label reaches the driver."""
    top = (train.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("label")).first())
    label = F.lit(None if top is None else float(top["label"])).cast("double")
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.coalesce(F.sum((F.col(label_col) == label).cast("bigint")), F.lit(0).cast("bigint")).alias("n_majority"),
    ).select(label.alias("label"), "n_test", "n_majority",
             F.try_divide(F.col("n_majority").cast("double"), F.col("n_test").cast("double")).alias("accuracy"))
