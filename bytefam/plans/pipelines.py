"""The five classifier pipelines, chosen by name.

Each returns an unfitted ``Pipeline`` whose last stage is the forest. The StringIndexer
option fits its two indexers on all rows before the split; the scaler options keep their
scaler unfitted, so it learns from the training rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame

from bytefam.operators.forest import forest
from bytefam.operators.transforms import (
    feature_indexer, label_decoder, label_indexer, min_max_scaler, normalizer, standard_scaler,
)

NO_TRANSFORMER = "NoTransformer"
STRING_INDEXER = "StringIndexer"
NORMALIZER = "Normalizer"
STANDARD_SCALER = "StandardScaler"
MIN_MAX_SCALER = "MinMaxScaler"

# The transformer options, in the order used to break ties between them.
TRANSFORMERS = (NO_TRANSFORMER, STRING_INDEXER, NORMALIZER, STANDARD_SCALER, MIN_MAX_SCALER)


def check_transformer(name: str) -> str:
    if name not in TRANSFORMERS:
        raise ValueError(f"unknown transformer {name!r}; expected one of {', '.join(TRANSFORMERS)}")
    return name


def raw_pipeline(**forest_params) -> Pipeline:
    """A forest on the raw counts."""
    return Pipeline(stages=[forest(**forest_params)])


def indexed_pipeline(df: DataFrame, max_categories: int = 9, handle_invalid: str = "error",
                     **forest_params) -> Pipeline:
    """Index labels and categorical features (both fitted on ``df``), train, decode predictions."""
    labels = label_indexer().fit(df)
    features = feature_indexer(max_categories, handle_invalid=handle_invalid).fit(df)
    rf = forest(label_col="indexedLabel", features_col="indexedFeatures", **forest_params)
    return Pipeline(stages=[labels, features, rf, label_decoder(labels.labels)])


def normalized_pipeline(p: float = 1.0, **forest_params) -> Pipeline:
    """A forest on rows divided by their p-norm (byte frequencies for ``p=1``)."""
    return Pipeline(stages=[normalizer(p), forest(features_col="normFeatures", **forest_params)])


def standardized_pipeline(**forest_params) -> Pipeline:
    """A forest on counts divided by each feature's training standard deviation."""
    return Pipeline(stages=[standard_scaler(), forest(features_col="scaledFeatures", **forest_params)])


def min_max_pipeline(**forest_params) -> Pipeline:
    """A forest on counts rescaled per feature by the training minimum and maximum."""
    return Pipeline(stages=[min_max_scaler(), forest(features_col="scaledFeatures", **forest_params)])


def pipeline_for(name: str, df: DataFrame, p: float = 1.0, **forest_params) -> Pipeline:
    """The pipeline of a transformer option; ``df`` (all rows) is used only by StringIndexer."""
    check_transformer(name)
    if name == NO_TRANSFORMER:
        return raw_pipeline(**forest_params)
    if name == STRING_INDEXER:
        return indexed_pipeline(df, **forest_params)
    if name == NORMALIZER:
        return normalized_pipeline(p, **forest_params)
    if name == STANDARD_SCALER:
        return standardized_pipeline(**forest_params)
    return min_max_pipeline(**forest_params)


def score_columns(name: str) -> tuple[str, str]:
    """Columns compared for accuracy: the indexed label space for StringIndexer, labels otherwise."""
    return ("indexedLabel", "prediction") if name == STRING_INDEXER else ("label", "prediction")
