"""Feature transforms, each a fitted or stateless ``pyspark.ml`` stage.

All take a vector column and add another; they run as JVM-side expressions over the
distributed rows, and fitting gathers only per-feature statistics or distinct values.
"""

from __future__ import annotations

from pyspark.ml.feature import (
    IndexToString, MinMaxScaler, MinMaxScalerModel, Normalizer, StandardScaler,
    StandardScalerModel, StringIndexer, StringIndexerModel, VectorIndexer, VectorIndexerModel,
)
from pyspark.sql import DataFrame


def label_indexer(input_col: str = "label", output_col: str = "indexedLabel") -> StringIndexer:
    """Labels numbered from 0, most frequent first; ties go by the label's text, ascending."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc")


def index_labels(df: DataFrame, input_col: str = "label",
                 output_col: str = "indexedLabel") -> tuple[StringIndexerModel, DataFrame]:
    model = label_indexer(input_col, output_col).fit(df)
    return model, model.transform(df)


def feature_indexer(max_categories: int = 9, input_col: str = "features",
                    output_col: str = "indexedFeatures", handle_invalid: str = "error") -> VectorIndexer:
    """Features with at most ``max_categories`` distinct values become category indices.

    0.0 gets index 0 when present, the other values follow in ascending order. An unseen
    value is an error unless ``handle_invalid="keep"``.
    """
    return VectorIndexer(inputCol=input_col, outputCol=output_col, maxCategories=max_categories,
                         handleInvalid=handle_invalid)


def index_features(df: DataFrame, max_categories: int = 9, input_col: str = "features",
                   output_col: str = "indexedFeatures",
                   handle_invalid: str = "error") -> tuple[VectorIndexerModel, DataFrame]:
    model = feature_indexer(max_categories, input_col, output_col, handle_invalid).fit(df)
    return model, model.transform(df)


def label_decoder(labels: list[str], input_col: str = "prediction",
                  output_col: str = "predictedLabel") -> IndexToString:
    """Maps an index back to its label text, such as ``"2.0"``."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=labels)


def decode_labels(df: DataFrame, labels: list[str], input_col: str = "prediction",
                  output_col: str = "predictedLabel") -> DataFrame:
    return label_decoder(labels, input_col, output_col).transform(df)


def normalizer(p: float = 1.0, input_col: str = "features", output_col: str = "normFeatures") -> Normalizer:
    """Each row divided by its p-norm; a zero row stays zero. ``p=1`` gives byte frequencies."""
    return Normalizer(inputCol=input_col, outputCol=output_col, p=p)


def normalize(df: DataFrame, p: float = 1.0, input_col: str = "features",
              output_col: str = "normFeatures") -> DataFrame:
    return normalizer(p, input_col, output_col).transform(df)


def standard_scaler(input_col: str = "features", output_col: str = "scaledFeatures") -> StandardScaler:
    """Each feature divided by its sample standard deviation, not centred; constant features give 0."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withStd=True, withMean=False)


def standard_scale(df: DataFrame, input_col: str = "features",
                   output_col: str = "scaledFeatures") -> tuple[StandardScalerModel, DataFrame]:
    model = standard_scaler(input_col, output_col).fit(df)
    return model, model.transform(df)


def min_max_scaler(input_col: str = "features", output_col: str = "scaledFeatures") -> MinMaxScaler:
    """``(x - min) / (max - min)`` per feature; constant features give 0.5; no clipping."""
    return MinMaxScaler(inputCol=input_col, outputCol=output_col, min=0.0, max=1.0)


def min_max_scale(df: DataFrame, input_col: str = "features",
                  output_col: str = "scaledFeatures") -> tuple[MinMaxScalerModel, DataFrame]:
    model = min_max_scaler(input_col, output_col).fit(df)
    return model, model.transform(df)
