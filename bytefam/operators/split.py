"""Repeatable train/test splits and cross-validation folds by a seeded hash of the id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytefam.functions.split import fold_of, is_train


def assign_side(df: DataFrame, train: float = 0.7, test: float = 0.3, seed: int = 42,
                id_col: str = "id") -> DataFrame:
    """Adds ``side``: ``'train'`` or ``'test'``."""
    return df.withColumn("side", F.when(is_train(F.col(id_col), train, test, seed), "train").otherwise("test"))


def split_train_test(df: DataFrame, train: float = 0.7, test: float = 0.3, seed: int = 42,
                     id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """One disjoint, unstratified split; equal ids share a side."""
    cut = is_train(F.col(id_col), train, test, seed)
    return df.where(cut), df.where(~cut)


def assign_fold(df: DataFrame, k: int = 5, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Adds ``fold`` in 0..k-1."""
    if isinstance(k, bool) or not isinstance(k, int) or k < 2:
        raise ValueError(f"k must be an integer of at least 2, got {k!r}")
    return df.withColumn("fold", fold_of(F.col(id_col), k, seed))
