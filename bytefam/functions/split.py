"""The repeatable train/test split: a seeded hash of the sample id.

``u = int(first 8 hex digits of md5('<seed>:' || id), 16) / 2**32`` lies in [0, 1). A row
trains when ``u < train / (train + test)``. The cut depends only on the id, so it does not
change with partitioning or row order, repeated ids fall on one side, and the same
arithmetic runs in any SQL engine with ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_u(id_col: Column, seed: int = 42) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def train_share(train: float, test: float) -> float:
    """Normalised share of the training side; both weights must be positive numbers."""
    for name, w in (("train", train), ("test", test)):
        if isinstance(w, bool) or not isinstance(w, (int, float)) or not w > 0:
            raise ValueError(f"{name} weight must be a positive number, got {w!r}")
    return float(train) / (float(train) + float(test))


def is_train(id_col: Column, train: float = 0.7, test: float = 0.3, seed: int = 42) -> Column:
    return split_u(id_col, seed) < F.lit(train_share(train, test))


def fold_of(id_col: Column, k: int = 5, seed: int = 42) -> Column:
    """Fold 0..k-1 of a row for k-fold cross-validation, from the same hash."""
    return F.floor(split_u(id_col, seed) * F.lit(k)).cast("int")
