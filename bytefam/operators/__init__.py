"""Operators over DataFrames: histograms, vectors, transforms, splits, the forest and reports."""

from bytefam.operators.forest import (
    accuracy, confusion_matrix, forest, majority_baseline, per_class_recall, predict, stable_layout,
    train_forest,
)
from bytefam.operators.histogram import (
    attach_labels, byte_histogram, count_tokens, histogram_long_form, histograms, keep_byte_tokens,
    token_counts, token_drop_report, tokenize,
)
from bytefam.operators.split import assign_fold, assign_side, split_train_test
from bytefam.operators.transforms import (
    decode_labels, index_features, index_labels, min_max_scale, normalize, standard_scale,
)
from bytefam.operators.vectors import to_labeled_vectors

__all__ = [
    "accuracy", "assign_fold", "assign_side", "attach_labels", "byte_histogram", "confusion_matrix",
    "count_tokens", "decode_labels", "forest", "histogram_long_form", "histograms", "index_features",
    "index_labels", "keep_byte_tokens", "majority_baseline", "min_max_scale", "normalize",
    "per_class_recall", "predict", "split_train_test", "stable_layout", "standard_scale",
    "to_labeled_vectors", "token_counts", "token_drop_report", "tokenize", "train_forest",
]
