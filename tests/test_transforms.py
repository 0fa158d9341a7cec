"""Feature transforms against numpy statements of the same arithmetic."""

import numpy as np
from pyspark.ml.functions import vector_to_array

from bytefam.operators.transforms import index_features, index_labels, min_max_scale, normalize, standard_scale
from bytefam.operators.vectors import to_labeled_vectors


def vectors(spark, seed=3, n=40):
    rnd = np.random.default_rng(seed)
    counts = rnd.integers(0, 50, size=(n, 256))
    counts[0] = 0  # an all-zero row
    counts[:, 5] = 7  # a constant column
    counts[:, 9] = rnd.integers(0, 3, size=n)  # a column with few values
    rows = [(f"r{i}", str(1 + i % 4), [int(x) for x in counts[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, label string, counts array<bigint>")
    return to_labeled_vectors(df, "label", "counts"), counts


def arrays(df, col):
    return {r.id: np.array(r.f) for r in df.select("id", vector_to_array(col).alias("f")).collect()}


def test_normalize_l1_and_l2(spark):
    v, counts = vectors(spark)
    for p, norm in ((1.0, np.abs(counts).sum(1)), (2.0, np.sqrt((counts.astype(float) ** 2).sum(1)))):
        got = arrays(normalize(v, p=p), "normFeatures")
        for i in range(len(counts)):
            want = counts[i] / norm[i] if norm[i] else counts[i].astype(float)
            np.testing.assert_allclose(got[f"r{i}"], want, rtol=1e-12)


def test_standard_scale_divides_by_sample_std(spark):
    v, counts = vectors(spark)
    _, out = standard_scale(v)
    got = arrays(out, "scaledFeatures")
    sd = counts.std(axis=0, ddof=1)
    for i in range(len(counts)):
        want = np.where(sd == 0, 0.0, counts[i] / np.where(sd == 0, 1, sd))
        np.testing.assert_allclose(got[f"r{i}"], want, rtol=1e-9)


def test_min_max_scale(spark):
    v, counts = vectors(spark)
    _, out = min_max_scale(v)
    got = arrays(out, "scaledFeatures")
    lo, hi = counts.min(0), counts.max(0)
    for i in range(len(counts)):
        want = np.where(hi == lo, 0.5, (counts[i] - lo) / np.where(hi == lo, 1, hi - lo))
        np.testing.assert_allclose(got[f"r{i}"], want, rtol=1e-12)


def test_label_index_by_frequency_then_text(spark):
    v, _ = vectors(spark)
    extra = spark.createDataFrame([("x1", 4.0), ("x2", 4.0)], "id string, label double")
    model, _ = index_labels(v.select("id", "label").unionByName(extra))
    assert model.labels[0] == "4.0" and model.labels[1:] == ["1.0", "2.0", "3.0"]


def test_feature_indexer_treats_few_values_as_categories(spark):
    v, counts = vectors(spark)
    model, _ = index_features(v)
    assert 5 in model.categoryMaps and 9 in model.categoryMaps
    assert model.categoryMaps[9] == {float(x): i for i, x in enumerate(sorted(set(counts[:, 9])))}


def test_hand_checked_four_wide_vectors(spark):
    """Four made-up rows, four features wide, with values worked out by hand."""
    rows = [("a", 1.0, [1, 0, 5, 3]), ("b", 2.0, [2, 0, 5, 0]), ("c", 2.0, [3, 0, 5, -1]), ("d", 9.0, [6, 0, 5, 3])]
    df = to_labeled_vectors(spark.createDataFrame(rows, "id string, label double, counts array<bigint>"))
    model, out = index_labels(df)
    assert model.labels == ["2.0", "1.0", "9.0"]
    assert {r.id: r.indexedLabel for r in out.collect()} == {"a": 1.0, "b": 0.0, "c": 0.0, "d": 2.0}

    def rounded(frame, col):
        return {k: np.round(v, 4).tolist() for k, v in arrays(frame, col).items()}

    _, out = index_features(df, max_categories=3)
    assert rounded(out, "indexedFeatures") == {"a": [1, 0, 0, 2], "b": [2, 0, 0, 0], "c": [3, 0, 0, 1], "d": [6, 0, 0, 2]}
    assert rounded(normalize(df, 1.0), "normFeatures") == {
        "a": [0.1111, 0.0, 0.5556, 0.3333], "b": [0.2857, 0.0, 0.7143, 0.0],
        "c": [0.3333, 0.0, 0.5556, -0.1111], "d": [0.4286, 0.0, 0.3571, 0.2143]}
    _, out = standard_scale(df)
    assert rounded(out, "scaledFeatures") == {
        "a": [0.4629, 0.0, 0.0, 1.4552], "b": [0.9258, 0.0, 0.0, 0.0],
        "c": [1.3887, 0.0, 0.0, -0.4851], "d": [2.7775, 0.0, 0.0, 1.4552]}
    _, out = min_max_scale(df)
    assert rounded(out, "scaledFeatures") == {
        "a": [0.0, 0.5, 0.5, 1.0], "b": [0.2, 0.5, 0.5, 0.25], "c": [0.4, 0.5, 0.5, 0.0], "d": [1.0, 0.5, 0.5, 1.0]}
