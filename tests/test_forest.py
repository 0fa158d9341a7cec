"""The forest jobs: repeatable fits, every transformer option, and the evaluation aggregates."""

import importlib

import pytest
from pyspark.sql import functions as F

from bytefam.operators.forest import accuracy, confusion_matrix, layout_partitions, majority_baseline, per_class_recall
from bytefam.operators.vectors import to_labeled_vectors
from bytefam.plans import jobs, queries
from bytefam.plans.pipelines import TRANSFORMERS


def planted(spark, n=240):
    """Made-up samples whose family decides which byte values are frequent."""
    rows = []
    for i in range(n):
        label = 1 + i % 3
        counts = [(i * 7 + b) % 3 for b in range(256)]
        for b in range(256):
            if b % 3 == label - 1:
                counts[b] += 25
        rows.append((f"s{i:04d}", str(label), counts))
    df = spark.createDataFrame(rows, "id string, label string, counts array<bigint>")
    return to_labeled_vectors(df, "label", "counts")


@pytest.mark.parametrize("name", TRANSFORMERS)
def test_every_option_recovers_planted_families(spark, name):
    result = jobs.classify(planted(spark), name, num_trees=20, seed=42)
    r = result.score.first()
    assert r.n_test > 0 and r.n_correct == r.n_test
    pred = jobs.predictions_in_label_space(result)
    assert pred.where(F.col("label") != F.col("prediction")).count() == 0


def test_seeded_fit_repeats(spark):
    v = planted(spark)
    a = jobs.classify(v, "Normalizer", num_trees=10, seed=42).predictions.select("id", "probability").collect()
    b = jobs.classify(v, "Normalizer", num_trees=10, seed=42).predictions.select("id", "probability").collect()
    assert sorted((r.id, tuple(r.probability)) for r in a) == sorted((r.id, tuple(r.probability)) for r in b)


def test_bad_parameters_fail_before_reading(spark):
    v = planted(spark)
    with pytest.raises(ValueError):
        jobs.classify(v, "NoSuchTransformer")
    with pytest.raises(ValueError):
        jobs.classify(v, num_trees=0)
    with pytest.raises(ValueError):
        jobs.classify(v, train=0.0)


def test_scores(spark):
    pred = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "label double, prediction double")
    assert accuracy(pred).first().accuracy == 0.5
    cm = {(r.label, r.prediction): r.n for r in confusion_matrix(pred).collect()}
    assert cm == {(1.0, 1.0): 1, (1.0, 2.0): 1, (2.0, 2.0): 1, (3.0, 2.0): 1}
    rec = {r.label: r.recall for r in per_class_recall(pred).collect()}
    assert rec == {1.0: 0.5, 2.0: 1.0, 3.0: 0.0}
    empty = pred.where("false")
    assert accuracy(empty).first().accuracy is None
    base = majority_baseline(pred.select("label"), pred.select("label")).first()
    assert base.label == 1.0 and base.n_majority == 2


def test_sweep_and_best(spark):
    res = jobs.sweep(planted(spark, 120), splits=((0.8, 0.2), (0.5, 0.5)), num_trees=5, parallel_fits=2)
    assert res.count() == 10
    best = {r.train: r.transformer for r in jobs.best_by_split(res).collect()}
    assert best == {0.8: "NoTransformer", 0.5: "NoTransformer"}  # all tie at 1.0; first option wins


def test_cross_validation_one_row_per_fold(spark):
    folds = jobs.cross_validate(planted(spark, 120), k=3, num_trees=5).collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2] and sum(r.n_test for r in folds) == 120


def test_feature_importances_sum_to_one(spark, data_root):
    from bytefam.plans.queries import forest_feature_importance

    rows = forest_feature_importance(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 256 and abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert sorted(r.rank for r in rows) == list(range(1, 257))


def test_layout_depends_on_rows_alone():
    assert [layout_partitions(n) for n in (0, 1, 433, 1_000_000)] == [1, 1, 6, 20]


def test_many_rows_are_passed_over_with_few_statistics_at_a_time(spark, monkeypatch):
    forests = importlib.import_module("bytefam.operators.forest")
    v = planted(spark, 60)
    assert forests.train_forest(v, num_trees=3).getMaxMemoryInMB() == 256
    monkeypatch.setattr(forests, "MANY_ROWS", 60)
    assert forests.train_forest(v, num_trees=3).getMaxMemoryInMB() == 8
    assert forests.train_forest(v, num_trees=3, maxMemoryInMB=100).getMaxMemoryInMB() == 100
    assert forests.statistics_mb(60, 1e6) == 256
    assert jobs.classify(v, num_trees=20).score.first().accuracy == 1


def test_unknown_transformer_fails_before_reading(spark, scratch):
    with pytest.raises(ValueError, match="Nonesuch"):
        queries.classify_features(spark, f"{scratch}/missing", "Nonesuch")


def test_fits_leave_rows_that_the_caller_keeps_in_memory(spark):
    from pyspark import StorageLevel

    from bytefam.operators.vectors import to_labeled_vectors
    from bytefam.plans.jobs import classify

    rows = spark.createDataFrame([(str(i), i % 2, [i % 2, 1]) for i in range(60)], "id string, label int, counts array<int>")
    vectors = to_labeled_vectors(rows).persist()
    assert classify(vectors, num_trees=3).score.first().accuracy == 1
    assert vectors.storageLevel != StorageLevel.NONE
    vectors.unpersist()
