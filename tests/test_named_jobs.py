"""Forest jobs and estimates over the corpus tables, held against direct computations with small forests."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from bytefam.functions.split import is_train
from bytefam.operators.bigrams import byte_pair_counts, pair_gains
from bytefam.plans import jobs, queries
from bytefam.sources.dumps import id_of_path
from bytefam.sources.tables import Corpus


@pytest.fixture
def tables(data_root, monkeypatch):
    monkeypatch.setattr(queries, "TREES", 20)
    return f"{data_root}/sf0.01"


@pytest.fixture
def features(spark, tables):
    return {r.id: (float(r.label), np.array(r.counts, float)) for r in queries.read_feature_csv(spark, tables).collect()}


def test_predictions_are_the_likeliest_label_of_each_test_row(spark, tables, features):
    found = queries.predict_families(spark, tables).collect()
    test = {r.id for r in queries.split_train_test(spark, tables).where("side = 'test'").collect()}
    assert {r.id for r in found} == test
    for r in found:
        assert sum(r.probability) == pytest.approx(1) and r.prediction == int(np.argmax(r.probability)) and r.label == features[r.id][0]
    first = sorted((r.id, r.label, r.prediction) for r in found)[:5]
    assert [tuple(r) for r in queries.preview_predictions(spark, tables).collect()] == first


def test_forest_description(spark, tables, features):
    row = queries.train_forest(spark, tables).first()
    n_train = queries.split_train_test(spark, tables).where("side = 'train'").count()
    assert (row.num_trees, row.num_features, row.n_train) == (20, 256, n_train) and row.total_nodes >= 60
    assert row.num_classes == 1 + max(label for label, _ in features.values())


def test_euclidean_rows_are_what_the_l2_forest_sees(spark, tables, features):
    rows = [(i, label, [float(x) for x in c / (np.linalg.norm(c) or 1)]) for i, (label, c) in features.items()]
    vectors = jobs.to_labeled_vectors(spark.createDataFrame(rows, "id string, label double, counts array<double>"), "label", "counts")
    want = {r.id: r.prediction for r in jobs.classify(vectors, "NoTransformer", 20).predictions.collect()}
    found = {r.id: r.prediction for r in queries.classify_normalized_l2(spark, tables).collect()}
    assert found.keys() == want.keys() and np.mean([found[i] == want[i] for i in want]) > 0.95


def test_quantiles_and_distinct_counts_are_near_the_exact_ones(spark, tables, features):
    counts = np.sort(np.array([c for _, c in features.values()]), axis=0)
    for r in queries.byte_count_quantiles(spark, tables).collect():
        column = counts[:, int(r.token, 16)]
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value == column[int(np.ceil(share * len(column))) - 1]
    held = np.array([np.array(r.counts) > 0 for r in queries.byte_histogram(spark, tables).collect()]).sum(axis=0)
    found = {r.token: r.n_samples for r in queries.approx_distinct_samples_per_byte(spark, tables).collect()}
    assert len(found) == 256 and all(abs(found[f"{b:02X}"] - n) <= 0.05 * n for b, n in enumerate(held.tolist()))


def test_subtrain_features_equal_those_of_the_originals(spark, tables):
    found = [(r.id, tuple(r.counts)) for r in queries.extract_subtrain_features(spark, tables).collect()]
    originals = {r.id: tuple(r.counts) for r in queries.byte_histogram(spark, tables).collect()}
    assert found and all(originals[i] == counts for i, counts in found)


def test_unlabelled_samples_get_probabilities(spark, tables):
    found = queries.score_unlabeled_samples(spark, tables).collect()
    unlisted = {r[0].removesuffix(".bytes").split("/")[-1] for r in queries.unlisted_dumps(spark, tables).collect()}
    assert {r.id for r in found} == unlisted
    for r in found:
        shares = [r[f"prob_{c}"] for c in range(1, 10)]
        assert sum(shares) == pytest.approx(1) and r.prediction == 1 + int(np.argmax(shares))


def test_extracted_features_beat_the_majority(spark, tables):
    score = queries.extract_and_classify(spark, tables).first()
    rows = queries.attach_labels(spark, tables).where(~is_train(F.col("id"))).groupBy("label").count().collect()
    assert score.n_test == sum(r["count"] for r in rows) and score.n_correct > max(r["count"] for r in rows)


def entropy(labels):
    shares = np.unique(labels, return_counts=True)[1] / max(1, len(labels))
    return float(-(shares * np.log2(shares)).sum())


def test_pair_gains_equal_entropy_differences(spark, tables):
    c = Corpus(spark, tables)
    rows, counts = jobs.listed_pair_counts(c.manifest_lines, c.dump_files, c.dump_lines)
    held = {}
    for r in counts.collect():
        held.setdefault(r.pair, set()).add(r.id)
    samples = [(r.id, r.label) for r in rows.collect()]
    found = {r.pair: (r.n_rows, r.gain) for r in queries.rank_byte_bigrams(spark, tables).collect()}
    assert found.keys() == held.keys()
    for pair in sorted(held)[::97]:
        inside = [label for i, label in samples if i in held[pair]]
        outside = [label for i, label in samples if i not in held[pair]]
        gain = entropy([x for _, x in samples]) - (len(inside) * entropy(inside) + len(outside) * entropy(outside)) / len(samples)
        assert found[pair][0] == len(inside) and found[pair][1] == pytest.approx(gain, abs=2e-6)
    assert pair_gains(rows.limit(0), counts).collect() == []


def planted_dumps(spark, swapped=()):
    """Made-up dumps whose family shows in one byte pair; labels of the ``swapped`` ids are wrong."""
    files, lines, manifest = [], [], []
    for i in range(120):
        name, label = f"p{i}", 1 + i % 3
        files.append((f"train/{name}.bytes", "train", f"{name}.bytes", 9, None, None))
        lines.append((f"train/{name}.bytes", 0, f"00401000 0{label} AA 0{label} {i % 7:02X} BB"))
        manifest.append(("trainLabels.csv", i, f"{name},{label % 3 + 1 if name in swapped else label}"))
    return (spark.createDataFrame(manifest, "manifest string, line_no bigint, line string"),
            spark.createDataFrame(files, "path string, dir string, file_name string, size_bytes bigint, modified_at timestamp, listed_at timestamp"),
            spark.createDataFrame(lines, "path string, line_no bigint, line string"))


def test_test_rows_change_neither_pairs_nor_fit(spark, scratch):
    test = {f"p{i}" for i in range(120)} - {r.id for r in spark.createDataFrame([(f"p{i}",) for i in range(120)], "id string").where(is_train(F.col("id"))).collect()}
    results = [jobs.classify_pairs(*planted_dumps(spark, swapped), f"{scratch}/{k}", n_pairs=6, num_trees=10) for k, swapped in enumerate([(), test])]
    chosen = [spark.read.parquet(f"{scratch}/{k}/pairs").orderBy("place").collect() for k in range(2)]
    assert chosen[0] == chosen[1] and {r.pair for r in chosen[0]} >= {"01AA", "02AA"}
    first, second = (sorted((r.id, tuple(r.probability)) for r in x.predictions.collect()) for x in results)
    assert first == second and len(first) == len(test)
    assert results[0].score.first().accuracy == 1 and results[1].score.first().accuracy == 0


def test_wrong_labels_are_suspect(spark):
    wrong = {"p3", "p40", "p77"}
    rows = []
    for i in range(120):
        # Made up: the family decides which third of the byte values is frequent.
        label = (i + (f"p{i}" in wrong)) % 3 + 1
        rows.append((f"p{i}", str(label), [25 * (b % 3 == i % 3) + (i * 7 + b) % 3 for b in range(256)]))
    features = spark.createDataFrame(rows, "id string, label string, counts array<bigint>")
    found = jobs.audit_labels(features.union(features.where("id = 'p5'")), num_trees=20).collect()
    assert len(found) == 120 and {r.id for r in found if r.suspect} == wrong
    assert all((r.label_probability < 0.5) == r.suspect for r in found)
    alone = jobs.audit_labels(features.where("id = 'p5'"), num_trees=2).collect()
    assert [(r.prediction, r.label_probability, r.suspect) for r in alone] == [(None, None, None)]


FIT = """
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master(f"local[{sys.argv[1]}]").config("spark.ui.enabled", "false").getOrCreate()
from bytefam.plans import queries
queries.TREES = 10
print(sorted((r.id, tuple(r.probability)) for r in queries.predict_families(spark, sys.argv[2]).collect()))
"""


def test_a_fit_is_the_same_on_two_and_on_eight_cores(tables):
    two, eight = (subprocess.run([sys.executable, "-c", FIT, cores, tables], capture_output=True, text=True, check=True).stdout for cores in ("2", "8"))
    assert two == eight and len(two) > 100


def test_pair_counts_of_unlisted_files_are_not_read(spark):
    manifest, files, lines = planted_dumps(spark)
    _, counts = jobs.listed_pair_counts(manifest.where("line_no < 5"), files, lines)
    assert {r.id for r in counts.collect()} == {f"p{i}" for i in range(5)}
    assert byte_pair_counts(lines).select(id_of_path(F.col("path"))).distinct().count() == 120
