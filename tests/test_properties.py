"""Properties that hold for any input: wrapping, norms, split stability, scaler isolation, plan shape."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from bytefam.functions.tokens import is_byte_token, pieces, strip_cr
from bytefam.functions.vocab import VOCAB
from bytefam.operators.histogram import byte_histogram
from bytefam.operators.split import assign_side
from bytefam.operators.transforms import normalize
from bytefam.operators.vectors import to_labeled_vectors
from bytefam.plans import queries


def dump_lines(data: bytes, per_line: int, path: str):
    out = []
    for k in range(0, max(len(data), 1), per_line):
        chunk = data[k:k + per_line]
        if chunk:
            out.append((path, k // per_line, f"{k:08X} " + " ".join(f"{b:02X}" for b in chunk)))
    return out


def test_rewrapping_lines_changes_nothing(spark):
    rnd = random.Random(11)
    data = bytes(rnd.randrange(256) for _ in range(5000))
    rows = dump_lines(data, 16, "train/a.bytes")
    # the same bytes written without line breaks: many addresses on one long line
    long = " ".join(r[2] for r in rows)
    rows += [("train/b.bytes", 0, long)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    files = spark.createDataFrame([("a", "train/a.bytes"), ("b", "train/b.bytes")], "id string, path string")
    got = {r.id: r.counts for r in byte_histogram(files, lines).collect()}
    want = [data.count(bytes([b])) for b in range(256)]
    assert got["a"] == want and got["b"] == want and sum(want) == len(data)


ALPHABET = st.sampled_from(VOCAB[:20] + ["??", "0a", "ff", "", "F", "123", "00401A30", "4\t5", "FF\r"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=20), min_size=1, max_size=8))
def test_token_rule_on_random_lines(spark, lines):
    texts = [" ".join(p) for p in lines]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [r.t for r in df.select(F.filter(pieces(strip_cr(F.col("line"))), is_byte_token).alias("t")).collect()]
    valid = set(VOCAB)
    want = [[p for p in (t[:-1] if t.endswith("\r") else t).split(" ") if p in valid] for t in texts]
    assert got == want


def test_nonzero_l1_rows_sum_to_one(spark, data_root):
    v = queries.normalize_l1(spark, f"{data_root}/sf0.01").collect()
    for r in v:
        s = sum(r.features)
        assert s == 0 or abs(s - 1.0) < 1e-12


def test_split_ignores_partitioning(spark, data_root):
    rows = queries.read_feature_csv(spark, f"{data_root}/sf0.01").select("id")
    a = {(r.id, r.side) for r in assign_side(rows.repartition(1)).collect()}
    b = {(r.id, r.side) for r in assign_side(rows.repartition(13, "id")).collect()}
    assert a == b


def test_scalers_learn_from_training_rows_only(spark):
    from bytefam.functions.split import split_u
    from bytefam.plans import jobs

    rnd = np.random.default_rng(5)
    rows = [(f"s{i}", str(1 + i % 2), [int(x) for x in rnd.integers(0, 30, 256)]) for i in range(60)]
    df = spark.createDataFrame(rows, "id string, label string, counts array<bigint>")
    test_ids = [r.id for r in df.where(split_u(F.col("id")) >= 0.7).select("id").collect()]
    assert test_ids
    # one test row made extreme: a scaler fitted on all rows would change
    changed = df.withColumn("counts", F.when(F.col("id") == test_ids[0], F.array_repeat(F.lit(10 ** 6).cast("bigint"), 256))
                            .otherwise(F.col("counts")))
    for name in ("StandardScaler", "MinMaxScaler"):
        a = jobs.classify(to_labeled_vectors(df), name, num_trees=2).model.stages[0]
        b = jobs.classify(to_labeled_vectors(changed), name, num_trees=2).model.stages[0]
        if name == "StandardScaler":
            assert list(a.std) == list(b.std)
        else:
            assert list(a.originalMin) == list(b.originalMin) and list(a.originalMax) == list(b.originalMax)


def test_no_python_udf_in_plans(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for job in (queries.byte_histogram, queries.attach_labels, queries.read_feature_csv, queries.token_drop_report,
                queries.corpus_byte_totals, queries.validate_manifest, queries.normalize_l1):
        plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan, job.__name__


def test_l1_normaliser_matches_frequencies(spark):
    df = spark.createDataFrame([("a", "1", [3, 1] + [0] * 254)], "id string, label string, counts array<bigint>")
    r = normalize(to_labeled_vectors(df)).select(vector_to_array("normFeatures").alias("f")).first()
    assert r.f[:2] == [0.75, 0.25] and sum(r.f) == 1.0
