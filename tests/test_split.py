"""The seeded hash split, checked against hashlib."""

import hashlib

import pytest
from pyspark.sql import functions as F

from bytefam.functions.split import split_u, train_share
from bytefam.operators.split import assign_fold, assign_side, split_train_test


def py_u(i, seed=42):
    return int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32


def test_split_matches_hashlib(spark):
    ids = [f"id{i}" for i in range(500)] + ["ÄID", "", "x y"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r.id: r.side for r in assign_side(df).collect()}
    for i in ids:
        assert got[i] == ("train" if py_u(i) < 0.7 else "test")
    u = {r.id: r.u for r in df.select("id", split_u(F.col("id")).alias("u")).collect()}
    assert all(abs(u[i] - py_u(i)) < 1e-15 for i in ids)


def test_sides_are_disjoint_and_complete(spark):
    df = spark.createDataFrame([(f"s{i}",) for i in range(300)] * 2, "id string")
    train, test = split_train_test(df, 0.6, 0.4)
    a = {r.id for r in train.collect()}
    b = {r.id for r in test.collect()}
    assert not a & b and len(a | b) == 300 and train.count() + test.count() == 600


def test_folds_cover_every_row(spark):
    df = spark.createDataFrame([(f"s{i}",) for i in range(200)], "id string")
    folds = [r.fold for r in assign_fold(df, 5).collect()]
    assert set(folds) == {0, 1, 2, 3, 4}


@pytest.mark.parametrize("tr,te", [(0, 1), (-1, 1), (True, 1), ("a", 1)])
def test_bad_weights_are_rejected(tr, te):
    with pytest.raises(ValueError):
        train_share(tr, te)
