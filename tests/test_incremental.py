"""Restartable extraction and histogram merges give the same rows as one full run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bytefam.plans.incremental import read_histogram_table, resume_extract_features, upsert_histograms
from bytefam.plans.jobs import feature_table, folder_histograms
from bytefam.sources.tables import Corpus


def rows_of(df):
    return sorted((r.id, r.label, tuple(r.counts)) for r in df.collect())


def test_stopped_and_restarted_extraction_equals_one_run(spark, data_root, scratch):
    c = Corpus(spark, f"{data_root}/sf0.001")
    args = (c.manifest_lines, c.dump_files, c.dump_lines, f"{scratch}/out")
    assert resume_extract_features(*args, n_chunks=6, stop_after=2) is None
    assert resume_extract_features(*args, n_chunks=6, stop_after=1) is None
    done = spark.read.parquet(f"{scratch}/out/_work/ledger").select("chunk").distinct().count()
    assert done == 3
    final = resume_extract_features(*args, n_chunks=6)
    want = rows_of(feature_table(c.manifest_lines, c.dump_files, c.dump_lines))
    assert rows_of(final) == want
    assert resume_extract_features(*args, n_chunks=6) is not None  # a finished run restarts as a no-op
    assert rows_of(spark.read.parquet(f"{scratch}/out/_work/rows").select("id", "label", "counts")) == want
    csv = spark.read.text(f"{scratch}/out/hex_file_token_count_feature.csv")
    assert csv.where(~F.col("value").startswith("ID,")).count() == len(want)


def test_upsert_replaces_inserts_and_is_idempotent(spark, data_root, scratch):
    c = Corpus(spark, f"{data_root}/sf0.001")
    full = folder_histograms(c.dump_files, c.dump_lines)
    cutoff = dt.datetime(2026, 4, 1)
    early = c.dump_files.where(F.col("listed_at") < F.lit(cutoff))
    late = c.dump_files.where(F.col("listed_at") >= F.lit(cutoff))
    table = f"{scratch}/hist"
    stale = folder_histograms(early, c.dump_lines).withColumn("counts", F.array_repeat(F.lit(9).cast("bigint"), 256))
    upsert_histograms(stale, table, f"{scratch}/st0", n_buckets=4)
    upsert_histograms(folder_histograms(early, c.dump_lines), table, f"{scratch}/st1", n_buckets=4)
    upsert_histograms(folder_histograms(late, c.dump_lines), table, f"{scratch}/st2", n_buckets=4)
    first = sorted((r.id, tuple(r.counts)) for r in read_histogram_table(spark, table).collect())
    assert first == sorted((r.id, tuple(r.counts)) for r in full.collect())
    upsert_histograms(folder_histograms(late, c.dump_lines), table, f"{scratch}/st3", n_buckets=4)
    again = sorted((r.id, tuple(r.counts)) for r in read_histogram_table(spark, table).collect())
    assert again == first


def test_resume_refuses_other_inputs(spark, data_root, scratch):
    c = Corpus(spark, f"{data_root}/sf0.001")
    out = f"{scratch}/out"
    assert resume_extract_features(c.manifest_lines, c.dump_files, c.dump_lines, out, n_chunks=4, stop_after=1) is None
    with pytest.raises(ValueError, match="n_chunks changed"):
        resume_extract_features(c.manifest_lines, c.dump_files, c.dump_lines, out, n_chunks=5)
    grown = c.dump_files.union(c.dump_files.limit(1).withColumn("path", F.lit("train/new.bytes")))
    with pytest.raises(ValueError, match="file listing changed"):
        resume_extract_features(c.manifest_lines, grown, c.dump_lines, out, n_chunks=4)


def test_merges_keep_the_bucket_count_of_the_table(spark, scratch):
    rows = spark.createDataFrame([(str(i), [i]) for i in range(9)], "id string, counts array<bigint>")
    upsert_histograms(rows, f"{scratch}/t", f"{scratch}/s1", n_buckets=4)
    upsert_histograms(rows.withColumn("counts", F.array(F.lit(7).cast("bigint"))), f"{scratch}/t", f"{scratch}/s2", n_buckets=9)
    assert sorted((r.id, r.counts) for r in read_histogram_table(spark, f"{scratch}/t").collect()) == [(str(i), [7]) for i in range(9)]
