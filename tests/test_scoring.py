"""Streams that score arriving files and track their drift, stopped and started again."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from bytefam.plans.jobs import folder_histograms
from bytefam.sources.feature_csv import parse_feature_lines
from bytefam.sources.tables import Corpus
from bytefam.streaming import scoring


def in_two_drops(spark, corpus, scratch, start):
    """Run ``start(listings)`` on the files listed first, again without news, then with the rest."""
    files, drop = corpus.dump_files, f"{scratch}/listing"
    cut = files.select(F.percentile_approx("listed_at", 0.5)).first()[0]
    for name, part in (("a", files.where(F.col("listed_at") <= cut)), (None, None), ("b", files.where(F.col("listed_at") > cut))):
        if name:
            part.write.parquet(f"{drop}/{name}")
        start(spark.readStream.schema(files.schema).option("recursiveFileLookup", "true").parquet(drop)).awaitTermination()


def test_each_file_is_scored_once_by_the_saved_forest(spark, data_root, scratch, monkeypatch):
    c = Corpus(spark, f"{data_root}/sf0.01")
    path = scoring.saved_forest(c.feature_csv, f"{scratch}/forest", num_trees=10)
    # A restart must not fit again.
    monkeypatch.setattr(scoring, "pipeline_for", None)

    def start(listings):
        assert scoring.saved_forest(c.feature_csv, f"{scratch}/forest", num_trees=10) == path
        return scoring.start_scoring_stream(listings, c.dump_lines, path, f"{scratch}/scores", f"{scratch}/checkpoint")

    in_two_drops(spark, c, scratch, start)
    written = spark.read.parquet(f"{scratch}/scores")
    found = {r.id: (r.prediction, r.probability) for r in scoring.current_scores(spark, f"{scratch}/scores").collect()}
    hist = folder_histograms(c.dump_files, c.dump_lines)
    vectors = hist.select("id", scoring.array_to_vector(F.transform("counts", lambda n: n.cast("double"))).alias("features"))
    want = {r.id: (r.prediction, max(r.probability)) for r in PipelineModel.load(path).transform(vectors).collect()}
    assert found == want and written.count() == len(want) and written.select("batch_id").distinct().count() == 2


def test_malformed_feature_lines_stop_the_fit(spark, scratch):
    lines = spark.createDataFrame([("hex_file_token_count_feature.csv", 1, "a,1,2,3")], "file string, line_no bigint, line string")
    with pytest.raises(Exception, match="malformed feature line"):
        scoring.saved_forest(lines, f"{scratch}/forest", num_trees=2)


def test_a_new_stream_counts_the_lines_once_for_all_batches(spark, data_root, scratch):
    c = Corpus(spark, f"{data_root}/sf0.001")
    read = spark.sparkContext.accumulator(0)

    def watch(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    c.dump_files.repartition(4, "path").write.parquet(f"{scratch}/listing")
    listings = spark.readStream.schema(c.dump_files.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/listing")
    lines = c.dump_lines.mapInArrow(watch, c.dump_lines.schema)
    scoring.start_drift_stream(listings, lines, f"{scratch}/files", f"{scratch}/checkpoint").awaitTermination()
    written = spark.read.parquet(f"{scratch}/files")
    assert written.select("batch_id").distinct().count() == 4
    assert written.count() == c.dump_files.where("dir = 'train'").count()
    # Once to find the number of tasks, once to count.
    assert read.value == 2 * c.dump_lines.count()


def test_drift_by_week_equals_plain_means(spark, data_root, scratch):
    c = Corpus(spark, f"{data_root}/sf0.01")
    in_two_drops(spark, c, scratch, lambda s: scoring.start_drift_stream(s, c.dump_lines, f"{scratch}/files", f"{scratch}/checkpoint"))
    rows = parse_feature_lines(c.feature_csv)

    def profile(counts):
        shares = [[n / sum(row) for n in row] for row in counts if sum(row)]
        return [sum(column) / len(shares) for column in zip(*shares, strict=True)] if shares else None

    usual = profile([r.counts for r in rows.collect()])
    weeks = {}
    changed = {r.id: r.day for r in c.dump_files.where("dir = 'train'").select(F.regexp_replace("file_name", r"\.bytes$", "").alias("id"), F.floor(F.unix_micros("modified_at") / 86_400_000_000).alias("day")).collect()}
    for r in folder_histograms(c.dump_files, c.dump_lines).collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=changed[r.id])
        weeks.setdefault(day - dt.timedelta(days=day.weekday()), []).append(r.counts)
    found = {r.week: (r.n_files, r.n_empty, r.drift) for r in scoring.current_drift(rows, f"{scratch}/files").collect()}
    assert found.keys() == weeks.keys()
    for week, counts in weeks.items():
        mine = profile(counts)
        drift = sum(abs(a - b) for a, b in zip(mine, usual, strict=True)) / 2 if mine else None
        assert found[week][:2] == (len(counts), sum(not sum(x) for x in counts))
        assert found[week][2] == (pytest.approx(drift) if mine else None)
