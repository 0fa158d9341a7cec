"""Streaming jobs resume from their checkpoints without counting a file or a line twice."""

from pyspark.sql import functions as F

from bytefam.plans.jobs import folder_histograms
from bytefam.sources.tables import Corpus
from bytefam.streaming.histograms import (
    current_histograms, current_totals, start_histogram_stream, start_totals_stream,
)


def test_histogram_stream_restart(spark, data_root, scratch):
    c = Corpus(spark, f"{data_root}/sf0.001")
    files = c.dump_files.orderBy("listed_at")
    cut = files.select(F.percentile_approx("listed_at", 0.5)).first()[0]
    drop = f"{scratch}/listing"
    files.where(F.col("listed_at") <= cut).write.parquet(f"{drop}/a")
    ck, out = f"{scratch}/ck", f"{scratch}/hist"

    def run():
        stream = spark.readStream.schema(c.dump_files.schema).option("recursiveFileLookup", "true").parquet(drop)
        start_histogram_stream(stream, c.dump_lines, out, ck).awaitTermination()

    run()
    run()  # a restart with nothing new changes nothing
    files.where(F.col("listed_at") > cut).write.parquet(f"{drop}/b")
    run()
    got = sorted((r.id, tuple(r.counts)) for r in current_histograms(spark, out).collect())
    want = sorted((r.id, tuple(r.counts)) for r in folder_histograms(c.dump_files, c.dump_lines).collect())
    assert got == want


def test_histogram_stream_reads_the_lines_once_for_all_batches(spark, scratch):
    # Made-up dumps: one without lines, one with a line delivered twice, one in another folder, one not listed.
    texts = {"train/a": ["00 41 41", "FF zz"], "train/b": [], "train/c": ["0a ?? 10"], "train/d": ["01"], "other/e": ["02"]}
    rows = [(f"{name}.bytes", k, line) for name, lines in texts.items() for k, line in enumerate(lines)]
    read = spark.sparkContext.accumulator(0)

    def watch(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = spark.createDataFrame([*rows, rows[0]], "path string, line_no bigint, line string")
    lines = lines.mapInArrow(watch, lines.schema)
    listing = "dir string, file_name string, path string, size_bytes bigint, modified_at timestamp, listed_at timestamp"
    for name in ("train/a", "train/b", "train/c", "other/e"):
        folder, file = name.split("/")
        one = [(folder, f"{file}.bytes", f"{name}.bytes", 1, None, None)]
        spark.createDataFrame(one, listing).coalesce(1).write.mode("append").parquet(f"{scratch}/listing")
    stream = spark.readStream.schema(listing).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/listing")
    start_histogram_stream(stream, lines, f"{scratch}/hist", f"{scratch}/ck").awaitTermination()
    found = {r.id: {i: n for i, n in enumerate(r.counts) if n} for r in current_histograms(spark, f"{scratch}/hist").collect()}
    assert found == {"a": {0: 1, 0x41: 2, 0xFF: 1}, "b": {}, "c": {0x10: 1}}
    # Once to find the number of tasks, once to count.
    assert read.value == 2 * (len(rows) + 1)


def test_totals_stream_restart(spark, data_root, scratch):
    c = Corpus(spark, f"{data_root}/sf0.001")
    lines = c.dump_lines
    drop = f"{scratch}/lines"
    lines.where(F.col("line_no") % 2 == 0).write.parquet(f"{drop}/a")
    ck, out = f"{scratch}/ck", f"{scratch}/totals"

    def run():
        src = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true").parquet(drop)
        start_totals_stream(src, out, ck).awaitTermination()

    run()
    lines.where(F.col("line_no") % 2 == 1).write.parquet(f"{drop}/b")
    lines.limit(50).write.parquet(f"{drop}/c")  # lines delivered again
    run()
    got = {r.token: r.n for r in current_totals(spark, out).collect()}
    hist = folder_histograms(c.dump_files, c.dump_lines).collect()
    assert len(got) == 256
    for b, token in enumerate(sorted(got)):
        assert got[token] == sum(r.counts[b] for r in hist)


def test_dump_folder_stream_counts_each_file_once(spark, scratch):
    from pathlib import Path

    from bytefam.streaming.histograms import start_dump_dir_stream

    folder = Path(scratch) / "train"
    folder.mkdir()
    (folder / "a.bytes").write_text("00000000 41 41 42\n00000003 FF\r\n")
    ck, out = f"{scratch}/ck", f"{scratch}/hist"
    start_dump_dir_stream(spark, str(folder), out, ck).awaitTermination()
    (folder / "b.bytes").write_text("00000000 00 ?? 0a 01\n")
    start_dump_dir_stream(spark, str(folder), out, ck).awaitTermination()
    start_dump_dir_stream(spark, str(folder), out, ck).awaitTermination()  # nothing new
    got = {r.id: r.counts for r in current_histograms(spark, out).collect()}
    a = [0] * 256
    a[0x41], a[0x42], a[0xFF] = 2, 1, 1
    b = [0] * 256
    b[0x00], b[0x01] = 1, 1
    assert got == {"a": a, "b": b}


def test_stream_jobs_read_folder_tables(spark, data_root, scratch):
    from bytefam.streaming.histograms import stream_byte_totals_query, stream_extract_features_query

    c = Corpus(spark, f"{data_root}/sf0.001")
    for name in ("dump_files", "dump_lines"):
        c.table(name).repartition(3).write.parquet(f"{scratch}/tables/{name}.parquet")
    got = sorted((r.id, tuple(r.counts)) for r in stream_extract_features_query(spark, f"{scratch}/tables").collect())
    want = sorted((r.id, tuple(r.counts)) for r in folder_histograms(c.dump_files, c.dump_lines).collect())
    assert got == want
    totals = {r.token: r.n for r in stream_byte_totals_query(spark, f"{scratch}/tables").collect()}
    assert sum(totals.values()) == sum(sum(counts) for _, counts in want)
