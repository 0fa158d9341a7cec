"""Byte histograms against a brute-force count, on a made-up dump with duplicates and skew."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from bytefam.functions.vocab import VOCAB
from bytefam.operators.histogram import attach_labels, byte_histogram, histogram_long_form, token_drop_report
from bytefam.sources.dumps import distinct_lines, folder_files


T0 = dt.datetime(2026, 1, 2)


def make_dump(seed=7):
    """Made-up dump files: one large file, copies of lines, an empty file, CRLF and lower case."""
    rnd = random.Random(seed)
    files, lines = [], []
    sizes = {"BIGone": 3000, "s1": 40, "s2": 40, "crlf": 20, "lower": 20, "empty": 0, "junk": 10}
    for sid, n in sizes.items():
        path = f"train/{sid}.bytes"
        files.append((path, "train", f"{sid}.bytes", n * 60, T0, T0))
        for k in range(n):
            toks = [rnd.choice(VOCAB) for _ in range(16)]
            if sid == "junk":
                toks = ["??"] * 16
            line = f"{k * 16:08X} " + " ".join(toks)
            if sid == "crlf":
                line += "\r"
            if sid == "lower":
                line = line.lower()
            lines.append((path, k, line))
    lines += [l for l in lines if l[1] % 7 == 0]  # rows delivered twice
    rnd.shuffle(lines)
    return files, lines


def brute_force(lines):
    seen = {(p, k): l for p, k, l in lines}
    out = {}
    for (p, _), l in seen.items():
        sid = p.split("/")[1][:-6]
        l = l[:-1] if l.endswith("\r") else l
        c = out.setdefault(sid, Counter())
        for t in l.split(" "):
            if t in VOCAB:
                c[int(t, 16)] += 1
    return {sid: [c[i] for i in range(256)] for sid, c in out.items()}


def frames(spark):
    files, lines = make_dump()
    f = spark.createDataFrame(files, "path string, dir string, file_name string, size_bytes bigint, modified_at timestamp, listed_at timestamp")
    l = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    return f, l, lines


def test_histogram_matches_brute_force(spark):
    f, l, raw = frames(spark)
    got = {r.id: r.counts for r in byte_histogram(folder_files(f), distinct_lines(l)).collect()}
    want = brute_force(raw)
    assert set(got) == {"BIGone", "s1", "s2", "crlf", "lower", "empty", "junk"}
    for sid, counts in got.items():
        assert counts == want.get(sid, [0] * 256), sid
    assert sum(got["junk"]) == 0 and sum(got["empty"]) == 0
    assert 0 < sum(got["lower"]) < 20 * 16  # digit-only tokens survive lower case


def test_long_form_has_256_rows_per_sample(spark):
    f, l, _ = frames(spark)
    long = histogram_long_form(byte_histogram(folder_files(f), distinct_lines(l)))
    assert long.count() == 7 * 256
    assert long.where("token = 'FF' and pos = 255").count() == 7


def test_attach_labels_repeats_rows_without_doubling(spark):
    f, l, _ = frames(spark)
    hist = byte_histogram(folder_files(f), distinct_lines(l))
    manifest = spark.createDataFrame([("s1", "2"), ("s1", "2"), ("nofile", "3")], "id string, label string")
    rows = attach_labels(manifest, hist).collect()
    s1 = [r.counts for r in rows if r.id == "s1"]
    assert len(s1) == 2 and s1[0] == s1[1] and sum(s1[0]) == 40 * 16
    assert [r.counts for r in rows if r.id == "nofile"] == [[0] * 256]


def test_drop_report_adds_up(spark):
    f, l, _ = frames(spark)
    rep = {r.id: r for r in token_drop_report(folder_files(f), distinct_lines(l)).collect()}
    assert rep["s1"].n_lines == 40 and rep["s1"].n_pieces == 40 * 17 and rep["s1"].n_valid == 40 * 16
    assert rep["junk"].n_unreadable == 160 and rep["junk"].n_valid == 0
    assert rep["empty"].n_lines == 0 and rep["empty"].n_other == 0
    for r in rep.values():
        assert r.n_pieces == r.n_valid + r.n_unreadable + r.n_other


def test_entropy_matches_python(spark):
    import math

    from bytefam.operators.reports import byte_entropy

    f, l, raw = frames(spark)
    got = {r.id: r for r in byte_entropy(byte_histogram(folder_files(f), distinct_lines(l))).collect()}
    for sid, counts in brute_force(raw).items():
        total = sum(counts)
        want = -sum(c / total * math.log2(c / total) for c in counts if c) if total else None
        assert got[sid].n_bytes == total
        assert (got[sid].entropy is None and want is None) or abs(got[sid].entropy - want) < 1e-9
    assert got["empty"].entropy is None and got["BIGone"].entropy > 7.5


def test_batches_of_lines_follow_the_token_rule():
    import random

    import pyarrow as pa

    from bytefam.functions.batches import UNREADABLE_VALUE, line_values

    # Made-up lines, many of them malformed.
    rnd = random.Random(3)
    lines = ["".join(rnd.choice("A09F  ?\rgaé") for _ in range(rnd.randrange(14))) for _ in range(5000)] + [None, "", "A", "B", "AB\r", "AB\r\r"]
    values, bounds = line_values(pa.array(lines)[2:])
    for k, line in enumerate(lines[2:]):
        text = (line or "").removesuffix("\r")
        want = [UNREADABLE_VALUE if t == "??" else int(t, 16) for t in text.split(" ") if t == "??" or len(t) == 2 and set(t) <= set("0123456789ABCDEF")]
        assert values[bounds[k] : bounds[k + 1]].tolist() == want


def test_copies_count_once_and_a_file_stays_in_few_tasks(spark):
    from pyspark.sql import functions as F

    from bytefam.operators.histogram import file_counts
    from bytefam.sources.dumps import lines_in_blocks

    # Made-up dump lines: 40 files, each line delivered twice, one file over several blocks.
    rows = [(f"train/{i}.bytes", k, f"00000000 {i:02X} FF ??") for i in range(40) for k in range(50)]
    rows += [("train/0.bytes", 5000 * k, "00000000 AA") for k in range(1, 4)]
    lines = spark.createDataFrame(rows * 2, "path string, line_no bigint, line string")
    found = {r.path: r.counts for r in file_counts(lines, copies=True).collect()}
    assert len(found) == 40 and all(c[255] == 50 and c[i] == 50 for i, c in ((i, found[f"train/{i}.bytes"]) for i in range(40)))
    assert found["train/0.bytes"][0xAA] == 3
    tasks = lines_in_blocks(lines).select("path", F.spark_partition_id().alias("task")).distinct().groupBy("path").agg(F.count("task").alias("n"))
    assert tasks.where("path <> 'train/0.bytes'").agg(F.max("n")).first()[0] == 1


def test_more_lines_give_more_tasks_not_larger_ones(spark, monkeypatch):
    from bytefam.sources import dumps

    monkeypatch.setattr(dumps, "TASK_LINES", 100)
    lines = spark.range(5000).selectExpr("concat('train/', id % 500, '.bytes') AS path", "id AS line_no", "'00' AS line")
    assert dumps.lines_in_blocks(lines).rdd.getNumPartitions() == 50


def test_shares_and_entropy_take_time_in_proportion_to_the_counts(spark):
    import time

    from bytefam.operators import reports
    from bytefam.streaming import scoring

    row = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(30_000)), lambda n: F.pmod(n + F.col("id"), F.lit(2))).alias("counts"))
    began = time.monotonic()
    for shares in (reports.frequencies, scoring.frequencies):
        assert row.select(F.array_max(shares(F.col("counts")))).first()[0] == 1 / 15_000
    assert abs(row.select(reports.entropy_of(F.col("counts"))).first()[0] - 13.872674880) < 1e-6
    # Adding up all counts again for each of them takes minutes.
    assert time.monotonic() - began < 20
