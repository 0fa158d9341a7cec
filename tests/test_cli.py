"""The command-line jobs over files on disk."""

from pathlib import Path

from pyspark.sql import functions as F

from bytefam.cli import classify, extract
from bytefam.sources.feature_csv import HEADER


def write_corpus(root: Path):
    """Made-up dump files and manifest, with a BOM, quoted ids, CRLF lines and an empty file."""
    dumps = root / "train"
    dumps.mkdir()
    (dumps / "aID1.bytes").write_text("00401000 41 41 42 ??\n00401004 FF 00 0a\n")
    (dumps / "b2.bytes").write_text("00401000 41 42 43 44\r\n00401004 45\r\n")
    (dumps / "empty.bytes").write_text("")
    (dumps / "unlisted.bytes").write_text("00401000 01\n")
    (root / "trainLabels.csv").write_text('﻿"Id","Class"\n"aID1",3\nb2,1\n\nempty,9\n"aID1",3\n', encoding="utf-8")


def test_extract_from_files(spark, tmp_path):
    write_corpus(tmp_path)
    rows = extract(spark, str(tmp_path / "trainLabels.csv"), str(tmp_path / "train"), str(tmp_path / "out"))
    got = sorted((r.id, r.label, tuple(r.counts)) for r in rows.collect())
    a = [0] * 256
    a[0x41], a[0x42], a[0xFF], a[0x00] = 2, 1, 1, 1
    b = [0] * 256
    for x in (0x41, 0x42, 0x43, 0x44, 0x45):
        b[x] = 1
    assert got == sorted([("aID1", "3", tuple(a)), ("aID1", "3", tuple(a)), ("b2", "1", tuple(b)),
                          ("empty", "9", (0,) * 256)])
    text = spark.read.text(str(tmp_path / "out" / "hex_file_token_count_feature.csv"))
    assert text.where(F.col("value") == HEADER).count() >= 1
    assert text.where(F.col("value") != HEADER).count() == 4
    svm = spark.read.text(str(tmp_path / "out" / "hex_file_token_count_feature.svm.txt")).collect()
    assert len(svm) == 4 and all(len(r.value.split(" ")) == 257 for r in svm)


def test_classify_from_written_csv(spark, tmp_path):
    lines = [HEADER]
    for i in range(60):
        label = 1 + i % 2
        counts = [(50 if (b % 2) == (label - 1) else 1) for b in range(256)]
        lines.append(",".join([f"s{i}", str(label), *map(str, counts)]))
    path = tmp_path / "features.csv"
    path.write_text("\n".join(lines) + "\n")
    result = classify(spark, str(path), "Normalizer", num_trees=5)
    r = result.score.first()
    assert r.n_test > 0 and r.n_correct == r.n_test


def test_hand_checked_dumps(spark, tmp_path):
    """Made-up dumps whose counts were worked out by hand."""
    dumps = tmp_path / "train"
    dumps.mkdir()
    (dumps / "s1.bytes").write_bytes(b"00401000 00 FF 0A 00 ?? ??\r\n00401010 FF 00\r\n")
    (dumps / "s2.bytes").write_bytes(b"00401000 ff 0a 0A  1B\t1B 7\n")
    (dumps / "s3.bytes").write_bytes(b"00401000 ?? ??\n")
    (dumps / "s4.bytes").write_bytes(b"")
    (dumps / "aIDb.bytes").write_bytes(b"10 10 C3\n")
    (dumps / "extra.bytes").write_bytes(b"00401000 01\n")
    (tmp_path / "labels.csv").write_text("Id,Class\ns1,1\ns2,2\n\ns3,2\ns4,9\naIDb,3\n")
    rows = extract(spark, str(tmp_path / "labels.csv"), str(dumps), str(tmp_path / "out")).collect()
    got = {r.id: {i: c for i, c in enumerate(r.counts) if c} for r in rows}
    assert got == {"s1": {0x00: 3, 0x0A: 1, 0xFF: 2}, "s2": {0x0A: 1}, "s3": {}, "s4": {}, "aIDb": {0x10: 2, 0xC3: 1}}
    svm = [r.value for r in spark.read.text(str(tmp_path / "out" / "hex_file_token_count_feature.svm.txt")).collect()]
    s1 = [v for v in svm if v.startswith("1 ")]
    assert len(s1) == 1 and s1[0].startswith("1 1:3 2:0 3:0 4:0 5:0 6:0 7:0 8:0 9:0 10:0 11:1 12:0 ")
    assert s1[0].endswith(" 255:0 256:2")


def test_manifest_id_with_leading_underscore_fails(spark, tmp_path):
    import pytest

    dumps = tmp_path / "train"
    dumps.mkdir()
    (dumps / "_u.bytes").write_bytes(b"00401000 01\n")
    (tmp_path / "labels.csv").write_text("_u,1\n")
    with pytest.raises(ValueError, match="missing dump files"):
        extract(spark, str(tmp_path / "labels.csv"), str(dumps), str(tmp_path / "out"))
