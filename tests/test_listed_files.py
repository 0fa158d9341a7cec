"""Dump files on disk are looked up and read by name."""

import os

import pytest

from bytefam.cli import extract
from bytefam.sources.listed_files import look_up_dumps, read_listed_dumps

# Made up: all kinds of line ends, an empty file, one without a last line end, long and empty lines.
FILES = {"a": b"00 01\nFF\r\n\r\n??\rAB\n", "b": b"", "c": b"41" * 500 + b"\n\n7F", "dID": b"\xff 00\n" * 40, "unlisted": b"01\n"}


@pytest.fixture
def dumps(tmp_path):
    folder = tmp_path / "train"
    folder.mkdir()
    for name, data in FILES.items():
        (folder / f"{name}.bytes").write_bytes(data)
    # Opening this one fails, so a job that opens unlisted files fails too.
    os.symlink(folder / "nowhere", folder / "broken.bytes")
    return str(folder)


@pytest.mark.parametrize("range_bytes", [1 << 20, 7, 1])
def test_lines_equal_sparks_own_reading_for_any_range(spark, dumps, range_bytes):
    ids = spark.createDataFrame([(i,) for i in ("a", "b", "c", "dID", "a", "none", "../train/a", "_a")], "id string")
    files = look_up_dumps(ids, dumps)
    assert {r.path: r.size_bytes for r in files.collect()} == {f"train/{n}.bytes": len(d) for n, d in FILES.items() if n != "unlisted"}
    found = {}
    for r in sorted(read_listed_dumps(files, dumps, range_bytes).collect(), key=lambda r: r.line_no):
        found.setdefault(r.path, []).append(r.line)
    assert len(found) == 3
    for path, lines in found.items():
        assert lines == [r.value for r in spark.read.text(f"{dumps}/{path.split('/')[1]}").collect()]


def test_missing_files_are_named_before_any_is_read(spark, dumps, tmp_path):
    (tmp_path / "labels.csv").write_text("a,1\ngone,2\nb,3\n")
    with pytest.raises(ValueError, match="missing dump files: train/gone.bytes"):
        extract(spark, str(tmp_path / "labels.csv"), dumps, str(tmp_path / "out"))


def test_an_address_with_a_scheme_is_read_too(spark, dumps):
    files = look_up_dumps(spark.createDataFrame([("a",)], "id string"), f"file://{dumps}/")
    assert read_listed_dumps(files, f"file://{dumps}/").count() == 5
