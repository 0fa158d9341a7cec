"""Dump files looked up and read by name, on the executors.

A folder scan opens every file it finds and skips empty ones. Here the sample ids say which files
are looked at: each is looked up by name, so empty files are seen, no other file is opened, and the
list of ids never leaves the executors. Large files are read in byte ranges, each by its own task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a file that one task reads at a time.
RANGE_BYTES = 32 << 20
#: Names that would lead out of the folder or that folder scans take for hidden files.
NO_FILE_NAME = r"^[_.]|[/\\]"

LISTING = "path string, dir string, file_name string, size_bytes bigint, modified_at timestamp"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (a local path or any address that Arrow knows) and its path there."""
    for ours, theirs in (("s3a://", "s3://"), ("s3n://", "s3://"), ("file:/", "/")):
        if folder.startswith(ours):
            folder = theirs + folder.removeprefix(ours).lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def look_up_dumps(ids: DataFrame, dump_dir: str) -> DataFrame:
    """The listing of ``<dump_dir>/<id>.bytes`` for each distinct id of ``ids``; files that don't exist are left out.

    Returns path (``<folder name>/<file name>``), dir, file_name, size_bytes, modified_at and listed_at.
    """
    folder = dump_dir.rstrip("/")
    name = folder.rsplit("/", 1)[-1]
    wanted = ids.select("id").distinct().where(~F.col("id").rlike(NO_FILE_NAME)).select(F.concat("id", F.lit(".bytes")).alias("file_name"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for batch in batches:
            names = batch.column(0).to_pylist()
            found = [(n, i) for n, i in zip(names, system.get_file_info([f"{base}/{n}" for n in names]), strict=True) if i.type == fs.FileType.File]
            yield pa.record_batch({
                "path": pa.array([f"{name}/{n}" for n, _ in found], pa.string()), "dir": pa.array([name] * len(found), pa.string()),
                "file_name": pa.array([n for n, _ in found], pa.string()), "size_bytes": pa.array([i.size for _, i in found], pa.int64()),
                "modified_at": pa.array([i.mtime for _, i in found], pa.timestamp("us", tz="UTC"))})

    return wanted.mapInArrow(look, LISTING).withColumn("listed_at", F.current_timestamp())


def lines_in_range(file, start: int, end: int) -> tuple[list[bytes], list[int]]:
    """The lines that start in a byte range of a file, and where each starts.

    A line ends at a line feed, a carriage return or both, as in Spark's own text reader; ranges
    are cut at line feeds only.
    """
    file.seek(max(0, start - 1))
    data = file.read(end - max(0, start - 1))
    if start:
        # The range begins after the first line feed, counting one right before it.
        skipped = data.find(b"\n") + 1
        if not skipped:
            return [], []
        data, start = data[skipped:], start - 1 + skipped
    while data and not data.endswith(b"\n") and (more := file.read(1 << 16)):
        stop = more.find(b"\n") + 1
        data += more[:stop] if stop else more
    lines = data.splitlines(keepends=True)
    places, at = [], start
    for line in lines:
        places.append(at)
        at += len(line)
    return [line.rstrip(b"\r\n") for line in lines], places


def read_listed_dumps(listing: DataFrame, dump_dir: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The lines of the listed files: path, line_no (the byte at which the line starts) and line."""
    folder = dump_dir.rstrip("/")
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint")))
    ranges = listing.where("size_bytes > 0").select("path", "file_name", start.alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for batch in batches:
            for path, name, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with system.open_input_file(f"{base}/{name}") as file:
                    lines, places = lines_in_range(file, at, at + range_bytes)
                text = pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())
                yield pa.record_batch({"path": pa.array([path] * len(lines), pa.string()), "line_no": pa.array(places, pa.int64()), "line": text})

    return ranges.repartition("path", "start").mapInArrow(read, "path string, line_no bigint, line string")
