"""Hex dumps: the listing of dump files and the text lines they hold.

A dump file is ``<folder>/<id>.bytes``. Its lines arrive unordered, and a line may be
delivered more than once; copies share ``path`` and ``line_no`` and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytefam.functions.tokens import strip_cr

TRAIN = "train"
SUBTRAIN = "subtrain"

#: Line numbers in a block, and lines that one task sorts.
BLOCK_LINES, TASK_LINES = 4096, 250_000

_UNSAFE_ID = r"(^[_.])|[/\\*?\[\]{}]"


def id_of_file_name(file_name: Column) -> Column:
    """The sample id: the file name without ``.bytes``."""
    return F.regexp_replace(file_name, r"\.bytes\z", "")


def id_of_path(path: Column) -> Column:
    return id_of_file_name(F.substring_index(path, "/", -1))


def folder_files(files: DataFrame, folder: str | None = TRAIN) -> DataFrame:
    """The listing of one folder (all folders when ``folder`` is None), with the sample id."""
    if folder is not None:
        files = files.where(F.col("dir") == folder)
    return files.select(id_of_file_name(F.col("file_name")).alias("id"), "path", "dir",
                        "file_name", "size_bytes", "modified_at", "listed_at")


def folder_lines(lines: DataFrame, folder: str | None = TRAIN) -> DataFrame:
    """Lines of one folder's files; the prefix test on ``path`` reaches the Parquet scan."""
    return lines if folder is None else lines.where(F.col("path").startswith(f"{folder}/"))


def deal_blocks(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``path, block, line_no, line``, dealt out by file and block of line numbers.

    A task holds few files and most of their lines, and a very large file is spread over many tasks.
    The lines are counted first: with more of them there are more tasks, not larger ones.
    """
    block = F.floor(F.col("line_no") / block_lines).alias("block")
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, lines.count() // TASK_LINES)
    return lines.select("path", block, "line_no", "line").repartition(tasks, "path", "block")


def lines_in_blocks(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """:func:`deal_blocks` in file order, copies of a line side by side."""
    return deal_blocks(lines, block_lines).sortWithinPartitions("path", "line_no", "line")


def distinct_lines(lines: DataFrame, folder: str | None = TRAIN) -> DataFrame:
    """Lines of one folder's files, each ``(path, line_no)`` once, with one trailing CR removed.

    Rows that share ``(path, line_no)`` are whole copies, so a hash ``distinct`` over all columns
    drops them without the sort that keeping a first value would need.
    """
    return (deal_blocks(folder_lines(lines, folder)).distinct()
            .select("path", "line_no", strip_cr(F.col("line")).alias("line")))


def lines_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of the listed files only."""
    return lines.join(files.select("path"), "path", "left_semi")


def missing_files(ids: DataFrame, files: DataFrame, folder: str = TRAIN) -> DataFrame:
    """Ids (column ``id``) without a file ``<folder>/<id>.bytes`` in the listing."""
    listed = folder_files(files, folder).select("id")
    return ids.select("id").distinct().join(listed, "id", "left_anti")


def check_files_exist(ids: DataFrame, files: DataFrame, folder: str = TRAIN, show: int = 10) -> None:
    """Raise ``ValueError`` naming up to ``show`` listed ids that have no dump file."""
    bad = [r.id for r in missing_files(ids, files, folder).limit(show).collect()]
    if bad:
        names = ", ".join(f"{folder}/{i}.bytes" for i in bad)
        raise ValueError(f"missing dump files: {names}")


def read_dump_dir(spark: SparkSession, dump_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Dump files on disk as ``path, line_no, line`` (path relative to the folder's parent).

    With ``ids``, only ``<dump_dir>/<id>.bytes`` are opened and a missing one is an error.
    Ids that Spark's file listing would skip or expand are rejected up front.
    """
    import re

    folder = dump_dir.rstrip("/")
    if ids is None:
        df = spark.read.option("pathGlobFilter", "*.bytes").text(folder)
    else:
        unsafe = [i for i in ids if re.search(_UNSAFE_ID, i)]
        if unsafe:
            raise ValueError(f"ids that cannot name a readable file: {unsafe[:10]}")
        df = spark.read.text([f"{folder}/{i}.bytes" for i in ids])
    name = folder.rsplit("/", 1)[-1]
    return df.select(F.concat(F.lit(f"{name}/"), F.col("_metadata.file_name")).alias("path"),
                     F.monotonically_increasing_id().alias("line_no"),
                     F.col("value").alias("line"))
