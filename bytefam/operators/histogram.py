"""Byte histograms of hex dumps, built as one distributed plan over all samples.

Plan shape: the Parquet scan of the lines (prefix filter pushed down) → one shuffle by file and block
of line numbers, in order, so that copies of a line stand side by side → one array of 256 counts for
each batch of a file's lines → their sum per file → join with the listing. A block's lines are counted
together, so what is shuffled next is small, and a file holding a large share of all lines is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytefam.functions.batches import UNREADABLE_VALUE, line_values, without_copies
from bytefam.functions.tokens import dense_counts, is_byte_token, is_unreadable, pieces, token_of, zero_counts
from bytefam.functions.vocab import N_BYTES
from bytefam.sources.dumps import id_of_path, lines_in_blocks


def tokenize(lines: DataFrame) -> DataFrame:
    """``path, line_no, line`` → ``id, line_no, pos, token``: one row per space-separated piece."""
    return lines.select(id_of_path(F.col("path")).alias("id"), "line_no",
                        F.posexplode(pieces(F.col("line"))).alias("pos", "token"))


def keep_byte_tokens(tokens: DataFrame) -> DataFrame:
    """Keep the pieces that are exactly one of the 256 upper-case byte tokens."""
    return tokens.where(is_byte_token(F.col("token")))


def file_counts(lines: DataFrame, key: str = "path", copies: bool = False) -> DataFrame:
    """``key, counts``: the 256 byte counts of each key whose lines hold a valid token.

    With ``copies``, lines that agree in path, line_no and text count once; they are dealt out anew.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in without_copies(batches) if copies else batches:
            values, bounds = line_values(batch.column(batch.num_columns - 1))
            keys = batch.column(0).dictionary_encode()
            owner = np.repeat(keys.indices.fill_null(0).to_numpy().astype(np.int64), np.diff(bounds))
            readable = values != UNREADABLE_VALUE
            size = len(keys.dictionary)
            counts = np.bincount(owner[readable] * N_BYTES + values[readable], minlength=size * N_BYTES)
            lists = pa.ListArray.from_arrays(np.arange(0, len(counts) + 1, N_BYTES, dtype=np.int32), pa.array(counts.astype(np.int64)))
            used = pa.array(counts.reshape(size, N_BYTES).any(axis=1))
            yield pa.RecordBatch.from_arrays([keys.dictionary, lists], names=[key, "counts"]).filter(used)

    lines = lines_in_blocks(lines).select("path", "line_no", "line") if copies else lines.select(key, "line")
    parts = lines.where(F.col(key).isNotNull()).mapInArrow(count, f"`{key}` string, counts array<bigint>")
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    return parts.groupBy(key).agg(F.collect_list("counts").alias("parts")).select(
        key, F.when(F.size("parts") == 1, F.col("parts")[0]).otherwise(F.aggregate("parts", zero_counts(), add)).alias("counts"))


def token_counts(lines: DataFrame, key: str = "path") -> DataFrame:
    """``key, token, pos, n`` for every valid token that occurs in the lines of a key."""
    each = file_counts(lines, key).select(key, F.posexplode("counts").alias("pos", "n")).where("n > 0")
    return each.select(key, token_of(F.col("pos")).alias("token"), "n", "pos")


def count_tokens(lines: DataFrame) -> DataFrame:
    """``id, token, n``: occurrences of each valid token per sample; absent tokens give no row."""
    return token_counts(lines).select(id_of_path(F.col("path")).alias("id"), "token", "n")


def histograms(counts: DataFrame, key: str = "path") -> DataFrame:
    """``key, counts``: long counts spread over 256 entries in byte order, zero-filled."""
    return (counts.groupBy(key)
            .agg(F.map_from_entries(F.collect_list(F.struct("pos", "n"))).alias("m"))
            .select(key, dense_counts(F.col("m")).alias("counts")))


def byte_histogram(files: DataFrame, lines: DataFrame, copies: bool = False, counted: DataFrame | None = None) -> DataFrame:
    """``id, counts`` for every listed file; empty files and files without valid tokens get zeros.

    ``files`` is a folder listing (``id, path``) and ``lines`` its lines; with ``copies``, equal rows
    of path, line_no and line count once. ``counted`` holds the :func:`file_counts` of the lines if
    they have been counted before.
    """
    hist = file_counts(lines, copies=copies) if counted is None else counted
    return (files.select("id", "path").join(hist, "path", "left")
            .select("id", F.coalesce(F.col("counts"), zero_counts()).alias("counts")))


def histogram_long_form(histogram: DataFrame) -> DataFrame:
    """``id, pos, token, n``: 256 rows per sample, zeros included."""
    return (histogram.select("id", F.posexplode("counts").alias("pos", "n"))
            .select("id", "pos", token_of(F.col("pos")).alias("token"), "n"))


def attach_labels(manifest: DataFrame, histogram: DataFrame) -> DataFrame:
    """One row per manifest row: ``id, label, counts``.

    A repeated id repeats its row with the same counts, since counting happens per file
    before this join; unlisted files give no row.
    """
    return (manifest.select("id", "label").join(histogram.select("id", "counts"), "id", "left")
            .select("id", "label", F.coalesce(F.col("counts"), zero_counts()).alias("counts")))


def line_piece_stats(lines: DataFrame) -> DataFrame:
    """Per file: ``n_lines, n_pieces, n_valid, n_unreadable`` from per-line array sizes."""
    p = pieces(F.col("line"))
    per_line = lines.select(
        "path",
        F.size(p).alias("n_pieces"),
        F.size(F.filter(p, is_byte_token)).alias("n_valid"),
        F.size(F.filter(p, is_unreadable)).alias("n_unreadable"))
    return per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n_pieces").cast("bigint").alias("n_pieces"),
        F.sum("n_valid").cast("bigint").alias("n_valid"),
        F.sum("n_unreadable").cast("bigint").alias("n_unreadable"))


def token_drop_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed file: ``id, n_lines, n_pieces, n_valid, n_unreadable, n_other``; zeros when empty."""
    stats = line_piece_stats(lines)
    zero = F.lit(0).cast("bigint")
    out = files.select("id", "path").join(stats, "path", "left")
    cols = {c: F.coalesce(F.col(c), zero) for c in ("n_lines", "n_pieces", "n_valid", "n_unreadable")}
    return out.select(
        "id", *[v.alias(k) for k, v in cols.items()],
        (cols["n_pieces"] - cols["n_valid"] - cols["n_unreadable"]).alias("n_other"))
