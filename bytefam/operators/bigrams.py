"""Counts of adjacent byte pairs per sample, also across line ends.

Lines are dealt out by file and block of line numbers, so a very large file is spread over many
tasks. Each block is counted by itself; its counts and its first and last byte are all that meets
the other blocks of its file. A file's counts stay together in one row until single pairs are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytefam.functions.batches import UNREADABLE_VALUE, block_values, some_rows
from bytefam.sources.dumps import lines_in_blocks

#: Line numbers in a block.
BLOCK_LINES = 65_536
N_PAIRS = 65_536

_BLOCK = pa.schema([("path", pa.string()), ("block", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("pairs", pa.binary()), ("n", pa.binary())])
_FILE = pa.schema([("path", pa.string()), ("pairs", pa.list_(pa.int32())), ("n", pa.list_(pa.int64()))])


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for path, block, values in block_values(batches):
            readable = values != UNREADABLE_VALUE
            pairs = values[:-1].astype(np.int32) * 256 + values[1:]
            n = np.bincount(pairs[readable[:-1] & readable[1:]])
            held = np.flatnonzero(n)
            yield path, block, int(values[0]), int(values[-1]), held.astype(np.uint16).tobytes(), n[held].astype(np.uint32).tobytes()

    return some_rows(rows(), _BLOCK)


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of each file from those of its blocks, which come in order, and the pairs between them."""
    def rows() -> Iterator[tuple]:
        own, before, n = None, UNREADABLE_VALUE, np.zeros(N_PAIRS, np.int64)
        for batch in batches:
            for path, _, first, last, pairs, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path != own:
                    if n.any():
                        held = np.flatnonzero(n)
                        yield own, held.astype(np.int32), n[held]
                    own, before, n = path, UNREADABLE_VALUE, np.zeros(N_PAIRS, np.int64)
                n[np.frombuffer(pairs, np.uint16)] += np.frombuffer(counts, np.uint32)
                if before != UNREADABLE_VALUE and first != UNREADABLE_VALUE:
                    n[before * 256 + first] += 1
                before = last
        if n.any():
            held = np.flatnonzero(n)
            yield own, held.astype(np.int32), n[held]

    return some_rows(rows(), _FILE)


def file_pairs(lines: DataFrame) -> DataFrame:
    """``path, pairs, n``: the byte pairs of each file that has any, as numbers in order, and how often each occurs.

    ``lines`` has path, line_no and line; copies of a line count once.
    """
    blocks = lines_in_blocks(lines, BLOCK_LINES).mapInArrow(_count_blocks, "path string, block long, first int, last int, pairs binary, n binary")
    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(_add_blocks, "path string, pairs array<int>, n array<bigint>")


def pair_text(pair: Column) -> Column:
    """Four hex digits of a pair's number."""
    return F.lpad(F.hex(pair), 4, "0")


def single_pairs(files: DataFrame, key: str = "path") -> DataFrame:
    """``key, pair, n``: one row for each pair of :func:`file_pairs`; ``pair`` is four hex digits."""
    return files.select(key, F.inline(F.arrays_zip("pairs", "n"))).select(key, pair_text(F.col("pairs")).alias("pair"), "n")


def byte_pair_counts(lines: DataFrame) -> DataFrame:
    """``path, pair, n`` for the byte pairs of each file; ``pair`` is four hex digits.

    ``lines`` has path, line_no and line; copies of a line count once.
    """
    return single_pairs(file_pairs(lines))


def _n_log_n(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(n)).otherwise(0.0)


def pair_gains(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pair, n_rows, gain``: how much a pair's presence in a sample tells about its label, in bits.

    ``rows`` has id and label, one row for each sample that counts, repeated ids included; ``pairs``
    has id and pair. Only labels that a pair occurs with are looked at: for all others the rows
    without the pair are simply all rows of the label. The gain is rounded to six decimals.
    """
    held = pairs.groupBy("id").agg(F.collect_set(F.conv("pair", 16, 10).cast("int")).alias("pairs"))
    return file_pair_gains(rows, held)


def file_pair_gains(rows: DataFrame, files: DataFrame) -> DataFrame:
    """:func:`pair_gains` from one row for each file: id and pairs, an array of numbers.

    Files meet their labels as whole rows, so only sums for each pair and label are shuffled one by one.
    """
    labels = rows.groupBy("label").agg(F.count(F.lit(1)).alias("of_label"))
    total, within = labels.agg(F.sum("of_label"), F.sum(_n_log_n(F.col("of_label")))).first()
    if not total:
        return rows.sparkSession.createDataFrame([], "pair string, n_rows bigint, gain double")
    weights = rows.groupBy("id", "label").agg(F.count(F.lit(1)).alias("n"))
    single = files.select("id", "pairs").join(weights, "id").select("label", "n", F.explode("pairs").alias("pair"))
    held = single.groupBy("pair", "label").agg(F.sum("n").alias("n")).join(labels, "label")
    rest = F.col("of_label") - F.col("n")
    each = held.groupBy("pair").agg(
        F.sum("n").alias("n_rows"), F.sum(_n_log_n(F.col("n"))).alias("inside"),
        F.sum(_n_log_n(rest) - _n_log_n(F.col("of_label"))).alias("outside"))
    # Entropy times rows of a group is n*log2(n) less the sum of the same over its labels.
    all_rows = _n_log_n(F.lit(float(total))) - within
    having = _n_log_n(F.col("n_rows")) - F.col("inside")
    lacking = _n_log_n(total - F.col("n_rows")) - (within + F.col("outside"))
    gain = F.round(F.greatest(F.lit(0.0), all_rows - having - lacking) / total, 6)
    return each.select(pair_text(F.col("pair")).alias("pair"), "n_rows", gain.alias("gain"))


def pair_vectors(rows: DataFrame, files: DataFrame, chosen: DataFrame) -> DataFrame:
    """``id, label, frequencies`` for each of ``rows``: the share of each chosen pair among all pairs of its file.

    ``files`` has id, pairs and n as in :func:`file_pairs`; ``chosen`` has pair and place (from 0,
    without gaps). A file without pairs gets zeros.
    """
    places = {int(r.pair, 16): r.place for r in chosen.select("pair", "place").collect()}
    size = max(1, len(places))
    place = np.full(N_PAIRS, -1)
    place[list(places)] = list(places.values())

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
            total = np.bincount(owner, n, batch.num_rows)
            at = np.flatnonzero(place[pairs] >= 0)
            found = np.zeros((batch.num_rows, size))
            found[owner[at], place[pairs[at]]] = n[at] / total[owner[at]]
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, size, dtype=np.int32), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "frequencies"])

    shares = files.select("id", "pairs", "n").mapInArrow(share, "id string, frequencies array<double>")
    return rows.select("id", "label").join(shares, "id", "left").select("id", "label", F.coalesce("frequencies", F.array_repeat(F.lit(0.0), size)).alias("frequencies"))
