"""The byte sequence of each dump file, in blocks that know their place and what follows them.

A file's sequence is its readable bytes and ``??`` in file order, over all lines. It is held as text
with three characters for each position, a space and the token, so that patterns, cuts and counts
are plain string functions. Blocks hold the lines of a range of line numbers; a very large file is
spread over many tasks, and only a few bytes of each block meet the file's other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bytefam.functions.batches import UNREADABLE_VALUE, block_values, some_rows
from bytefam.functions.tokens import is_byte_token, is_unreadable, pieces, strip_cr
from bytefam.session import ensure_checkpoint_dir
from bytefam.sources.dumps import lines_in_blocks

#: Line numbers in a block.
BLOCK_LINES = 256
#: Line numbers in a block whose values are counted as numbers.
LARGE_BLOCK_LINES = 65_536
#: Characters for each position of a sequence.
WIDTH = 3

#: Known signatures; ``*`` stands for any one byte, readable or not.
SIGNATURES = {
    "embedded_exe": "4D 5A",
    "timing_check": "0F 31",
    "self_locate": "E8 00 00 00 00",
    "nop_run": "90 90 90 90",
    "push_call": "68 * * * * E8",
}


def sequence_text(line: Column) -> Column:
    """The readable bytes and ``??`` of a line, each after a space."""
    known = F.filter(pieces(strip_cr(line)), lambda t: is_byte_token(t) | is_unreadable(t))
    return F.array_join(F.transform(known, lambda t: F.concat(F.lit(" "), t)), "")


def sequence_blocks(lines: DataFrame, ahead: int, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``path, block, start, lines, text, after`` for each block that holds anything.

    ``start`` counts the positions before the block, ``lines`` has line_no and text of its lines in
    order, ``text`` is all of them and ``after`` the next ``ahead`` positions of the file. Copies of
    a line count once. Both halves of the plan start from the same shuffle of the lines.
    """
    block = F.floor(F.col("line_no") / block_lines).alias("block")
    dealt = lines.select("path", block, "line_no", "line").repartition("path", "block").distinct()
    texts = dealt.select("path", "block", "line_no", sequence_text(F.col("line")).alias("text")).where("text <> ''")
    blocks = texts.groupBy("path", "block").agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("lines"))
    blocks = blocks.withColumn("text", F.array_join(F.col("lines.text"), ""))

    # Each later block holds at least one position, so `ahead` blocks are enough.
    in_file = Window.partitionBy("path").orderBy("block")
    later, before = in_file.rowsBetween(1, max(1, ahead)), in_file.rowsBetween(Window.unboundedPreceding, -1)
    heads = blocks.select("path", "block", F.substring("text", 1, WIDTH * ahead).alias("head"), (F.length("text") / WIDTH).cast("bigint").alias("size"))
    places = heads.select(
        "path", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"),
        F.substring(F.array_join(F.collect_list("head").over(later), ""), 1, WIDTH * ahead).alias("after"))
    return blocks.join(places, ["path", "block"]).select("path", "block", "start", "lines", "text", "after")


def signature_pattern(signature: str) -> tuple[str, int]:
    """A regular expression that finds a signature at every place, overlapping ones too, and its length."""
    tokens = signature.split(" ")
    for t in tokens:
        if t != "*" and not (len(t) == 2 and set(t) <= set("0123456789ABCDEF")):
            raise ValueError(f"a signature is made of two-digit upper-case bytes and *, got {signature!r}")
    return "(?=" + "".join(" .." if t == "*" else f" {t}" for t in tokens) + ")", len(tokens)


def first_line(lines: Column, place: Column) -> Column:
    """The line_no of the line that holds the character ``place`` (from 0) of a block's text."""
    at = lambda line_no, end: F.struct(line_no.cast("bigint").alias("line_no"), end.cast("bigint").alias("end"))
    step = lambda found, line: F.when(found.end > place, found).otherwise(at(line.line_no, found.end + F.length(line.text)))
    return F.aggregate(lines, at(F.lit(None), F.lit(0)), step, lambda found: found.line_no)


def scan_signatures(lines: DataFrame, signatures: Mapping[str, str] = SIGNATURES, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``path, signature, n, first_line_no`` for each file and signature with a match.

    A signature matches wherever its bytes follow each other in the file, across any number of
    lines; overlapping matches all count. ``first_line_no`` is where the earliest match begins.
    """
    patterns = {name: signature_pattern(s) for name, s in signatures.items()}
    blocks = sequence_blocks(lines, max(size for _, size in patterns.values()) - 1, block_lines)

    def search(name: str) -> Column:
        pattern, size = patterns[name]
        # With one position less than the signature behind the block, every match begins inside it.
        text = F.concat("text", F.substring("after", 1, WIDTH * (size - 1)))
        return F.struct(F.lit(name).alias("signature"), F.regexp_count(text, F.lit(pattern)).cast("bigint").alias("n"), F.regexp_instr(text, F.lit(pattern)).alias("place"))

    found = blocks.select("path", "lines", F.explode(F.array(*map(search, patterns))).alias("found")).where("found.n > 0")
    each = found.select("path", "found.signature", "found.n", first_line(F.col("lines"), F.col("found.place") - 1).alias("line_no"))
    return each.groupBy("path", "signature").agg(F.sum("n").alias("n"), F.min("line_no").alias("first_line_no"))


def entropy_of(counts: Column) -> Column:
    """Shannon entropy in bits of an array of positive counts; null for an empty one."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    terms = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n * F.log2(n))
    return F.when(F.size(counts) > 0, F.greatest(F.lit(0.0), F.log2(total) - terms / total))


_VALUES = pa.schema([("path", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("data", pa.binary())])
_RUN = pa.schema([("path", pa.string()), ("cell", pa.int64()), ("kind", pa.string()), ("counts", pa.binary())])
_REGION = pa.schema([("path", pa.string()), ("cell", pa.int64()), ("kind", pa.string()), ("counts", pa.list_(pa.int64()))])


def _values_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return some_rows(((path, block, len(v), v.astype(np.int16).tobytes()) for path, block, v in block_values(batches)), _VALUES)


def kinds_of(counts: np.ndarray, packed_bits: float) -> np.ndarray:
    """The kind of each cell from a row with the counts of its 256 byte values and of ``??``."""
    n = counts[:, :UNREADABLE_VALUE].astype(float)
    readable = n.sum(axis=1)
    terms = (n * np.log2(np.maximum(n, 1))).sum(axis=1)
    bits = np.log2(np.maximum(readable, 1)) - terms / np.maximum(readable, 1)
    packed = (readable > 0) & (bits >= packed_bits)
    return np.where(2 * counts[:, UNREADABLE_VALUE] > counts.sum(axis=1), "unreadable", np.where(packed, "packed", "plain"))


def map_regions(lines: DataFrame, size: int = 256, packed_bits: float = 6.8, block_lines: int = LARGE_BLOCK_LINES) -> DataFrame:
    """``path, start, length, kind, entropy``: each file as plain, packed and unreadable regions.

    A file's sequence is cut into cells of ``size`` positions; a shorter rest joins the cell before
    it. A cell is unreadable if more than half of it is ``??``, else packed if its readable bytes
    have an entropy of at least ``packed_bits``, else plain. Neighbouring cells of one kind form a
    region; ``entropy`` is that of all its readable bytes, null without any. Each block is mapped by
    itself; only the counts of its runs of cells meet the file's other blocks.
    """
    width = UNREADABLE_VALUE + 1

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of whole cells of one kind, and cells that go on in another block, without a kind."""
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path, start, positions, data in zip(*batch.columns, strict=True):
                    path, start, positions, values = path.as_py(), start.as_py(), positions.as_py(), np.frombuffer(data.as_buffer(), np.int16)
                    last, end = max(positions // size - 1, 0), start + len(values)
                    cell = np.minimum(np.arange(start, end) // size, last)
                    low, n = int(cell[0]), int(cell[-1] - cell[0]) + 1
                    counts = np.bincount((cell - low) * width + values, minlength=n * width).reshape(n, width)
                    kind, whole = kinds_of(counts, packed_bits), np.ones(n, bool)
                    whole[0] = start == low * size
                    whole[-1] &= end == (positions if low + n - 1 == last else (low + n) * size)
                    new = np.flatnonzero(np.append(True, (kind[1:] != kind[:-1]) | ~whole[1:] | ~whole[:-1]))
                    for k, run in zip(new.tolist(), np.add.reduceat(counts, new, axis=0), strict=True):
                        yield path, low + k, str(kind[k]) if whole[k] else None, run.tobytes()

        return some_rows(rows(), _RUN)

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Regions from the runs of each file in order; parts of one cell are added up first."""
        def whole() -> Iterator[tuple]:
            part = None
            for batch in batches:
                for path, cell, kind, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    counts = np.frombuffer(data, np.int64)
                    if part and kind is None and part[:2] == (path, cell):
                        part = path, cell, part[2] + counts
                        continue
                    if part:
                        yield *part[:2], str(kinds_of(part[2][None], packed_bits)[0]), part[2]
                    part = (path, cell, counts) if kind is None else None
                    if kind is not None:
                        yield path, cell, kind, counts
            if part:
                yield *part[:2], str(kinds_of(part[2][None], packed_bits)[0]), part[2]

        def rows() -> Iterator[tuple]:
            region = None
            for path, cell, kind, counts in whole():
                if region and region[0] == path and region[2] == kind:
                    region = *region[:3], region[3] + counts
                    continue
                if region:
                    yield region
                region = path, cell, kind, counts
            if region:
                yield region

        return some_rows(rows(), _REGION)

    ensure_checkpoint_dir(lines.sparkSession)
    blocks = lines_in_blocks(lines, block_lines).mapInArrow(_values_of_blocks, "path string, block long, size long, data binary").checkpoint()
    in_file = Window.partitionBy("path")
    before = in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.select("path", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"), F.sum("size").over(in_file).alias("positions"))
    runs = blocks.join(places, ["path", "block"]).select("path", "start", "positions", "data").mapInArrow(map_blocks, "path string, cell long, kind string, counts binary")
    regions = runs.repartition("path").sortWithinPartitions("path", "cell").mapInArrow(join_runs, "path string, cell long, kind string, counts array<bigint>")
    readable = F.sort_array(F.filter(F.slice("counts", 1, UNREADABLE_VALUE), lambda n: n > 0))
    length = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n)
    return regions.select("path", (F.col("cell") * size).alias("start"), length.alias("length"), "kind", entropy_of(readable).alias("entropy"))
