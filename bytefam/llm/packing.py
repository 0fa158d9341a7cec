"""Packing of tokenised documents into training windows by best-fit decreasing."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytefam.llm.blocks import blocks, long_column

#: Splits text before byte pairs are merged; belongs to the vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())])
IDS = pa.field("ids", pa.list_(pa.int32()))
PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def load_encoding(path: str):
    """The byte-level BPE encoding of a ``.tiktoken`` rank file, loaded once per Python worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, ranks: str, window: int = 1024, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, append ``end_id`` to each, and cut them into pieces of ``window`` tokens.

    Every piece but a document's last is a full window. With ``keep_ids`` the pieces also carry
    their token ids. A null text is an empty one: a single piece holding only ``end_id``.
    """
    schema = PIECES.append(IDS) if keep_ids else PIECES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for rows, data, offsets in blocks(batches):
            out: list[list] = [[] for _ in schema]
            raw = data.tobytes()
            for doc_id, a, b in zip(long_column(rows, "doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                ids = np.array([*encoding.encode_ordinary(raw[a:b].decode()), end_id], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    for column, value in zip(out, (doc_id, start, len(piece), crc32(piece.tobytes()), len(ids), piece), strict=False):
                        column.append(value)
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(out, schema, strict=True)], schema=schema)

    columns = PLACED.rsplit(", sequence_id", 1)[0] + (", ids array<int>" if keep_ids else "")
    return docs.select("doc_id", "text").mapInArrow(cut, columns)


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that finds the tightest fit.

    Leaf ``c`` counts the open windows with exactly ``c`` tokens free; an inner node holds the sum
    of its leaves, so the smallest capacity that still fits is found in ``log2(window)`` steps.
    """

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.free: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, capacity: int, count: int) -> None:
        node = self.leaves + capacity
        while node:
            self.tree[node] += count
            node >>= 1

    def push(self, capacity: int, sequence: int) -> None:
        self.free[capacity].append(sequence)
        self._add(capacity, 1)

    def pop(self, need: int) -> tuple[int, int] | None:
        """Take out the open window with the least capacity of at least ``need``."""
        node = self.leaves + need
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.free[capacity].pop()


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset for each piece; ``lengths`` must come longest first."""
    windows, sequences, offsets, opened = OpenWindows(window), [], [], 0
    for length in lengths:
        capacity, sequence = windows.pop(length) or (window, opened)
        opened += sequence == opened
        sequences.append(sequence)
        offsets.append(window - capacity)
        if capacity > length:
            windows.push(capacity - length, sequence)
    return sequences, offsets


def pack(pieces: DataFrame, groups: int, window: int = 1024) -> DataFrame:
    """Place every piece in a sequence of at most ``window`` tokens.

    The pieces are dealt over ``groups`` partitions by document and piece, and each partition packs
    its own share, so no task sees more than its part and a rerun task gives the same placement.
    Adds sequence_id (unique over all partitions) and offset; extra columns stay.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        sequences, offsets = best_fit_decreasing(table["length"].to_pylist(), window)
        first = TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(np.array(sequences, np.int64) + first))
        yield from table.append_column("offset", pa.array(offsets, pa.int64())).to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return pieces.repartition(groups, F.hash("doc_id", "start")).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks: str, window: int = 1024, keep_ids: bool = False, group_rows: int = 20_000) -> DataFrame:
    """Tokenise and pack whole documents; one row per piece.

    ``group_rows`` is how many documents one packing task serves on average; windows left open at
    the end of a task are the only notable padding, so tasks should not be tiny.
    """
    groups = max(1, -(-docs.count() // group_rows))
    return pack(token_pieces(docs, ranks, window, keep_ids=keep_ids), groups, window)
