"""The token rule over Arrow batches of dump lines, for steps that need whole runs of lines at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The value that stands for an unreadable byte.
UNREADABLE_VALUE = 256

_DIGIT = np.full(256, -512, np.int16)
_DIGIT[np.frombuffer(b"0123456789ABCDEF", np.uint8)] = np.arange(16)


def line_values(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte values of all lines in order, and where each line's begin (with the end of the last).

    The rule is that of :mod:`bytefam.functions.tokens`; ``??`` gives :data:`UNREADABLE_VALUE`.
    """
    lines = lines.cast(pa.large_string())
    _, ends, data = lines.buffers()
    bounds = np.frombuffer(ends, np.int64)[lines.offset : lines.offset + len(lines) + 1] if len(lines) else np.zeros(1, np.int64)
    text = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    if len(text) < 2:
        return np.empty(0, np.int16), np.zeros(len(lines) + 1, np.int64)
    space = text == ord(" ")
    new_line = np.zeros(len(text) + 1, bool)
    new_line[bounds] = True
    begins, ends = np.append(True, space) | new_line, np.append(space, True)
    starts, stops = bounds[:-1], bounds[1:]
    ends[stops - ((stops > starts) & (text[stops - 1] == ord("\r")))] = True
    at = np.flatnonzero(begins[:-2] & ends[2:] & ~new_line[1:-1])
    first, second = text[at], text[at + 1]
    value = _DIGIT[first] * 16 + _DIGIT[second]
    value[(first == ord("?")) & (second == ord("?"))] = UNREADABLE_VALUE
    known = value >= 0
    return value[known], np.searchsorted(at[known], bounds)


def _same(a: pa.Array, b: pa.Array) -> np.ndarray:
    both_null = pc.and_(pc.is_null(a), pc.is_null(b))
    return pc.or_(pc.fill_null(pc.equal(a, b), False), both_null).to_numpy(zero_copy_only=False)


def without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows without those that equal the row before, also across batches."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        copy = np.zeros(batch.num_rows, bool)
        copy[1:] = np.logical_and.reduce([_same(c[1:], c[:-1]) for c in batch.columns])
        copy[0] = last is not None and all(_same(a[:1], b)[0] for a, b in zip(batch.columns, last.columns, strict=True))
        last = batch.slice(batch.num_rows - 1)
        yield batch.filter(pa.array(~copy)) if copy.any() else batch


def block_values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, np.ndarray]]:
    """``path, block, values`` of each block of lines that holds any value.

    The rows are path, block, line_no and line, in this order; copies of a line count once.
    """
    key, held = None, []
    for batch in without_copies(batches):
        path, block = batch.column(0), batch.column(1)
        values, bounds = line_values(batch.column(3))
        new = np.flatnonzero(~(_same(path[1:], path[:-1]) & _same(block[1:], block[:-1]))) + 1
        cuts = [0, *new.tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own = path[a].as_py(), block[a].as_py()
            if own != key:
                if any(map(len, held)):
                    yield *key, np.concatenate(held)
                key, held = own, []
            held.append(values[bounds[a] : bounds[b]])
    if any(map(len, held)):
        yield *key, np.concatenate(held)


def some_rows(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``size`` bytes from rows whose binary columns and arrays hold most of them."""
    held, total = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    for row in rows:
        held.append(row)
        total += 100 + sum(len(v) for v in row if isinstance(v, bytes)) + sum(v.nbytes for v in row if isinstance(v, np.ndarray))
        if total > size:
            yield batch()
            held, total = [], 0
    if held:
        yield batch()
