"""Text columns as numpy byte blocks, for tasks that work on whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time; keeps a task's numpy arrays small however long a batch is.
BLOCK_BYTES = 4 << 20
#: Most texts in a block, so that a text's number in it fits in two bytes.
MAX_ROWS = 1 << 16

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows holding about ``size`` bytes of text.

    Yields the rows, their texts as one ``uint8`` array and the ``len(rows) + 1`` offsets of the
    texts in it. A null text is empty. One longer text is a block of its own, never cut.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        text = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), start + MAX_ROWS, batch.num_rows)
            yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
            start = end


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of equal keys from batches sorted by them; holds one group and one batch at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
        cuts = [0, *(np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def long_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name)).cast(pa.int64())


#: Marks white space: the ASCII blank and the control characters 9 to 13.
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_PLACE = _RANDOM.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over all their bits."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return keys ^ (keys >> np.uint64(33))


def words(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of several texts start and end; no word crosses from one text to the next."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~spaces[data]
    starts = np.flatnonzero(solid[1:-1] & ~solid[:-2])
    ends = np.flatnonzero(solid[1:-1] & ~solid[2:]) + 1
    cuts = offsets[1:-1]
    inner = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    inner = inner[solid[inner] & solid[inner + 1]]
    return np.sort(np.append(starts, inner)), np.sort(np.append(ends, inner))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int | None = None) -> np.ndarray:
    """A 64-bit hash of each word, or of its ``first`` bytes; the same in every process."""
    if not len(starts):
        return np.empty(0, np.uint64)
    if first:
        ends = np.minimum(ends, starts + first)
    sizes = ends - starts
    at = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(at, sizes)
    letters = data[place + np.repeat(starts, sizes)]
    # Past 256 bytes places repeat; their turn is added so that no two places count alike.
    factor = _PLACE[place & 255] + (place >> 8).astype(np.uint64) * np.uint64(2)
    return mix(np.add.reduceat(_BYTE[letters] * factor, at) + sizes.astype(np.uint64))
