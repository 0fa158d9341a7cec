"""Removal of byte strings that an earlier document already holds, found with suffix arrays.

Every string of ``LENGTH`` bytes is filed under the least hash among its shorter strings, so equal
strings are filed together wherever they stand, and neighbouring ones mostly share a file. Files
that only one document uses are left out, and the files of very common strings are split by what
stands around those. The text of all others is dealt out by file into shards; each shard gets a
suffix array and its permuted common prefixes, in which strings that repeat are neighbours, and the
smallest document of each decides which copies go.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bytefam.llm.blocks import _BYTE, blocks, mix, sorted_groups, word_hashes
from bytefam.llm.suffixes import permuted_common_prefixes, suffix_array
from bytefam.llm.text_groups import BLOCK, SENT_BYTES, by_part, deal, key_parts, known_keys, pack, pack_by_group, runs_of, shared_keys, table_of, unpack, write_groups

LENGTH = 50
#: Bytes of the shorter strings whose hashes are compared.
GRAM = 20
#: Text that one suffix array covers, unless a single file is larger.
SHARD_BYTES = 1 << 20

RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())])

#: Text columns of one piece list, packed for the shuffle.
PIECE = {"groups": "i4", "rows": "i8", "docs": "i8", "starts": "i4", "sizes": "i4", "keys": "u8"}
SPAN = {"rows": "i8", "starts": "i4", "stops": "i4"}


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` bytes, built from those of half the size."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    whole, current, width = None, _BYTE[data], 1
    while True:
        if size & width:
            whole = current if whole is None else whole[: len(current) - (size & (width - 1))] * factor + current[size & (width - 1) :]
        if 2 * width > size:
            return mix(whole)
        current = current[:-width] * (factor + np.uint64(2 * width)) + current[width:]
        width *= 2


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    least, width = values, 1
    while 2 * width <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(least) - (size - width)], least[size - width :])


def filed_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one file: text number, start in its text, count and file."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    key = sliding_least(gram_hashes(data, GRAM), LENGTH - GRAM + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[: len(key)] == text[LENGTH - 1 :]
    cut = np.append(True, (key[1:] != key[:-1]) | (text[1 : len(key)] != text[: len(key) - 1]) | (inside[1:] != inside[:-1]))
    at = np.flatnonzero(cut)
    sizes = np.diff(np.append(at, len(key)))[inside[at]]
    at = at[inside[at]]
    return text[at], at - offsets[text[at]], sizes, key[at]


def split_common(data: np.ndarray, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """File the strings of some runs anew, by their least shorter string and half of what stands around it.

    A very common short string would bring all text around it into one file. At least
    ``(LENGTH - GRAM) // 2`` bytes of each string stand before or after it, and they tell most
    occurrences apart. ``base`` is where the texts of the runs begin; columns as in :func:`filed_runs`.
    """
    width, side = LENGTH - GRAM + 1, (LENGTH - GRAM) // 2
    found = []
    step = SHARD_BYTES // LENGTH
    owner, at = np.repeat(np.arange(len(text)), sizes), spread(base + starts, sizes)
    for k in range(0, len(at), step):
        strings = data[at[k : k + step, None] + np.arange(LENGTH)]
        grams = gram_hashes_of_rows(strings)
        first = grams.argmin(axis=1)
        # What follows the short string if enough does, else what is before it.
        around = np.where(first <= width - 1 - side, first + GRAM, first - side)
        letters = np.take_along_axis(strings, around[:, None] + np.arange(side), axis=1)
        factor = np.uint64(0x9E3779B97F4A7C15)
        key = np.take_along_axis(grams, first[:, None], axis=1)[:, 0] + (around < first).astype(np.uint64)
        for column in letters.T:
            key = key * factor + _BYTE[column]
        found.append(mix(key))
    key = np.concatenate([np.empty(0, np.uint64), *found])
    cut = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[: len(key)])
    return text[owner[cut]], at[cut] - base[owner[cut]], np.diff(np.append(cut, len(key))), key[cut]


def gram_hashes_of_rows(strings: np.ndarray) -> np.ndarray:
    """:func:`gram_hashes` of each row of equally long strings."""
    flat = gram_hashes(strings.ravel(), GRAM)
    padded = np.append(flat, np.zeros(GRAM - 1, np.uint64)).reshape(strings.shape)
    return padded[:, : strings.shape[1] - GRAM + 1]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``sizes`` numbers each."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def first_documents(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each string start in ``letters``, the smallest document that holds that string.

    Piece ``i`` begins at ``starts[i]`` and has ``sizes[i]`` strings of ``LENGTH`` bytes.
    """
    order = suffix_array(letters)
    shared = permuted_common_prefixes(letters, order, LENGTH)
    owner = np.full(len(letters), -1)
    owner[spread(starts, sizes)] = np.repeat(np.arange(len(starts)), sizes)
    group = np.cumsum(shared[order] < LENGTH)
    valid = owner[order] >= 0
    order, group = order[valid], group[valid]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    least = np.minimum.reduceat(docs[owner[order]], first)
    out = np.zeros(len(letters), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(first, len(order))))
    return out


def content_of(keys: np.ndarray, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each piece's file and letters."""
    at = np.cumsum(lengths) - lengths
    return mix(keys + word_hashes(letters, at, at + lengths))


def repeated_spans(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Byte spans of each row whose strings a smaller document holds too, from all pieces of one part."""
    runs = unpack(PIECE, table)
    letters = np.frombuffer(b"".join(pa.decompress(x, n, codec="zstd", asbytes=True) for x, n in zip(table["letters"].to_pylist(), table["n_letters"].to_pylist(), strict=True)), np.uint8)
    docs, sizes = runs["docs"], runs["sizes"].astype(np.int64)
    lengths = sizes + LENGTH - 1
    at = np.cumsum(lengths) - lengths
    # Copies of a piece are sorted as one, under their smallest document.
    content = content_of(runs["keys"], letters, lengths)
    order = np.lexsort((content, runs["keys"]))
    new = np.append(True, content[order][1:] != content[order][:-1])
    first = np.flatnonzero(new)
    piece = np.empty(len(order), np.int64)
    piece[order] = np.cumsum(new) - 1
    lead, least, keys = order[first], np.minimum.reduceat(docs[order], first), runs["keys"][order[first]]
    ends = np.cumsum(lengths[lead])
    cut = 0
    while cut < len(lead):
        # Whole files, up to a shard's size.
        stop = int(np.searchsorted(ends, ends[cut] - lengths[lead[cut]] + SHARD_BYTES, "right"))
        stop = max(stop, cut + 1)
        while stop < len(lead) and keys[stop] == keys[stop - 1]:
            stop += 1
        mine, size = lead[cut:stop], lengths[lead[cut:stop]]
        begin = np.cumsum(size) - size
        earliest = first_documents(letters[spread(at[mine], size)], begin, sizes[mine], least[cut:stop])
        members = np.flatnonzero((piece >= cut) & (piece < stop))
        for some in np.array_split(members, int(sizes[members].sum()) // SHARD_BYTES + 1):
            strings = spread(begin[piece[some] - cut], sizes[some])
            member = np.repeat(np.arange(len(some)), sizes[some])
            gone = earliest[strings] < docs[some][member]
            edge = np.append(True, member[1:] != member[:-1])[: len(member)]
            rises = np.flatnonzero(gone & (edge | ~np.append(False, gone[:-1])[: len(gone)]))
            falls = np.flatnonzero(gone & np.append(edge[1:] | ~gone[1:], True)[: len(gone)])
            who = some[member[rises]]
            offset = runs["starts"][who] - (np.cumsum(sizes[some]) - sizes[some])[member[rises]]
            spans = {"rows": runs["rows"][who], "starts": rises + offset, "stops": falls + offset + LENGTH}
            yield pack_by_group(runs["groups"][who], spans, SPAN)
        cut = stop


def remove_repeats(docs: DataFrame, folder: str) -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a smaller doc_id's text.

    Texts count as UTF-8 bytes, null as empty; strings never cross texts and are judged on the
    input. Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes), kept (the remaining bytes) and kept_sha256. A null doc_id counts as the largest, and
    rows with one doc_id don't remove each other's text.

    The texts are written once to ``folder``, a new folder on shared storage, in groups of what one
    task read. File numbers, pieces and spans then travel to the groups, and no text is shuffled
    but that of the pieces.
    """
    texts = write_groups(docs.select("doc_id", "text"), folder)
    parts = key_parts(texts)
    schema = pa.schema([("part", pa.int32()), ("n", pa.int32()), *((c, pa.binary()) for c in PIECE), ("n_letters", pa.int32()), ("letters", pa.binary())])

    def send(held: list[dict[str, np.ndarray]], out: list[tuple]) -> None:
        """Deal out pieces by file. Of equal pieces only those of the smallest document go; it decides on all others."""
        runs = {c: np.concatenate([h[c] for h in held]) for c in held[0]}
        letters = runs.pop("letters")
        lengths = runs["sizes"] + LENGTH - 1
        at = np.cumsum(lengths) - lengths
        _, first, (docs, order) = runs_of(content_of(runs["keys"], letters, lengths), runs["docs"], np.arange(len(lengths)))
        counts = np.diff(np.append(first, len(order)))
        later = np.empty(len(order), bool)
        later[order] = docs > np.repeat(np.minimum.reduceat(docs, first), counts)
        for decided in (True, False):
            chosen = np.flatnonzero(later == decided)
            for part, x in deal(runs["keys"][chosen], parts):
                x = chosen[x]
                own = None if decided else letters[spread(at[x], lengths[x])]
                out.append((part, len(x), *(pack(runs[c][x], kind) for c, kind in PIECE.items()), 0 if decided else len(own), None if decided else pa.compress(own, codec="zstd", asbytes=True)))

    def cut_pieces(group: pa.Table, shared: pa.Table) -> pa.Table:
        known, out, held, size = known_keys(shared, parts), [], [], 0
        for rows, data, offsets in blocks(group.to_batches(), size=BLOCK) if shared.num_rows else ():
            text, starts, sizes, keys = filed_runs(data, offsets)
            chosen, common = known(keys)
            new = split_common(data, text[common], starts[common], sizes[common], offsets[text[common]])
            chosen &= ~common
            text, starts, sizes, keys = (np.concatenate([a[chosen], b]) for a, b in zip((text, starts, sizes, keys), new, strict=True))
            if len(text):
                letters = data[spread(offsets[text] + starts, sizes + LENGTH - 1)]
                size += len(letters)
                held.append({"groups": rows.column("text_group").to_numpy()[text], "rows": rows.column("row_id").to_numpy()[text], "docs": rows.column("rank").to_numpy()[text], "starts": starts, "sizes": sizes, "keys": keys, "letters": letters})
            if size > SENT_BYTES:
                send(held, out)
                held, size = [], 0
        if held:
            send(held, out)
        return table_of(out, schema)

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["part"]):
            decided = pc.is_null(table["letters"])
            runs = unpack(PIECE, table.filter(decided))
            if len(runs["rows"]):
                yield pack_by_group(runs["groups"], {"rows": runs["rows"], "starts": runs["starts"], "stops": runs["starts"] + runs["sizes"] + LENGTH - 1}, SPAN)
            if (open_pieces := table.filter(pc.invert(decided))).num_rows:
                yield from repeated_spans(open_pieces)

    def remove(group: pa.Table, found: pa.Table) -> pa.Table:
        spans, out = unpack(SPAN, found), []
        order = np.argsort(spans["rows"], kind="stable")
        owners, starts, stops = (spans[c][order] for c in SPAN)
        for rows, data, offsets in blocks(group.to_batches()):
            ids = rows.column("row_id").to_numpy()
            low, high = np.searchsorted(owners, ids), np.searchsorted(owners, ids, "right")
            mine, base = spread(low, high - low), np.repeat(offsets[:-1], high - low)
            change = np.bincount(base + starts[mine], minlength=len(data) + 1) - np.bincount(base + stops[mine], minlength=len(data) + 1)
            gone = np.cumsum(change[:-1]) > 0
            text = np.repeat(np.arange(len(ids)), np.diff(offsets))
            rises = gone & np.append(True, ~gone[:-1] | (text[1:] != text[:-1]))[: len(gone)]
            removed, runs = (np.bincount(text[x], minlength=len(ids)) for x in (gone, rises))
            left, kept = data[~gone].tobytes(), np.append(0, np.cumsum(np.diff(offsets) - removed)).tolist()
            texts = [left[a:b] for a, b in zip(kept, kept[1:], strict=False)]
            out.append(pa.record_batch({"doc_id": rows.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(removed), "n_spans": pa.array(runs), "kept": pa.array(texts, pa.binary()), "kept_sha256": pa.array([sha256(t).hexdigest() for t in texts])}))
        return pa.Table.from_batches(out, RESULT)

    by_group = texts.groupBy("text_group")
    packed = ", ".join(f"{name} binary" for name in PIECE)
    shared = shared_keys(texts, lambda data, offsets: filed_runs(data, offsets)[::3], parts)
    pieces = by_group.cogroup(shared.groupBy("text_group")).applyInArrow(cut_pieces, f"part int, n int, {packed}, n_letters int, letters binary")
    spans = by_part(pieces, parts).mapInArrow(find_spans, "text_group int, n int, rows binary, starts binary, stops binary")
    return by_group.cogroup(spans.groupBy("text_group")).applyInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
