"""Language-model scores by prediction by partial matching over bytes.

A trie holds how often each byte follows each context of up to ``ORDER`` bytes. A byte is coded in
the longest known context; if it was never seen there, an escape is coded and the next shorter
context is tried, without the bytes that the longer one has already ruled out. With ``n`` times
something not ruled out after a context, ``k`` different bytes, a byte seen ``c`` times has
probability ``(2c - 1) / 2n`` and the escape ``k / 2n``.

The trie grows with the corpus, so no task holds all of it. Each group of texts names its distinct
(context, byte) keys; their counts are added up by key, scored where all contexts with the same last
two bytes meet, and sent back to the groups that asked. Word counts for the base score take the
same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytefam.llm.blocks import LOWER, blocks, mix, sorted_groups, word_hashes, words
from bytefam.llm.text_groups import BLOCK, deal, shuffle_parts, table_of, text_bytes, write_groups

ORDER = 5
#: Stand before and after each text; no UTF-8 text holds them.
START, END = 254, 255
#: Different symbols: every byte and the end of the text.
SYMBOLS = 256
#: Stands for the end of a text among the word keys.
END_WORD = np.uint64(0)

#: Bytes of text for each part into which keys are dealt; one part is worked on at a time.
PART_BYTES = 32 << 20

#: A code length travels as a whole number of ``1 / PRECISION``.
PRECISION = 1e6


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and key of every byte and every text's end.

    A key is the ``ORDER`` bytes before the symbol and the symbol, six bytes in all.
    """
    sizes = np.diff(offsets) + ORDER + 1
    ends = np.cumsum(sizes)
    line = np.full(int(ends[-1]) if len(ends) else 0, START, np.uint8)
    text = np.repeat(np.arange(len(sizes)), sizes)
    line[np.arange(len(data)) + np.repeat(ends - sizes + ORDER - offsets[:-1], np.diff(offsets))] = data
    line[ends - 1] = END
    key = np.zeros(max(0, len(line) - ORDER), np.uint64)
    for k in range(ORDER + 1):
        key = (key << np.uint64(8)) | line[k : len(line) - ORDER + k]
    inside = text[ORDER:] == text[: len(key)]
    return text[ORDER:][inside], key[inside]


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit key of every word, and of one end for each text."""
    starts, ends = words(data, offsets)
    text, count = np.searchsorted(offsets, starts, "right") - 1, len(offsets) - 1
    return np.append(text, np.arange(count)), np.append(word_hashes(data, starts, ends), np.full(count, END_WORD))


def tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    return add_runs(keys[order], counts[order])


def add_runs(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def by_key(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and keys in the order of the keys.

    Keys of six bytes are sorted with the text number in the two bytes left, which is much faster
    than sorting places.
    """
    if len(keys) and keys.max() < 1 << 48 and text.max() < 1 << 16:
        both = np.sort((keys << np.uint64(16)) | text.astype(np.uint64))
        return (both & np.uint64(0xFFFF)).astype(np.int64), both >> np.uint64(16)
    order = np.argsort(keys)
    return text[order], keys[order]


def values_of(sorted_keys: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The value of each key; all must be among the ``known`` ones. Each distinct key is looked up once."""
    first = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(sorted_keys)])
    return np.repeat(known[1][np.searchsorted(known[0], sorted_keys[first])], np.diff(np.append(first, len(sorted_keys))))


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed: first the lowest byte of each, then the next and so on."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * count, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view(np.uint64).ravel()


def unpack_rows(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of all packed rows, joined."""
    counts = rows["n"].to_pylist()
    keys = [np.cumsum(unpack(x, n), dtype=np.uint64) for x, n in zip(rows["keys"].to_pylist(), counts, strict=True)]
    values = [unpack(x, n).view(np.int64) for x, n in zip(rows["values"].to_pylist(), counts, strict=True)]
    return np.concatenate([np.empty(0, np.uint64), *keys]), np.concatenate([np.empty(0, np.int64), *values])


@dataclass
class Level:
    """Contexts of one length, with what follows them.

    ``seen`` holds context and next byte with their ``counts``; ``nodes`` the contexts, with the
    ``total`` and number of ``kinds`` of what follows, and how often the next shorter context is
    followed by the same bytes (``shorter_total``), all sorted.
    """

    seen: np.ndarray
    counts: np.ndarray
    nodes: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    shorter_total: np.ndarray


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands, and whether it is there at all."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def low_bytes(keys: np.ndarray, count: int) -> np.ndarray:
    return keys & np.uint64((1 << (8 * count)) - 1)


def build_trie(keys: np.ndarray, counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> list[Level]:
    """Levels for contexts of 0 to ``ORDER`` bytes.

    ``keys`` are seen keys and must hold all of the corpus that end in the same contexts of two
    bytes; ``pairs`` are the counts of all contexts of one byte with the next.
    """
    levels: list[Level] = []
    for length in range(ORDER + 1):
        seen, count = tally(low_bytes(pairs[0], length + 1), pairs[1]) if length < 2 else tally(low_bytes(keys, length + 1), counts)
        if not len(seen):
            break
        node = seen >> np.uint64(8)
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        shorter = levels[-1].counts[find(levels[-1].seen, low_bytes(seen, length))[0]] if levels else np.zeros(len(seen), np.int64)
        levels.append(Level(seen, count, node[first], np.add.reduceat(count, first), np.diff(np.append(first, len(seen))), np.add.reduceat(shorter, first)))
    return levels


def code_lengths(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """log10 of the probability of the last byte of each key after the bytes before it."""
    score, left = np.zeros(len(keys)), np.arange(len(keys))
    ruled_total, ruled_kinds = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    for length in range(len(levels) - 1, -1, -1):
        level, own = levels[length], low_bytes(keys[left], length + 1)
        node, known = find(level.nodes, own >> np.uint64(8))
        entry, seen = find(level.seen, own)
        total, kinds = level.total[node] - ruled_total[left], level.kinds[node] - ruled_kinds[left]
        # A context all of whose bytes are ruled out says nothing and costs nothing.
        useful = known & (kinds > 0)
        share = np.where(seen, 2 * level.counts[entry] - 1, kinds)
        score[left[useful]] += np.log10(share[useful] / (2 * total[useful]))
        ruled_total[left[known]], ruled_kinds[left[known]] = level.shorter_total[node[known]], level.kinds[node[known]]
        left = left[~seen]
    score[left] -= np.log10(SYMBOLS - ruled_kinds[left])
    return score


def packed_rows(keys: np.ndarray, values: np.ndarray, place: np.ndarray, parts: int) -> list[tuple]:
    """Rows of part, n, keys and values, for the parts that ``place`` deals the keys to."""
    return [(p, len(x), pack(np.diff(keys[x], prepend=np.uint64(0))), pack(values[x])) for p, x in deal(place, parts)]


def spread(keys: np.ndarray) -> np.ndarray:
    """Deals keys evenly and leaves those together that differ in the last two bytes only; these pack well."""
    return mix(keys >> np.uint64(16))


def arrow(fields: str) -> pa.Schema:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (f.split() for f in fields.split(", "))])


def score_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Score whole texts by a model of those with ``learn``; one row per row of ``docs``.

    ``docs`` has doc_id, text and learn (boolean; null counts as false). A-Z count as a-z and a null
    text as empty. Returns doc_id, learn, n_tokens, n_known, train_tokens, base_score and score.
    Tokens are words between ASCII white space and one end for each text; n_known counts those among
    the train_tokens learnt from. base_score is the log10 probability of the tokens by their counts
    plus one, score that of the bytes and the end by partial matching. Words are told apart by
    64-bit hashes. Intermediate tables are written below the new ``folder``.
    """
    spark = docs.sparkSession
    texts = write_groups(docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn")), folder)
    parts = max(shuffle_parts(texts), -(-text_bytes(texts) // PART_BYTES))
    fields = "part int, n int, keys binary, values binary"
    asked_fields, counted_fields = f"text_group int, {fields}", f"{fields}, total long, kinds long"

    def ask(group: pa.Table) -> pa.Table:
        """Distinct keys of a group, with their counts in texts to learn from; words after bytes."""
        found: list[list[tuple]] = [[], []]
        for rows, data, offsets in blocks(group.to_batches(), size=BLOCK):
            learn, plain = rows.column("learn").to_numpy(zero_copy_only=False).astype(np.int64), LOWER[data]
            for kind, (text, keys) in enumerate((contexts(plain, offsets), tokens(plain, offsets))):
                text, keys = by_key(text, keys)
                found[kind].append(add_runs(keys, learn[text]))
        out = []
        for kind, lists in enumerate(found):
            keys, counts = tally(*map(np.concatenate, zip(*lists, strict=True)))
            out += [(group["text_group"][0].as_py(), p + kind * parts, *rest) for p, *rest in packed_rows(keys, counts, spread(keys), parts)]
        return table_of(out, arrow(asked_fields))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["part"]):
            keys, counts = tally(*unpack_rows(table))
            rows = packed_rows(keys, counts, np.zeros(len(keys), np.uint64), 1)
            yield from table_of([(table["part"][0].as_py(), *row[1:], int(counts.sum()), int((counts > 0).sum())) for row in rows], arrow(counted_fields)).to_batches()

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << 16, np.int64)
        for batch in batches:
            keys, counts = unpack_rows(batch)
            np.add.at(sums, low_bytes(keys, 2).astype(np.int64), counts)
        seen = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(seen), pa.array(sums[seen])], names=["pair", "count"])

    def by_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = unpack_rows(batch)
            yield from table_of(packed_rows(keys, counts, mix(low_bytes(keys >> np.uint64(8), 2)), parts), arrow(fields)).to_batches()

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["part"]):
            keys, counts = tally(*unpack_rows(table))
            lengths = np.rint(-PRECISION * code_lengths(build_trie(keys[counts > 0], counts[counts > 0], pairs), keys)).astype(np.int64)
            yield from table_of(packed_rows(keys, lengths, spread(keys), parts), arrow(fields)).to_batches()

    def reply(asked: pa.Table, valued: pa.Table) -> pa.Table:
        known = tally(*unpack_rows(valued))
        answers = [pack(values_of(unpack_rows(asked.slice(i, 1))[0], known)) for i in range(asked.num_rows)]
        return asked.set_column(asked.schema.get_field_index("values"), "values", pa.array(answers, pa.binary()))

    def score(group: pa.Table, replies: pa.Table) -> pa.Table:
        words_part = replies["part"].to_numpy() >= parts
        of_bytes, of_words = (tally(*unpack_rows(replies.filter(pa.array(side)))) for side in (~words_part, words_part))
        out = []
        for rows, data, offsets in blocks(group.to_batches(), size=BLOCK):
            plain, size = LOWER[data], rows.num_rows
            text, keys = by_key(*contexts(plain, offsets))
            model = np.bincount(text, values_of(keys, of_bytes), size) / -PRECISION
            text, keys = by_key(*tokens(plain, offsets))
            count = values_of(keys, of_words)
            base = np.bincount(text, np.log10((count + 1) / (train_tokens + train_kinds + 1)), size)
            columns = [rows.column("doc_id").cast(pa.int64()), rows.column("learn"), np.bincount(text, minlength=size), np.bincount(text[count > 0], minlength=size), np.full(size, train_tokens), base, model]
            out.append(pa.record_batch(columns, names=["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(out)

    texts.select("text_group", "learn", "text").groupBy("text_group").applyInArrow(ask, asked_fields).write.parquet(f"{folder}/asked")
    asked = spark.read.schema(asked_fields).parquet(f"{folder}/asked")
    asked.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(add_up, counted_fields).write.parquet(f"{folder}/counts")
    counts = spark.read.schema(counted_fields).parquet(f"{folder}/counts")
    of_bytes, of_words = counts.where(F.col("part") < parts), counts.where(F.col("part") >= parts)
    # Two bytes have 65,536 values, so this table has a fixed bound.
    found = of_bytes.mapInArrow(pair_counts, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toPandas()
    pairs = found["pair"].to_numpy(np.uint64), found["count"].to_numpy(np.int64)
    train_tokens, train_kinds = of_words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()

    valued = of_bytes.mapInArrow(by_context, fields).repartition(parts, "part").sortWithinPartitions("part").mapInArrow(value, fields)
    valued = valued.union(of_words.select("part", "n", "keys", "values"))
    replies = asked.groupBy("part").cogroup(valued.groupBy("part")).applyInArrow(reply, asked_fields)
    by_group = texts.select("text_group", "doc_id", "learn", "text").groupBy("text_group")
    result = "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return by_group.cogroup(replies.groupBy("text_group")).applyInArrow(score, result)
