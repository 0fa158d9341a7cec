"""Texts written once in groups, and the keys that texts of several documents have in common.

Jobs that compare all texts with each other come back to the texts more than once. They are
therefore written in groups of what one task has read, and key lists or spans travel to the groups
by ``text_group``; the texts themselves are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytefam.llm.blocks import blocks, sorted_groups

#: Groups into which the texts that one task reads are written.
GROUPS_PER_TASK = 4
#: Bytes of text whose keys are found at a time.
BLOCK = 2 << 20
#: Bytes of text whose keys are gathered before they are sent on.
SENT_BYTES = 16 << 20
#: Bytes of text for each part into which keys are dealt; one part is worked on at a time.
PART_BYTES = 4 << 20
LEAST_PARTS = 48
#: Bits of a key that are sent; with the number of its part they tell a key from nearly all others.
SENT_BITS = 31
#: A key that more groups of texts send than this is common: what belongs to it may outgrow a task.
COMMON = 1024

#: Finds keys in the texts of a block: number of the text and key, for each key.
FindKeys = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def shuffle_parts(df: DataFrame) -> int:
    return max(12, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def key_parts(texts: DataFrame) -> int:
    """Parts for the keys of ``texts``: as many as the bytes of text ask for, at any session setting."""
    return max(LEAST_PARTS, -(-text_bytes(texts) // PART_BYTES))


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return (keys >> np.uint64(40)) % np.uint64(parts)


def table_name(kind: str, path: str) -> str:
    """A catalogue name for the table at ``path``; different paths never share one."""
    return f"{kind}_{sha256(path.encode()).hexdigest()[:40]}"


def write_groups(docs: DataFrame, folder: str) -> DataFrame:
    """Write ``docs`` below the new ``folder`` with text_group, row_id and rank (where doc_id stands).

    A null text becomes empty; a row with a null doc_id ranks after all others.
    """
    table = table_name("texts", folder)
    doc_id = F.col("doc_id").cast("long")
    group = F.spark_partition_id() * GROUPS_PER_TASK + F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS_PER_TASK)).cast("int")
    added = {"text_group": group, "row_id": F.monotonically_increasing_id(), "rank": F.coalesce(doc_id, F.lit((1 << 63) - 1)), "text": F.coalesce("text", F.lit(""))}
    writer = docs.withColumns(added).write.option("path", f"{folder}/texts").option("compression", "zstd")
    writer.bucketBy(shuffle_parts(docs), "text_group").sortBy("text_group").saveAsTable(table)
    return docs.sparkSession.table(table)


def number_rows(docs: DataFrame, folder: str) -> DataFrame:
    """Write ``docs`` to the new ``folder`` as row (a unique number) and doc (all columns), and read it back.

    Written numbers stay the same however often the rows are read.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    numbered.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(numbered.schema).parquet(folder)


def deal(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The entries that go to each part, by their key."""
    part = part_of(keys, parts).astype(np.uint16 if parts < 1 << 16 else np.uint32)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)).tolist():
        yield p, order[cuts[p] : cuts[p + 1]]


def table_of(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(column, t) for column, t in zip(zip(*rows, strict=True) if rows else [()] * len(schema), schema.types, strict=True)], schema=schema)


def pack(values: np.ndarray, kind: str) -> bytes:
    """Values as compressed differences; most columns rise slowly."""
    values = values.astype(kind)
    return pa.compress(np.diff(values, prepend=values[:1] * 0), codec="zstd", asbytes=True)


def unpack(columns: dict[str, str], table: pa.Table) -> dict[str, np.ndarray]:
    """The packed columns of all rows, joined; ``n`` says how many entries a row has."""
    counts = table["n"].to_pylist()
    out = {}
    for name, kind in columns.items():
        size = np.dtype(kind).itemsize
        parts = [np.cumsum(np.frombuffer(pa.decompress(x, n * size, codec="zstd"), kind), dtype=kind) for x, n in zip(table[name].to_pylist(), counts, strict=True)]
        out[name] = np.concatenate(parts) if parts else np.empty(0, kind)
    return out


def pack_by_group(groups: np.ndarray, columns: dict[str, np.ndarray], kinds: dict[str, str]) -> pa.RecordBatch:
    """One packed row for each text group: text_group, n and the columns."""
    order = np.argsort(groups, kind="stable")
    names, cuts = np.unique(groups[order], return_index=True)
    lists = np.split(order, cuts[1:]) if len(names) else []
    packed = {c: pa.array([pack(columns[c][x], kind) for x in lists], pa.binary()) for c, kind in kinds.items()}
    return pa.record_batch({"text_group": pa.array(names.astype(np.int32)), "n": pa.array([len(x) for x in lists], pa.int32())} | packed)


def partition_table(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a partition, or None if there are none."""
    found = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(found) if found else None


def by_part(rows: DataFrame, parts: int) -> DataFrame:
    """Rows of one ``part`` next to each other, so that a task can take up one part after the other."""
    return rows.repartition(-(-parts // 4), "part").sortWithinPartitions("part")


def shared_keys(texts: DataFrame, find: FindKeys, parts: int) -> DataFrame:
    """The keys that texts of several documents have: text_group, part, keys (those of that group).

    Only distinct keys are sent, so a key that very many texts share costs one entry for each
    ``SENT_BYTES`` of text. Keys are cut to ``SENT_BITS``: a few that only one document has may be
    taken for shared ones, but no shared key is missed. :func:`known_keys` reads the result.
    """
    low = np.uint64((1 << SENT_BITS) - 1)

    def name(group: pa.Table) -> pa.Table:
        out, held, size = [], [], 0
        schema = pa.schema([("part", pa.int32()), ("text_group", pa.int32()), ("keys", pa.binary())])

        def send() -> None:
            keys, least, most = (np.concatenate(x) for x in zip(*held, strict=True))
            keys, first, (least, most) = runs_of(keys, least, most)
            # The lowest bit says that several documents have the key.
            marked = ((keys & low) << np.uint64(1) | (np.minimum.reduceat(least, first) != np.maximum.reduceat(most, first))).astype(np.uint32)
            out.extend((p, group["text_group"][0].as_py(), marked[x].tobytes()) for p, x in deal(keys, parts))
            held.clear()

        for rows, data, offsets in blocks(group.to_batches(), size=BLOCK):
            text, keys = find(data, offsets)
            if len(keys):
                docs = rows.column("rank").to_numpy()[text]
                keys, first, (docs,) = runs_of(keys, docs)
                held.append((keys, np.minimum.reduceat(docs, first), np.maximum.reduceat(docs, first)))
            size += len(data)
            if size > SENT_BYTES and held:
                send()
                size = 0
        if held:
            send()
        return table_of(out, schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["part"]):
            packed = [np.frombuffer(x, np.uint32) for x in table["keys"].to_pylist()]
            group = np.repeat(table["text_group"].to_numpy(), [len(x) for x in packed])
            marked = np.concatenate(packed)
            order = np.argsort(marked, kind="stable")
            marked, group = marked[order], group[order]
            keys = marked >> 1
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            counts = np.diff(np.append(first, len(keys)))
            chosen = np.repeat((counts > 1) | (marked[first + counts - 1] & 1 > 0), counts)
            # The lowest bit now says that the key is common.
            keys, group = (keys << 1 | np.repeat(counts > COMMON, counts))[chosen], group[chosen]
            order = np.argsort(group, kind="stable")
            names, cuts = np.unique(group[order], return_index=True)
            lists = [np.unique(x).tobytes() for x in np.split(keys[order], cuts[1:])] if len(names) else []
            columns = {"text_group": pa.array(names.astype(np.int32)), "part": table["part"][:1].combine_chunks().take(pa.array(np.zeros(len(names), np.int64))), "keys": pa.array(lists, pa.binary())}
            yield pa.record_batch(columns)

    named = texts.select("text_group", "rank", "text").groupBy("text_group").applyInArrow(name, "part int, text_group int, keys binary")
    return by_part(named, parts).mapInArrow(compare, "text_group int, part int, keys binary")


def runs_of(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys, where the run of each starts after sorting, and the other columns in that order."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], first, [c[order] for c in columns]


def known_keys(shared: pa.Table, parts: int) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Tells which of some keys are among a group's shared ones, and which of these are common."""
    packed = [np.frombuffer(x, np.uint32) for x in shared["keys"].to_pylist()]
    part = np.repeat(shared["part"].to_numpy().astype(np.uint64), np.array([len(x) for x in packed], np.int64))
    known = np.sort(part << np.uint64(SENT_BITS + 1) | np.concatenate([np.empty(0, np.uint32), *packed]))
    padded = np.append(known, np.uint64((1 << 64) - 1))

    def look(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = part_of(keys, parts) << np.uint64(SENT_BITS + 1) | (keys & np.uint64((1 << SENT_BITS) - 1)) << np.uint64(1)
        found = padded[np.searchsorted(known, wanted)]
        return found >> np.uint64(1) == wanted >> np.uint64(1), found == wanted | np.uint64(1)

    return look
