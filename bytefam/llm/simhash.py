"""Near-duplicate groups from SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytefam.llm.blocks import blocks, long_column, sorted_groups
from bytefam.llm.components import connected_components
from bytefam.llm.text_groups import number_rows

#: The 64 bits in four quarters, whose population counts name a tile.
QUARTERS = [0xFFFF << shift for shift in (0, 16, 32, 48)]
#: Fingerprints that a tile is compared with at a time, as a multiple of its own size.
GUEST_TILES = 16


def document_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """SimHash of each text over shingles of ``words`` words: doc_id, fingerprint (long).

    A-Z is lower-cased; words are runs of anything but ASCII white space. Repeated shingles count
    each time. A text with fewer words is one shingle; one without words has fingerprint 0. A bit
    is set if it is set in over half of the shingles' XXH64 (seed 42).
    """
    from xxhash import xxh64_intdigest

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, size=1 << 20):
            low, hashes, sizes = data.tobytes().lower(), [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                split = low[a:b].split()
                shingles = [b" ".join(s) for s in zip(*(split[i:] for i in range(words)), strict=False)] or [b" ".join(split)][: len(split)]
                hashes += [xxh64_intdigest(s, 42) for s in shingles]
                sizes.append(len(shingles))
            out, count = np.zeros((len(sizes), 64), np.int64), np.array(sizes)
            if hashes:
                bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
                filled = count > 0
                out[filled] = np.add.reduceat(bits, (np.cumsum(count) - count)[filled], axis=0, dtype=np.int64)
            packed = np.packbits(2 * out > count[:, None], axis=1).view(">i8").ravel().astype(np.int64)
            yield pa.record_batch([long_column(rows, "doc_id"), pa.array(packed)], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(prints, "doc_id long, fingerprint long")


def spanning_links(home: np.ndarray, others: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Index pairs that connect all of ``home`` and ``others`` that links within ``radius`` connect.

    Each home fingerprint is compared with all of both. Of the links found, those that join two
    sets not yet joined are returned, so a tile of near copies gives a tree and not all its pairs.
    ``others`` is numbered after ``home``.
    """
    every = np.concatenate([home, others])
    parent = list(range(len(every)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    tree = []
    step = max(1, (1 << 20) // max(1, len(every)))
    for at in range(0, len(home), step):
        near = np.bitwise_count(home[at : at + step, None] ^ every[None, :]) <= radius
        rows, columns = np.nonzero(near)
        rows += at
        for i, j in zip(rows[rows != columns].tolist(), columns[rows != columns].tolist(), strict=True):
            if (a := root(i)) != (b := root(j)):
                parent[a] = b
                tree.append((i, j))
    return tree


def fingerprint_links(prints: DataFrame, radius: int = 2, tile: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has node and a distinct fingerprint. Fingerprints with the same four quarter counts
    share a tile (several tiles when there are over about ``tile`` of them). Two fingerprints
    within the radius have counts that differ by at most the radius in all, so each tile meets only
    its neighbours in that sense; all other tile pairs are skipped. Within a pair, the comparison
    is exact. What a tile meets comes in shares of ``GUEST_TILES`` times its size, each with a copy
    of the tile, so no task holds more than one share however many fingerprints there are.
    """
    counts = F.array(*[F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(q - (1 << 64) if q >> 63 else q))) for q in QUARTERS])
    near = [d for d in product(range(-radius, radius + 1), repeat=4) if 0 < sum(map(abs, d)) <= radius and d > (0, 0, 0, 0)]
    cell = lambda c: sum(((c[i] + 1) * F.lit(100**i) for i in range(4)), F.lit(0)).cast("long")
    own = prints.select("node", "fingerprint", cell(counts).alias("cell"))
    steps = F.array(*[F.lit(sum(x * 100**i for i, x in enumerate(d))).cast("long") for d in near])
    neighbours = F.explode(F.transform(steps, lambda s: F.col("cell") + s)).alias("cell")
    sizes = own.groupBy("cell").agg(F.count("*").alias("size"))
    guests = sizes.select(neighbours, "size").groupBy("cell").agg(F.sum("size").alias("guests"))
    tiles, own_guests = F.ceil(F.col("size") / tile), F.when(F.col("size") > tile, F.col("size")).otherwise(0)
    shares = F.greatest(F.lit(1), F.ceil((F.coalesce("guests", F.lit(0)) + own_guests) / (tile * GUEST_TILES)))
    # Four counts of 0 to 16 name at most 17**4 cells, so this table has a fixed bound.
    cells = F.broadcast(sizes.join(guests, "cell", "left").select("cell", tiles.cast("int").alias("tiles"), shares.cast("int").alias("shares")).checkpoint())

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), count).cast("int")

    home = own.join(cells, "cell").select("cell", dealt("tiles").alias("tile"), each("shares").alias("share"), F.lit(True).alias("home"), "node", "fingerprint")
    # Members of a cut cell visit its tiles as those of neighbouring cells do.
    crowded, moved = own.join(cells.where("tiles > 1"), "cell"), own.select(neighbours, "node", "fingerprint").join(cells, "cell")
    visits = crowded.unionByName(moved)
    visits = visits.select("cell", each("tiles").alias("tile"), dealt("shares").alias("share"), F.lit(False).alias("home"), "node", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["cell", "tile", "share"]):
            at_home = group["home"].to_numpy(zero_copy_only=False)
            if not at_home.any():
                continue
            order = np.argsort(~at_home, kind="stable")
            prints, nodes, split = group["fingerprint"].to_numpy()[order].view(np.uint64), group["node"].to_numpy()[order], int(at_home.sum())
            if tree := spanning_links(prints[:split], prints[split:], radius):
                a, b = np.array(tree).T
                yield pa.record_batch([pa.array(nodes[a]), pa.array(nodes[b])], names=["a", "b"])

    keys = ["cell", "tile", "share"]
    return home.union(visits).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable;
    one row per input row. Texts without words link like any others. A row with a null doc_id
    joins the rows of equal fingerprint but never names a group; a fingerprint that only such rows
    have takes no part in links, and its component_id is null.
    """
    prints = document_fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = connected_components(fingerprint_links(distinct.where("node IS NOT NULL"), radius))
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, scratch: str, words: int = 3, radius: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    Rows are numbered in a table below ``scratch`` and grouped by number, so repeated or null
    doc_ids do no harm; the first row of a group stays.
    """
    numbered = number_rows(docs, f"{scratch}/rows")
    groups = near_duplicate_groups(numbered.select(F.col("row").alias("doc_id"), "doc.text"), words, radius)
    return numbered.join(groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")
