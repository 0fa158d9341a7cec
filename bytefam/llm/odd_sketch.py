"""Near-duplicate documents by the overlap of their word shingles: MinHash bands, odd sketches, exact sets.

Documents with equal shingle sets are one node. The nodes' MinHash samples are cut into bands, and
nodes that agree in a whole band share a bucket. In a bucket, odd sketches tell which nodes can be
alike at all: each sample flips one bit of a small bitmap, so the bits in which two bitmaps differ
count the samples in which two nodes differ. What the sketches leave is compared on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytefam.llm.blocks import LOWER, blocks, long_column, mix, sorted_groups, word_hashes, words
from bytefam.llm.components import connected_components
from bytefam.session import ensure_checkpoint_dir

#: Bands and samples in each. Texts with 85 % of their shingles in common share no band in 3 of a million cases.
BANDS, ROWS = 40, 8
#: Bits of an odd sketch.
SKETCH_BITS = 512
#: Standard deviations by which an estimate may miss the true similarity.
DOUBT = 5
#: Shingles that one task compares at a time, unless a single text has more.
TILE_SHINGLES = 1 << 21

_FACTORS = np.random.default_rng(11).integers(1, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
_SIGNATURE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of several texts, as sorted 64-bit keys text after text, and how many each has.

    A-Z is lower-cased. A text with fewer than ``size`` words has its whole sequence as one shingle.
    """
    plain = LOWER[data]
    starts, ends = words(plain, offsets)
    begin = np.searchsorted(starts, offsets)
    counts = np.diff(begin)
    word = word_hashes(plain, starts, ends)
    factor = np.uint64(0x9E3779B97F4A7C15)
    key = np.zeros(max(0, len(word) - size + 1), np.uint64)
    for k in range(size):
        key = key * factor + word[k : len(word) - size + 1 + k]
    text = np.repeat(np.arange(len(counts)), counts)
    inside = np.flatnonzero(text[: len(key)] == text[size - 1 :]) if len(key) else np.empty(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        whole[more] = whole[more] * factor + word[begin[short[more]] + k]
    keys = np.concatenate([mix(key[inside]), mix(whole + counts[short].astype(np.uint64))])
    owner = np.concatenate([text[inside], short])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)]
    return keys[new], np.bincount(owner[new], minlength=len(counts))


def set_digests(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """16 bytes that name each set, whatever the order of its keys; a set without keys has its own."""
    filled = counts > 0
    at = (np.cumsum(counts) - counts)[filled]
    out = np.zeros((len(counts), 2), np.uint64)
    for column, seed in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
        if len(at):
            out[filled, column] = np.add.reduceat(mix(keys ^ np.uint64(seed)), at)
    return [row.tobytes() for row in out]


def minhash_samples(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The least value of each set under each of the ``BANDS * ROWS`` orders; sets must not be empty."""
    at = np.cumsum(counts) - counts
    short = (keys >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * factor, at) for factor in _FACTORS], axis=1)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row of samples."""
    bands = samples.reshape(len(samples), BANDS, ROWS).astype(np.uint64)
    key = np.zeros(bands.shape[:2], np.uint64)
    for k in range(ROWS):
        key = mix(key + bands[:, :, k] + np.uint64(k + 1))
    return key.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps (64-bit words) in which bit ``b`` tells whether an odd number of samples fell on it."""
    place = mix(samples.astype(np.uint64) + (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    flat = np.arange(len(samples))[:, None] * SKETCH_BITS + place.astype(np.int64)
    odd = np.bincount(flat.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(samples), SKETCH_BITS), axis=1).view(np.uint64)


def most_differing_bits(percent: int) -> int:
    """Sketch bits in which two nodes at or above the similarity may differ, with ``DOUBT`` to spare."""
    n, unlike = BANDS * ROWS, 1 - percent / 100
    samples = min(n, n * unlike + DOUBT * (n * unlike * (1 - unlike)) ** 0.5)
    odd = (1 - (1 - 2 / SKETCH_BITS) ** (2 * samples)) / 2
    return int(np.ceil(SKETCH_BITS * odd + DOUBT * (SKETCH_BITS * odd * (1 - odd)) ** 0.5))


def linked_pairs(sets: list[np.ndarray], sketches: np.ndarray, bands: np.ndarray, band: int, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Index pairs that connect all members of a bucket that its links connect.

    A pair is judged where its first common band is, so no other bucket judges it again. Pairs of
    one ``side`` are left out if there are two sides. Likely pairs come first; of the pairs already
    connected through others none is compared, so a bucket of near copies gives a tree.
    """
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    sizes, most, two = np.array([len(s) for s in sets]), most_differing_bits(percent), side.min() != side.max()
    found: list[tuple[int, int]] = []
    step = max(1, (1 << 18) // len(sets))
    for at in range(0, len(sets), step):
        rows = slice(at, at + step)
        unlike = np.bitwise_count(sketches[rows, None, :] ^ sketches[None, :, :]).sum(axis=2, dtype=np.int32)
        # Sets too different in size can't be alike either.
        possible = (unlike <= most) & (100 * np.minimum(sizes[rows, None], sizes) >= percent * np.maximum(sizes[rows, None], sizes))
        possible &= np.arange(len(sets)) > np.arange(at, at + len(unlike))[:, None]
        if two:
            possible &= side[rows, None] != side
        i, j = np.nonzero(possible)
        order = np.argsort(unlike[i, j], kind="stable")
        i, j = i[order] + at, j[order]
        if band:
            first = np.concatenate([~(bands[i[k : k + 65536], :band] == bands[j[k : k + 65536], :band]).any(axis=1) for k in range(0, len(i), 65536)] or [np.empty(0, bool)])
            i, j = i[first], j[first]
        for a, b in zip(i.tolist(), j.tolist(), strict=True):
            if (x := root(a)) != (y := root(b)):
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    parent[x] = y
                    found.append((a, b))
    return found


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, digest of the set, bands and sketch of each text; the last two null without shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, size=1 << 20):
            keys, counts = shingle_sets(data, offsets, shingle)
            filled = counts > 0
            bands, sketches = [None] * len(counts), [None] * len(counts)
            if filled.any():
                samples = minhash_samples(keys, counts[filled])
                for i, b, s in zip(np.flatnonzero(filled).tolist(), band_keys(samples), odd_sketches(samples), strict=True):
                    bands[i], sketches[i] = b, s.tobytes()
            columns = [long_column(rows, "doc_id"), pa.array(counts), pa.array(set_digests(keys, counts)), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema=_SIGNATURE)

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary")


def sets_of(docs: DataFrame, nodes: DataFrame, shingle: int) -> DataFrame:
    """The full shingle set of each of ``nodes``: node, keys. Reads again only the texts that are asked for."""
    wanted = nodes.select(F.col("doc_id").alias("asked_id"), "node", "digest")
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("asked_id"))).select("node", "digest", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, size=1 << 20):
            keys, counts = shingle_sets(data, offsets, shingle)
            own = np.split(keys, np.cumsum(counts)[:-1])
            # A doc_id that occurs with other texts too brings those along; only the node's own text counts.
            same = [a == b for a, b in zip(set_digests(keys, counts), rows.column("digest").to_pylist(), strict=True)]
            columns = [rows.column("node"), pa.array([k.tobytes() for k in own], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "keys"]).filter(pa.array(same))

    return texts.mapInArrow(read, "node long, keys binary")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """Band buckets with several nodes: band, key, tiles (into which its sets are dealt).

    Buckets with the same members count once, under their first band.
    """
    dealt = nodes.select("node", "n_shingles", F.posexplode("bands").alias("band", "key"))
    members = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"members_{seed}") for seed in (1, 2)]
    buckets = dealt.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"), *members).where("n > 1")
    tiles = F.ceil(F.col("size") / TILE_SHINGLES).cast("int")
    first = buckets.groupBy("n", "members_1", "members_2").agg(F.min(F.struct("band", "key", tiles.alias("tiles"))).alias("bucket"))
    return first.select("bucket.*")


def similar_links(docs: DataFrame, nodes: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` whose sets have ``percent`` of their union in common."""
    dealt = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    members = dealt.join(shared_buckets(nodes), ["band", "key"]).checkpoint()
    asked = nodes.join(members.select("node").distinct(), "node")
    sets = sets_of(docs, asked, shingle).join(asked.select("node", "bands", "sketch"), "node")
    # The sets of a very large bucket are dealt into tiles, and each pair of tiles is a group of its own.
    tile = F.pmod(F.xxhash64("node"), "tiles").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiled = members.select("node", "band", "key", tile.alias("tile"), other.alias("other")).select(
        "node", "band", "key", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["band", "key", "low", "high"]):
            if group.num_rows < 2:
                continue
            sets = [np.frombuffer(k, np.uint64) for k in group["keys"].to_pylist()]
            sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint64).reshape(len(sets), -1)
            bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(len(sets), -1)
            if found := linked_pairs(sets, sketches, bands, group["band"][0].as_py(), group["tile"].to_numpy(), percent):
                node = group["node"].to_numpy()
                a, b = np.array(found).T
                yield pa.record_batch([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    order = ["band", "key", "low", "high"]
    return tiled.join(sets, "node").repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, percent: int = 85, shingle: int = 5) -> DataFrame:
    """Classes of documents linked by near-equal sets of ``shingle``-word shingles.

    Two documents are linked when their sets' intersection is at least ``percent`` of their union.
    Returns one row per input row: doc_id, n_shingles (distinct), component_id (the smallest doc_id
    reachable over links) and kept (whether the row's doc_id is that one).

    A null or empty text, or one without words, has no shingles, is linked with nothing and is its
    own class. A row with a null doc_id joins a class but never names it; a class of such rows only
    has a null component_id and keeps none. Repeated rows are kept or dropped together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = signatures(docs, shingle).checkpoint()
    distinct = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.any_value(F.struct("n_shingles", "bands", "sketch")).alias("own"))
    nodes = distinct.select(F.monotonically_increasing_id().alias("node"), "digest", "doc_id", "own.*").checkpoint()
    classes = connected_components(similar_links(docs, nodes, percent, shingle))
    placed = nodes.select("node", "digest", "doc_id").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(least, "component").select("digest", "component_id")
    found = signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
