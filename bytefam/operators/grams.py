"""Four-byte sequences of dump files: nearly equal files, and signatures that tell a family from all others.

A file's content is the set of its distinct sequences of four adjacent readable bytes, also across
line ends. A sequence is held as one number. The set of a file is cut into slices by the hash of the
sequences, so a very large file is no large value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytefam.functions.batches import UNREADABLE_VALUE, block_values, some_rows
from bytefam.session import ensure_checkpoint_dir
from bytefam.sources.dumps import lines_in_blocks

SIZE = 4
#: Line numbers in a block.
BLOCK_LINES = 65_536
#: Slices of a file's set.
SLICES = 16
#: Sequences that a task holds before it deals them out, and that are compared at once.
HELD, COMPARED = 1 << 22, 1 << 22
#: Bands of least hashes, and hashes in each: files with 80 % in common miss all bands in 1 of 190 cases.
BANDS, ROWS = 10, 4

_BLOCK = pa.schema([("path", pa.string()), ("block", pa.int64()), ("head", pa.binary()), ("tail", pa.binary()), ("grams", pa.binary())])
_SET = pa.schema([("path", pa.string()), ("grams", pa.binary())])
_SLICE = pa.schema([("path", pa.string()), ("slice", pa.int32()), ("grams", pa.binary())])
_SKETCH = pa.schema([*_SLICE, ("n", pa.int64()), ("one", pa.int64()), ("two", pa.int64()), ("least", pa.list_(pa.int64()))])
_DEALT = pa.schema([("slice", pa.int32()), ("grams", pa.binary()), ("files", pa.binary()), ("labels", pa.binary())])


def grams_of(values: np.ndarray) -> np.ndarray:
    """The distinct sequences of four readable bytes in a run of values, as numbers in order."""
    if len(values) < SIZE:
        return np.empty(0, np.uint32)
    n = len(values) - SIZE + 1
    v, readable = values.astype(np.uint32), values != UNREADABLE_VALUE
    gram, whole = np.zeros(n, np.uint32), np.ones(n, bool)
    for k in range(SIZE):
        gram = (gram << np.uint32(8)) | (v[k : k + n] & np.uint32(255))
        whole &= readable[k : k + n]
    return np.unique(gram[whole])


def hashed(grams: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well mixed 64-bit hashes of sequences."""
    x = (grams.astype(np.uint64) + np.uint64(seed + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def cut(grams: np.ndarray, slices: int) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers and places of the slices that hold any of ``grams``, the places in order."""
    own = (hashed(grams) % np.uint64(slices)).astype(np.uint16)
    order = np.argsort(own, kind="stable")
    ends = np.cumsum(np.bincount(own, minlength=slices))
    for k in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
        yield k, order[ends[k - 1] if k else 0 : ends[k]]


def _block_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge = SIZE - 1
    return some_rows(((path, block, v[:edge].astype(np.int16).tobytes(), v[-edge:].astype(np.int16).tobytes(), grams_of(v).tobytes())
                      for path, block, v in block_values(batches)), _BLOCK)


def _grams_between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences that cross from one block to the next, from the ends of a file's blocks in order."""
    def rows() -> Iterator[tuple]:
        own, before = None, np.empty(0, np.int16)
        for batch in batches:
            for path, _, head, tail in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                head, tail = np.frombuffer(head, np.int16), np.frombuffer(tail, np.int16)
                if path == own:
                    found = grams_of(np.append(before, head))
                    if len(found):
                        yield path, found.tobytes()
                # A very short block leaves some of the blocks before it in reach.
                before = np.append(before, tail)[1 - SIZE :] if path == own else tail
                own = path

    return some_rows(rows(), _SET)


def gram_sets(lines: DataFrame) -> DataFrame:
    """``path, grams``: the distinct sequences of each file, in one or more rows that may overlap."""
    ensure_checkpoint_dir(lines.sparkSession)
    blocks = lines_in_blocks(lines, BLOCK_LINES).mapInArrow(_block_grams, "path string, block long, head binary, tail binary, grams binary").checkpoint()
    ends = blocks.select("path", "block", "head", "tail").repartition("path").sortWithinPartitions("path", "block")
    return blocks.select("path", "grams").where(F.length("grams") > 0).union(ends.mapInArrow(_grams_between, "path string, grams binary"))


def gram_text(gram: F.Column) -> F.Column:
    """Eight hex digits of a sequence's number."""
    return F.lpad(F.hex(gram), 2 * SIZE, "0")


def byte_grams(lines: DataFrame) -> DataFrame:
    """``path, gram``: the distinct sequences of four readable bytes of each file, as hex digits."""
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((path, np.frombuffer(grams, np.uint32).astype(np.int64)) for batch in batches for path, grams in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        return some_rows(rows, pa.schema([("path", pa.string()), ("grams", pa.list_(pa.int64()))]))

    return gram_sets(lines).mapInArrow(single, "path string, grams array<bigint>").select("path", F.explode("grams").alias("gram")).distinct().select("path", gram_text(F.col("gram")).alias("gram"))


def _cut_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for path, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                grams = np.frombuffer(data, np.uint32)
                for k, at in cut(grams, SLICES):
                    yield path, k, grams[at].tobytes()

    return some_rows(rows(), _SLICE)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slice with its size, two hashes of its whole content and the least of each of many hashes."""
    factors = hashed(np.arange(BANDS * ROWS, dtype=np.uint32), 7) | np.uint64(1)

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for path, k, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                grams = np.frombuffer(parts[0], np.uint32) if len(parts) == 1 else np.unique(np.concatenate([np.frombuffer(p, np.uint32) for p in parts]))
                one, two = hashed(grams, 1), hashed(grams, 2)
                least = np.array([(one * f).min() for f in factors]).view(np.int64)
                yield path, k, grams.tobytes(), len(grams), int(np.bitwise_xor.reduce(one).view(np.int64)), int(np.bitwise_xor.reduce(two).view(np.int64)), least

    return some_rows(rows(), _SKETCH)


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *keys, a, b = batch.columns
        n = [len(np.intersect1d(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), assume_unique=True)) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*keys, pa.array(n, pa.int64())], names=["lead_a", "lead_b", "n_a", "n_b", "common"])


def near_copies(lines: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``path_a, path_b, similarity``: pairs of files that share most of their four-byte sequences.

    The similarity is exact: sequences that both files hold, divided by those that at least one
    holds. Files with equal sets are compared as one and always found. Other pairs are looked for
    among files that agree in a band of least hashes; at a similarity of 0.8, 1 of 190 is missed.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    parts = gram_sets(lines).mapInArrow(_cut_sets, "path string, slice int, grams binary").groupBy("path", "slice").agg(F.collect_list("grams").alias("parts"))
    sets = parts.mapInArrow(_sketch, "path string, slice int, grams binary, n bigint, one bigint, two bigint, least array<bigint>").checkpoint()
    hashes = [F.min(F.col("least")[i]).alias(f"h{i}") for i in range(BANDS * ROWS)]
    files = sets.groupBy("path").agg(F.sum("n").alias("n"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"), *hashes)
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"h{i}" for i in range(b * ROWS, (b + 1) * ROWS)]) for b in range(BANDS)])
    files = files.select("path", "n", F.struct("n", "one", "two").alias("content"), bands.alias("bands")).checkpoint()
    classes = files.groupBy("content").agg(F.min("path").alias("lead"), F.min("n").alias("n"), F.any_value("bands").alias("bands")).checkpoint()

    banded = classes.select("lead", "n", F.explode("bands").alias("band"))
    one, two = banded.select("band", F.col("lead").alias("lead_a"), F.col("n").alias("n_a")), banded.select("band", F.col("lead").alias("lead_b"), F.col("n").alias("n_b"))
    # Sets too different in size can't be alike.
    possible = F.expr("lead_a < lead_b") & (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
    pairs = one.join(two, "band").where(possible).select("lead_a", "lead_b", "n_a", "n_b").distinct()
    first = pairs.join(sets.select(F.col("path").alias("lead_a"), "slice", F.col("grams").alias("a")), "lead_a")
    both = first.join(sets.select(F.col("path").alias("lead_b"), "slice", F.col("grams").alias("b")), ["lead_b", "slice"]).select("lead_a", "lead_b", "n_a", "n_b", "a", "b")
    common = both.mapInArrow(_common, "lead_a string, lead_b string, n_a bigint, n_b bigint, common bigint").groupBy("lead_a", "lead_b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    alike = common.select("lead_a", "lead_b", (F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))).alias("similarity")).where(F.col("similarity") >= similarity)

    every = alike.union(classes.select("lead", "lead", F.lit(1.0)))
    members = files.join(classes.select("content", "lead"), "content").select("lead", "path")
    found = every.join(members.select(F.col("lead").alias("lead_a"), F.col("path").alias("a")), "lead_a").join(members.select(F.col("lead").alias("lead_b"), F.col("path").alias("b")), "lead_b")
    within = F.expr("lead_a <> lead_b OR a < b")
    return found.where(within).select(F.least("a", "b").alias("path_a"), F.greatest("a", "b").alias("path_b"), "similarity")


def signature_candidates(rows: DataFrame, sets: DataFrame, others_share: float = 0.01, least_files: int = 2, least_share: float = 0.05) -> DataFrame:
    """``id, gram``: all files that hold a sequence which may be a signature of some family.

    ``rows`` has id and label, ``sets`` id and grams as in :func:`gram_sets`. The limits are those of
    :func:`family_signatures`. Sequences are dealt out by their hash, so each is judged once, with
    all files that hold it; only the sizes of the families reach the driver.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.select("id", "label").distinct()
    sizes = {r.label: r.size for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_files).collect()}
    number = {label: k for k, label in enumerate(sizes)}
    files = rows.groupBy("id").agg(F.collect_list("label").alias("labels")).withColumn("file", F.monotonically_increasing_id()).checkpoint()
    n_files, size = files.count(), np.array([*sizes.values(), 0])
    needed, most = np.maximum(least_files, size * least_share), others_share * (n_files - size)
    owned = sets.join(files, "id").select("file", "labels", "grams").withColumn("n", F.length("grams") / SIZE).checkpoint()
    slices = max(spark.sparkContext.defaultParallelism, int(owned.agg(F.sum("n")).first()[0] or 0) // COMPARED)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send(held: list[tuple]) -> Iterator[tuple]:
            grams, sizes = np.concatenate([g for g, *_ in held]), [len(g) for g, *_ in held]
            file, label = (np.repeat(np.array([h[k] for h in held], t), sizes) for k, t in ((1, np.int64), (2, np.int32)))
            for k, at in cut(grams, slices):
                yield k, grams[at].tobytes(), file[at].tobytes(), label[at].tobytes()

        def dealt() -> Iterator[tuple]:
            held, total = [], 0
            for batch in batches:
                for file, labels, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    # A family too small for any signature still counts among the others.
                    held += [(np.frombuffer(data, np.uint32), file, number.get(label, len(number))) for label in labels]
                    total += len(data) // SIZE * len(labels)
                    if total > HELD:
                        yield from send(held)
                        held, total = [], 0
            if held:
                yield from send(held)

        return some_rows(dealt(), _DEALT)

    def judge(parts: list[tuple]) -> Iterator[tuple]:
        gram, file, label = (np.concatenate([np.frombuffer(p[k], t) for p in parts]) for k, t in enumerate((np.uint32, np.int64, np.int32)))
        order = np.lexsort((label, file, gram))
        gram, file, label = gram[order], file[order], label[order]
        new_file = np.append(True, (gram[1:] != gram[:-1]) | (file[1:] != file[:-1]))
        once = new_file | np.append(True, label[1:] != label[:-1])
        group = np.cumsum(np.append(True, gram[1:] != gram[:-1])) - 1
        n_all = np.bincount(group[new_file])
        often = once & (n_all >= needed[:-1].min(initial=np.inf))[group]
        pair, n = np.unique(group[often] * len(size) + label[often], return_counts=True)
        of, family = pair // len(size), pair % len(size)
        good = (family < len(number)) & (n >= needed[family]) & (n_all[of] - n <= most[family])
        keep = np.zeros(len(n_all), bool)
        keep[of[good]] = True
        at = np.flatnonzero(new_file & keep[group])
        if len(at):
            yield file[at], gram[at].astype(np.int64)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = None, []
        for batch in batches:
            for k, *part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if k != own and held:
                    yield from (pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["file", "gram"]) for found in judge(held))
                    held = []
                own = k
                held.append(part)
        if held:
            yield from (pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["file", "gram"]) for found in judge(held))

    parts = owned.select("file", "labels", "grams").mapInArrow(deal, "slice int, grams binary, files binary, labels binary")
    found = parts.repartition(slices, "slice").sortWithinPartitions("slice").mapInArrow(choose, "file bigint, gram bigint")
    return found.join(files.select("file", "id"), "file").select("id", gram_text(F.col("gram")).alias("gram"))


def family_signatures(rows: DataFrame, grams: DataFrame, others_share: float = 0.01, least_files: int = 2, least_share: float = 0.05) -> DataFrame:
    """``label, step, signature, n_new, n_family, n_other``: few sequences that together catch many files of a family.

    ``rows`` has id and label, ``grams`` id and gram. A family's candidates are sequences that at most
    ``others_share`` of all other files hold. Each step takes the candidate that catches most files not
    caught yet, the smallest one of equals, as long as it catches ``least_files`` and ``least_share``
    of the family. All families take their steps together, so there are at most 1 / ``least_share``.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.select("id", "label").distinct().checkpoint()
    n_files = rows.select("id").distinct().count()
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    listed = grams.join(rows.select("id").distinct(), "id", "left_semi").checkpoint()
    holders = listed.groupBy("gram").agg(F.count(F.lit(1)).alias("n_all"))
    by_family = listed.join(rows, "id").groupBy("label", "gram").agg(F.count(F.lit(1)).alias("n_family"))
    needed = F.greatest(F.lit(least_files), F.col("size") * least_share)
    candidates = by_family.join(sizes, "label").where(F.col("n_family") >= needed).join(holders, "gram").withColumn("n_other", F.col("n_all") - F.col("n_family"))
    candidates = candidates.where(F.col("n_other") <= others_share * (n_files - F.col("size"))).select("label", "gram", "size", "n_family", "n_other")
    held = listed.join(rows, "id").join(candidates, ["label", "gram"]).checkpoint()

    chosen, step = [], 0
    while not held.isEmpty():
        step += 1
        counts = held.groupBy("label", "gram", "size", "n_family", "n_other").agg(F.count(F.lit(1)).alias("n_new")).where(F.col("n_new") >= needed)
        # The greatest count first, then the smallest sequence.
        best = counts.groupBy("label").agg(F.min(F.struct((-F.col("n_new")).alias("order"), "gram", "n_new", "n_family", "n_other")).alias("best")).checkpoint()
        chosen.append(best.select("label", F.lit(step).alias("step"), F.col("best.gram").alias("signature"), "best.n_new", "best.n_family", "best.n_other"))
        caught = held.join(best.select("label", F.col("best.gram").alias("gram")), ["label", "gram"], "left_semi").select("label", "id")
        held = held.join(best.select("label"), "label", "left_semi").join(caught, ["label", "id"], "left_anti").checkpoint()
    if not chosen:
        return spark.createDataFrame([], "label string, step int, signature string, n_new bigint, n_family bigint, n_other bigint")
    every = chosen[0]
    for more in chosen[1:]:
        every = every.union(more)
    return every
