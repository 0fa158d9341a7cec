"""Classes of near-equal shingle sets against a comparison of all pairs, on made-up texts."""

import random
import re

import pytest

from bytefam.llm import odd_sketch

SCHEMA = "doc_id long, text string, node long, band int, sketch string"


def prose(seed, count, words=600):
    return [f"w{random.Random(seed * 7919 + i).randrange(words)}" for i in range(count)]


def changed(words, share, seed):
    source = random.Random(seed)
    return [f"x{source.random()}" if source.random() < share else w for w in words]


def shingles(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows, percent=85):
    sets = [shingles(text) for _, text, *_ in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
    out = []
    for i, (doc_id, *_) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root(j) == root(i) and rows[j][0] is not None]
        least = min(ids, default=None)
        out.append((doc_id, len(sets[i]), least, doc_id is not None and doc_id == least))
    return out


@pytest.fixture(scope="module")
def rows():
    texts = []
    for base in range(8):
        words = prose(base, 150 + 20 * base)
        texts += [" ".join(changed(words, share, 100 * base + k)) for k, share in enumerate([0, 0, 0.005, 0.01, 0.01, 0.02, 0.02, 0.03, 0.05, 0.2])]
    texts += [texts[0].upper(), None, "", " \t\n", "a", "A", "one two three four", "One  two\tthree four", "one two three", "ÀÉ x", " ".join(prose(99, 30_000))]
    out = [(i * 3 % 97, t, 1, 2, "s") for i, t in enumerate(texts)]
    return [*out, out[4], (None, "no id here", 1, None, None), (5, "same id as another text", None, 0, "")]


def key(row):
    return tuple(str(x) for x in row)


@pytest.mark.parametrize("tile", [odd_sketch.TILE_SHINGLES, 500])
def test_classes_equal_those_of_all_pairs(spark, rows, monkeypatch, tile):
    """With tiny tiles, sets of one bucket lie in several groups; the classes must not change."""
    monkeypatch.setattr(odd_sketch, "TILE_SHINGLES", tile)
    found = odd_sketch.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(key, found)) == sorted(map(key, expected(rows)))
    assert len({r.component_id for r in found}) < len({r.doc_id for r in found})


def test_an_empty_table_gives_no_rows(spark):
    assert odd_sketch.near_duplicate_classes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sketches_tell_how_many_samples_differ():
    samples = odd_sketch.np.random.default_rng(3).integers(0, 1 << 32, (1, 320), odd_sketch.np.uint32).repeat(200, axis=0)
    samples[1:, :48] = odd_sketch.np.random.default_rng(4).integers(0, 1 << 32, (199, 48), odd_sketch.np.uint32)
    sketches = odd_sketch.odd_sketches(samples)
    unlike = odd_sketch.np.bitwise_count(sketches[0] ^ sketches[1:]).sum(axis=1)
    # 15 % of the samples differ, the most that alike texts may have on average.
    assert unlike.max() <= odd_sketch.most_differing_bits(85)
    assert abs(unlike.mean() - 256 * (1 - (1 - 2 / 512) ** 96)) < 5
