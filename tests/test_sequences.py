"""Signatures and regions against plain Python over each file's bytes in order, on made-up lines."""

import math
import random
import re
from collections import Counter

import pytest

from bytefam.operators.sequences import SIGNATURES, map_regions, scan_signatures

SCHEMA = "path string, line_no bigint, line string"


def sequence(lines, path):
    """The file's known tokens in order, each with its line_no."""
    mine = sorted({(n, line) for p, n, line in lines if p == path})
    return [(t, n) for n, line in mine for t in line.removesuffix("\r").split(" ") if re.fullmatch("[0-9A-F]{2}|[?]{2}", t)]


@pytest.fixture(scope="module")
def lines():
    rnd, out = random.Random(4), []
    tokens = ["4D", "5A", "0F", "31", "E8", "00", "90", "68", "??", "e8", "", "00401000", "90\t90"]
    weights = [4, 4, 2, 2, 5, 14, 14, 5, 4, 1, 1, 1, 1]
    for name, step, most in (("a", 1, 5), ("b", 3, 1), ("c", 97, 2), ("d", 1, 300), ("e", 5, 0)):
        for k in range(400):
            out.append((f"train/{name}.bytes", k * step, " ".join(rnd.choices(tokens, weights, k=rnd.choice([0, 1, most]))) + rnd.choice(["", "\r"])))
    return out + out[::7]


@pytest.mark.parametrize("block_lines", [1, 4, 256])
def test_signatures_are_found_across_lines_and_blocks(spark, lines, block_lines):
    want = {}
    for path in {p for p, *_ in lines}:
        run = sequence(lines, path)
        for name, signature in SIGNATURES.items():
            wanted = signature.split(" ")
            at = [i for i in range(len(run) - len(wanted) + 1) if all(w in ("*", t) for w, (t, _) in zip(wanted, run[i:]))]
            if at:
                want[path, name] = (len(at), run[at[0]][1])
    found = scan_signatures(spark.createDataFrame(lines, SCHEMA), block_lines=block_lines).collect()
    assert {(r.path, r.signature): (r.n, r.first_line_no) for r in found} == want and len(found) == len(want) > 15


def test_malformed_signatures_are_refused(spark, lines):
    for bad in ("4d 5a", "4D5A", "", "?? 00"):
        with pytest.raises(ValueError, match="signature"):
            scan_signatures(spark.createDataFrame(lines[:1], SCHEMA), {"bad": bad})


def entropy(tokens):
    counts = Counter(t for t in tokens if t != "??")
    total = sum(counts.values())
    return -sum(n / total * math.log2(n / total) for n in counts.values()) if total else None


@pytest.mark.parametrize("size, block_lines", [(16, 3), (256, 256), (5, 1)])
def test_regions_cover_each_file(spark, size, block_lines):
    rnd, lines = random.Random(9), []
    for name, count in (("a", 700), ("b", 3), ("c", 64), ("d", 0), ("e", 2000)):
        run = []
        while len(run) < count:
            kind = rnd.choice(["plain", "packed", "unreadable"])
            run += [{"plain": "00", "packed": f"{rnd.randrange(256):02X}", "unreadable": "??"}[kind] for _ in range(rnd.randrange(1, 4 * size))]
        run, k = run[:count], 0
        while run:
            cut = rnd.choice([0, 1, 16, 40])
            lines.append((f"train/{name}.bytes", k, " ".join(["00401000", *run[:cut]])))
            run, k = run[cut:], k + rnd.choice([1, 5])
    bits = 6.8 if size == 256 else 2.0
    want = []
    for path in {p for p, *_ in lines}:
        run = [t for t, _ in sequence(lines, path)]
        cells = [run[i * size : (i + 1) * size] for i in range(len(run) // size)] or [[]]
        cells[-1] = run[(len(cells) - 1) * size :]
        regions = []
        for cell in cells if run else []:
            kind = "unreadable" if 2 * cell.count("??") > len(cell) else "packed" if entropy(cell) >= bits else "plain"
            if regions and regions[-1][0] == kind:
                regions[-1][1].extend(cell)
            else:
                regions.append((kind, list(cell)))
        at = 0
        for kind, tokens in regions:
            want.append((path, at, len(tokens), kind, entropy(tokens)))
            at += len(tokens)
    found = map_regions(spark.createDataFrame(lines, SCHEMA), size, bits, block_lines).collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(w[:4] for w in want)
    for a, b in zip(sorted(tuple(r)[:4] + (r.entropy,) for r in found), sorted(want), strict=True):
        assert a[4] == b[4] or a[4] == pytest.approx(b[4], abs=1e-9)
