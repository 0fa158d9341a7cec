"""Byte pairs against a plain count over each file's bytes in order, on made-up lines."""

import random
from collections import Counter

from bytefam.operators.bigrams import BLOCK_LINES, byte_pair_counts


def test_pairs_cross_lines_gaps_and_blocks(spark):
    rnd = random.Random(3)
    lines = []
    for name, step in (("a", 1), ("b", 700), ("c", BLOCK_LINES)):
        for k in range(60):
            tokens = rnd.choices(["00", "0A", "FF", "??", "ff", "", "00401000", "0A\t00"], [8, 8, 8, 2, 1, 1, 1, 1], k=rnd.choice([0, 1, 5]))
            lines.append((f"train/{name}.bytes", k * step, " ".join(tokens) + rnd.choice(["", "\r"])))
    want = Counter()
    for path in {p for p, *_ in lines}:
        run = [t for _, _, line in sorted(x for x in lines if x[0] == path) for t in line.removesuffix("\r").split(" ") if t in ("00", "0A", "FF", "??")]
        want.update((path, a + b) for a, b in zip(run, run[1:]) if "??" not in (a, b))
    rows = lines + lines[::5]
    rnd.shuffle(rows)
    got = byte_pair_counts(spark.createDataFrame(rows, "path string, line_no bigint, line string")).collect()
    assert {(r.path, r.pair): r.n for r in got} == dict(want) and len(got) == len(want)
