"""Near copies and family signatures against plain sets, on made-up dumps."""

import random

from bytefam.operators.grams import byte_grams, family_signatures, gram_sets, near_copies, signature_candidates

SCHEMA = "path string, line_no bigint, line string"


def dumps():
    rnd, out = random.Random(8), {}
    for base in range(6):
        data = [f"{rnd.randrange(256):02X}" for _ in range(400)]
        for k, changes in enumerate([0, 0, 2, 6, 12, 14, 60]):
            copy = list(data)
            for i in rnd.sample(range(400), changes):
                copy[i] = rnd.choice(["??", "00", "AB"])
            out[f"train/{base}-{k}.bytes"] = copy
    return out | {"subtrain/short.bytes": ["00", "01", "02"], "subtrain/a.bytes": ["00"] * 9, "train/b.bytes": ["00"] * 4}


def as_lines(files):
    rnd, lines = random.Random(1), []
    for path, data in files.items():
        at = k = 0
        while at < len(data):
            cut = rnd.choice([1, 2, 7, 16])
            lines.append((path, k, " ".join(["00401000", *data[at : at + cut]])))
            at, k = at + cut, k + rnd.choice([1, 90])
    return lines + lines[::5]


def sets(files):
    return {p: {"".join(d[i : i + 4]) for i in range(len(d) - 3) if "??" not in d[i : i + 4]} for p, d in files.items()}


def test_near_copies_equal_all_pairs(spark):
    files = dumps()
    content = sets(files)
    want = {(a, b): len(x & y) / len(x | y) for a, x in content.items() for b, y in content.items() if a < b and x and y and len(x & y) >= 0.8 * len(x | y)}
    rows = near_copies(spark.createDataFrame(as_lines(files), SCHEMA)).collect()
    found = {(r.path_a, r.path_b): r.similarity for r in rows}
    assert len(found) == len(rows) and found.items() <= want.items() and len(found) >= 0.9 * len(want) > 20
    assert all(pair in found for pair, s in want.items() if s == 1)
    assert ("subtrain/a.bytes", "train/b.bytes") in found


def plain_signatures(rows, content):
    out, ids = [], {i for i, _ in rows}
    for label in {x for _, x in rows}:
        family = {i for i, x in rows if x == label}
        holders = {}
        for i in ids:
            for g in content[i]:
                holders.setdefault(g, set()).add(i)
        options = {g: h & family for g, h in holders.items() if len(h - family) <= 0.01 * len(ids - family)}
        left, step = set(family), 0
        while options:
            gram = min(options, key=lambda g: (-len(options[g] & left), g))
            new = len(options[gram] & left)
            if new < 2 or new < 0.05 * len(family):
                break
            step += 1
            out.append((label, step, gram, new, len(options[gram]), len(holders[gram] - family)))
            left -= options[gram]
    return sorted(out)


def marked_files():
    rnd = random.Random(2)
    marks = [["DE", "AD", f"{k:02X}", f"{label:02X}"] for label in range(3) for k in range(4)]
    rows, files = [], {}
    for i in range(150):
        label = i % 3
        data = [rnd.choice(["00", "01", "02"]) for _ in range(30)]
        for k in rnd.sample(range(4), rnd.choice([0, 1, 2])):
            data += marks[4 * label + k] + ["??"]
        if i == 7:
            data += marks[0]
        files[f"s{i}"] = data
        rows.append((f"s{i}", str(label + 1)))
    return rows + [rows[0], ("s1", "1"), ("s2", "9")], files


def test_signatures_equal_plain_greedy_steps(spark):
    rows, files = marked_files()
    found = family_signatures(spark.createDataFrame(rows, "id string, label string"), byte_grams(spark.createDataFrame(as_lines(files), SCHEMA)).withColumnRenamed("path", "id")).collect()
    want = plain_signatures(set(rows), sets(files))
    assert sorted(map(tuple, found)) == want and len(want) > 6


def test_candidates_hold_all_signatures_and_little_else(spark):
    rows, files = marked_files()
    table = spark.createDataFrame(rows, "id string, label string")
    candidates = signature_candidates(table, gram_sets(spark.createDataFrame(as_lines(files), SCHEMA)).withColumnRenamed("path", "id")).checkpoint()
    content = sets(files)
    common = {"".join(g) for g in content["s0"]} - {r.gram for r in candidates.collect()}
    assert candidates.count() == candidates.distinct().count() < sum(map(len, content.values())) / 4 and common
    assert sorted(map(tuple, family_signatures(table, candidates).collect())) == plain_signatures(set(rows), content)
