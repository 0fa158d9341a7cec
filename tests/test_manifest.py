"""Label manifests: byte-order marks, repeated headers, quoting and bad lines."""

import pytest

from bytefam.sources.manifest import check_manifest, manifest_fields, parse_manifest

# A made-up manifest with the faults manifests are known to carry.
ROWS = [
    ("m.csv", 1, "﻿\"Id\",\"Class\""),
    ("m.csv", 2, "\"abcID01\",3"),
    ("m.csv", 3, "abc02,1"),
    ("m.csv", 4, ""),
    ("m.csv", 5, "Id,Class"),
    ("m.csv", 7, "\"q\"\"uote\",9"),
    ("m.csv", 8, "abc02,1"),
    ("m.csv", 9, " padded ,2"),
]
BAD = [
    ("bad.csv", 1, "onlyone"),
    ("bad.csv", 2, "a,b,c"),
    ("bad.csv", 3, "x,notanumber"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, "manifest string, line_no bigint, line string")


def test_parse_keeps_ids_and_labels_as_written(spark):
    got = sorted((r.line_no, r.id, r.label) for r in parse_manifest(frame(spark, ROWS)).collect())
    assert got == [(2, "abcID01", "3"), (3, "abc02", "1"), (7, 'q"uote', "9"), (8, "abc02", "1"),
                   (9, " padded ", "2")]


def test_headers_and_blank_lines_are_recognised(spark):
    parsed = {r.line_no: r for r in manifest_fields(frame(spark, ROWS)).collect()}
    assert parsed[1].is_header and parsed[5].is_header and parsed[4].is_blank
    assert not parsed[2].is_header


def test_strict_parse_fails_on_lines_without_two_fields(spark):
    with pytest.raises(ValueError, match="exactly two fields"):
        check_manifest(frame(spark, ROWS + BAD[:2]))


def test_lenient_parse_skips_bad_lines(spark):
    got = parse_manifest(frame(spark, BAD), strict=False).collect()
    assert [(r.id, r.label) for r in got] == [("x", "notanumber")]


def test_quoted_csv_matches_python_csv(spark):
    import csv
    import io
    import random

    rnd = random.Random(3)
    chars = 'abcXYZ09ID_ ",é'
    rows, expected = [], []
    for i in range(200):
        ident = "".join(rnd.choice(chars) for _ in range(rnd.randint(1, 8)))
        if ident == "Id":
            continue
        label = str(rnd.randint(1, 9))
        buf = io.StringIO()
        csv.writer(buf, quoting=rnd.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), lineterminator="").writerow([ident, label])
        rows.append(("m.csv", i, buf.getvalue()))
        expected.append((i, ident, label))
    got = sorted((r.line_no, r.id, r.label) for r in parse_manifest(frame(spark, rows)).collect())
    assert got == expected
