"""Reading feature files: positional fields, repeated headers, and rejection of bad lines."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bytefam.sources.feature_csv import HEADER, feature_line_reason, parse_feature_lines, read_feature_csv
from bytefam.sources.sinks import write_feature_csv

GOOD = ",".join(["sampleID1", "3", *[str(i) for i in range(256)]])
ZERO = ",".join(["z2", "9", *["0"] * 256])


def frame(spark, lines):
    return spark.createDataFrame([("f.csv", i, l) for i, l in enumerate(lines)], "file string, line_no bigint, line string")


def test_parses_rows_and_skips_every_header(spark):
    rows = parse_feature_lines(frame(spark, [HEADER, GOOD, HEADER, ZERO]), file=None).collect()
    got = {r.id: (r.label, r.counts) for r in rows}
    assert got == {"sampleID1": ("3", list(range(256))), "z2": ("9", [0] * 256)}


@pytest.mark.parametrize("line,reason", [
    (",".join(["a", "1", *["0"] * 255]), "field_count"),
    (",".join(["a", "1", *["0"] * 257]), "field_count"),
    (",".join(["a", "?", *["0"] * 256]), "label_not_numeric"),
    (",".join(["a", "", *["0"] * 256]), "label_not_numeric"),
    (",".join(["a", "1", "1O", *["0"] * 255]), "count_not_integer"),
    (",".join(["a", "1", "", *["0"] * 255]), "count_not_integer"),
    (GOOD, None),
])
def test_reasons(spark, line, reason):
    got = frame(spark, [line]).select(feature_line_reason(F.col("line")).alias("r")).first()["r"]
    assert got == reason


def test_malformed_line_fails_the_read(spark):
    bad = ",".join(["a", "1", "1O", *["0"] * 255])
    with pytest.raises(PySparkException, match="malformed feature line"):
        parse_feature_lines(frame(spark, [HEADER, GOOD, bad]), file=None).collect()


def test_written_ids_with_quotes_and_commas_read_back(spark, scratch):
    # Made-up ids; real ones are letters and digits.
    rows = [(i, "1", list(range(256))) for i in ("plain", 'q"x', "a,b", 'a,"b')]
    write_feature_csv(spark.createDataFrame(rows, "id string, label string, counts array<bigint>"), f"{scratch}/f")
    assert sorted(map(tuple, read_feature_csv(spark, f"{scratch}/f").collect())) == sorted(rows)


def test_count_beyond_bigint_is_refused(spark):
    line = ",".join(["x", "1", "9" * 20, *["0"] * 255])
    with pytest.raises(Exception, match="count_not_integer"):
        parse_feature_lines(spark.createDataFrame([("f", 1, line)], "file string, line_no long, line string"), None).collect()
