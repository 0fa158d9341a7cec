"""The token rule, checked against a plain-Python statement of it on made-up lines."""

import pytest
from pyspark.sql import functions as F

from bytefam.functions.tokens import is_byte_token, pieces, strip_cr
from bytefam.functions.vocab import VOCAB

# Made-up dump lines covering the dirty cases: unreadable bytes, lower case, tabs, double
# spaces, one-digit tokens, CRLF endings, a short line and a line holding several addresses.
LINES = [
    "00401A30 8B FF 00 ?? 55 8B EC 83 E4 F8 81 EC 00 00 00 00",
    "00401A40 ?? ?? ?? ?? ?? ?? ?? ?? ?? ?? ?? ?? ?? ?? ?? ??",
    "00401a50 8b ff 00 0a 55 8b ec 83 e4 f8 81 ec 00 00 00 00",
    "00401A60 8B\tFF 00  55 8B EC 8 E4",
    "00401A70 8B FF 00 41\r",
    "00401A80 0D 0A\r\r",
    "00401A90 FF",
    "00401AA0 01 02 03 04 05 06 07 08 09 0A 0B 0C 0D 0E 0F 10 00401AB0 11 12 13",
    "",
    " 41 42 ",
]


def python_tokens(line):
    if line.endswith("\r"):
        line = line[:-1]
    valid = set(VOCAB)
    return [p for p in line.split(" ") if p in valid]


def test_vocab_is_upper_case_hex_in_byte_order():
    assert len(VOCAB) == 256 and VOCAB[0] == "00" and VOCAB[10] == "0A" and VOCAB[255] == "FF"


@pytest.mark.parametrize("line", LINES)
def test_tokens_match_python(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(F.filter(pieces(strip_cr(F.col("line"))), is_byte_token).alias("t")).first()["t"]
    assert got == python_tokens(line)


def test_only_one_carriage_return_is_removed(spark):
    df = spark.createDataFrame([("0D 0A\r\r",)], "line string")
    assert df.select(strip_cr(F.col("line")).alias("l")).first()["l"] == "0D 0A\r"


def test_lower_case_and_unreadable_never_count(spark):
    df = spark.createDataFrame([(t,) for t in ("ff", "?? ", "0a", "F", "FFF", "G1", "1f")], "t string")
    assert df.where(is_byte_token(F.col("t"))).count() == 0
