"""Column expressions for the token rule of hex dump lines.

A dump line is split on single spaces. A piece counts as a byte token only when it is
exactly two upper-case hex digits, so addresses, ``??``, lower-case hex, empty pieces
(from double spaces) and tab-joined pieces are all dropped. One trailing carriage return
is removed before splitting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bytefam.functions.vocab import N_BYTES, UNREADABLE, VOCAB


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return (CRLF files), and only one."""
    return F.regexp_replace(line, r"\r\z", "")


def pieces(line: Column) -> Column:
    """Split a line on each single space; two spaces give an empty piece, tabs do not split."""
    return F.split(line, " ", -1)


def is_byte_token(token: Column) -> Column:
    """Exact, case-sensitive membership of the 256-token vocabulary (a hash-set lookup)."""
    return token.isin(VOCAB)


def is_unreadable(token: Column) -> Column:
    return token == F.lit(UNREADABLE)


def byte_value(token: Column) -> Column:
    """Byte value 0..255 of a valid token."""
    return F.conv(token, 16, 10).cast("int")


def token_of(pos: Column) -> Column:
    """Two upper-case hex digits of a byte value."""
    return F.format_string("%02X", pos)


def dense_counts(pairs_map: Column) -> Column:
    """256 counts in byte order from a map of byte value to count; absent bytes give 0."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(N_BYTES - 1)),
        lambda i: F.coalesce(pairs_map[i], F.lit(0).cast("bigint")),
    )


def zero_counts() -> Column:
    """The histogram of a sample without a single valid token."""
    return F.array_repeat(F.lit(0).cast("bigint"), N_BYTES)


def with_total(counts: Column, use: Callable[[Column], Column]) -> Column:
    """``use(total)`` for the sum of an array of counts, which is added up once.

    A sum that is written inside ``transform`` is added up again for every entry.
    """
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, n: a + n)
    return F.transform(F.array(total), use)[0]
