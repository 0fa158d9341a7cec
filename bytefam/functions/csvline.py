"""Column expressions that parse raw CSV text lines.

Label manifests are real CSV: a field may be quoted (``"abc"``, with ``""`` for a quote
inside), and a header line may carry a byte-order mark. Feature files are plain
comma-separated integers and are split on every comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: a quoted field with doubled quotes inside, or a run without commas.
QUOTED_FIELD = r'"(?:[^"]|"")*"'
CSV_FIELD = rf"({QUOTED_FIELD}|[^,]*)"
TWO_FIELDS = rf"^{CSV_FIELD},{CSV_FIELD}\z"

# A whole number, and a decimal number with an optional exponent, as plain text.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

BOM = "\ufeff"


def strip_bom(line: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(line, f"^{BOM}", "")


def unquote(field: Column) -> Column:
    """Remove the quotes around a quoted CSV field and undouble quotes inside it."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_field_count(line: Column) -> Column:
    """Number of CSV fields: commas outside quoted fields, plus one."""
    return F.size(F.split(F.regexp_replace(line, QUOTED_FIELD, ""), ",", -1))


def first_csv_field(line: Column) -> Column:
    """The first field of a CSV line, unquoted."""
    return unquote(F.regexp_extract(line, f"^{CSV_FIELD}", 1))


def two_fields(line: Column) -> tuple[Column, Column]:
    """Both fields of a two-field CSV line, unquoted; meaningful only when there are two."""
    return (
        unquote(F.regexp_extract(line, TWO_FIELDS, 1)),
        unquote(F.regexp_extract(line, TWO_FIELDS, 2)),
    )


def is_whole_number(text: Column) -> Column:
    return F.coalesce(text.rlike(WHOLE_NUMBER), F.lit(False))


def is_decimal_number(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_NUMBER), F.lit(False))


def fail_unless(ok: Column, message: Column) -> Column:
    """A predicate that is true where ``ok`` holds and stops the job with ``message`` elsewhere.

    Used as a filter so the check runs on the executors in the same pass as the work,
    and is never pruned away with an unused column.
    """
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))
