"""Feature files: one comma-separated line per sample, ``id, label`` and 256 byte counts.

Fields are positional and header names are ignored. A header is a line whose first field
is exactly ``ID``; it may occur more than once (one per part file). Anything else must
have 258 fields, a numeric label and whole-number counts, or reading fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytefam.functions.csvline import QUOTED_FIELD, fail_unless, first_csv_field, is_decimal_number, is_whole_number
from bytefam.functions.vocab import N_BYTES, VOCAB

FEATURE_FILE = "hex_file_token_count_feature.csv"
N_FIELDS = N_BYTES + 2
HEADER = ",".join(["ID", "Label", *VOCAB])


def _fields(line: Column) -> Column:
    """The fields of a line; a quoted id may hold commas, so only ``first_csv_field`` tells it."""
    return F.split(F.regexp_replace(line, f"^{QUOTED_FIELD}", "id"), ",", -1)


def feature_line_reason(line: Column, quoted_ids: bool = True) -> Column:
    """Why a data line would be rejected (first match wins), null for a clean line.

    Without ``quoted_ids`` the line is split on every comma.
    """
    f = _fields(line) if quoted_ids else F.split(line, ",", -1)
    counts = F.slice(f, 3, N_BYTES)
    bad_count = F.exists(counts, lambda x: ~is_whole_number(x) | x.try_cast("bigint").isNull())
    return (F.when(F.size(f) != N_FIELDS, F.lit("field_count"))
            .when(~is_decimal_number(f[1]), F.lit("label_not_numeric"))
            .when(bad_count, F.lit("count_not_integer")))


def is_header(line: Column) -> Column:
    return F.substring_index(line, ",", 1) == "ID"


def parse_feature_lines(lines: DataFrame, file: str | None = FEATURE_FILE) -> DataFrame:
    """Data lines of a feature file as ``id, label, counts`` (strings, strings, 256 bigints).

    A malformed line stops the job, naming the line; the check runs in the same pass.
    """
    if file is not None:
        lines = lines.where(F.col("file") == file)
    header = is_header(F.col("line"))
    reason = feature_line_reason(F.col("line"))
    # The header test sits inside the check too, so the check holds whatever order the
    # optimizer gives the conjuncts; the counts use try_cast because inferred filters may
    # read them before the header line is dropped. Data lines reaching the output passed
    # the check, so no count is null there.
    checked = lines.where(~header).where(fail_unless(
        header | reason.isNull(),
        F.concat(F.lit("malformed feature line ("), reason, F.lit("): "), F.substring(F.col("line"), 1, 80))))
    f = _fields(F.col("line"))
    return checked.select(
        first_csv_field(F.col("line")).alias("id"), f[1].alias("label"),
        F.transform(F.slice(f, 3, N_BYTES), lambda x: x.try_cast("bigint")).alias("counts"))


def read_feature_text(spark: SparkSession, path: str) -> DataFrame:
    """Feature files on disk as ``file, line_no, line``; ``line_no`` orders, not positions."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_name").alias("file"),
                    F.monotonically_increasing_id().alias("line_no"),
                    F.col("value").alias("line")))


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written feature table (a file or a folder of part files) as ``id, label, counts``."""
    return parse_feature_lines(read_feature_text(spark, path), file=None)
