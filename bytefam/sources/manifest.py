"""Label manifests: CSV lines of sample id and class label.

A manifest may start with a byte-order mark, repeat its header (``Id,Class`` or
``"Id","Class"``), contain blank lines and quote its ids. Parsing keeps the id and the
label as strings exactly as written, apart from the quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytefam.functions.csvline import csv_field_count, first_csv_field, strip_bom, two_fields

TRAIN_MANIFEST = "trainLabels.csv"
SUBTRAIN_MANIFEST = "subtrainLabels.csv"


def manifest_fields(lines: DataFrame) -> DataFrame:
    """Every manifest line with its parse: ``is_blank``, ``is_header``, ``n_fields``, ``id``, ``label``.

    Input columns: ``manifest, line_no, line``. ``id`` and ``label`` are null unless the line
    has exactly two fields.
    """
    clean = strip_bom(F.col("line"))
    fid, flabel = two_fields(clean)
    n_fields = csv_field_count(clean)
    return lines.select(
        "manifest", "line_no", "line",
        (clean == "").alias("is_blank"),
        ((clean != "") & (first_csv_field(clean) == "Id")).alias("is_header"),
        n_fields.alias("n_fields"),
        F.when(n_fields == 2, fid).alias("id"),
        F.when(n_fields == 2, flabel).alias("label"),
    )


def data_lines(lines: DataFrame, manifest: str | None = None) -> DataFrame:
    """Manifest lines that are neither blank nor a header, parsed."""
    if manifest is not None:
        lines = lines.where(F.col("manifest") == manifest)
    return manifest_fields(lines).where(~F.col("is_blank") & ~F.col("is_header"))


def malformed_lines(lines: DataFrame, manifest: str | None = None) -> DataFrame:
    """Data lines that do not have exactly two fields."""
    return data_lines(lines, manifest).where(F.col("n_fields") != 2)


def check_manifest(lines: DataFrame, manifest: str | None = None, show: int = 10) -> None:
    """Raise ``ValueError`` naming up to ``show`` malformed lines; reads only the manifest."""
    bad = malformed_lines(lines, manifest).select("manifest", "line_no", "line").limit(show).collect()
    if bad:
        listed = "; ".join(f"{r.manifest}:{r.line_no}: {r.line!r}" for r in bad)
        raise ValueError(f"manifest lines without exactly two fields: {listed}")


def parse_manifest(lines: DataFrame, manifest: str | None = None, strict: bool = True) -> DataFrame:
    """Manifest data rows as ``manifest, line_no, id, label``.

    ``strict`` fails on a line without exactly two fields, as extraction does; otherwise
    such lines are skipped, as the manifest reports do.
    """
    if strict:
        check_manifest(lines, manifest)
    return (data_lines(lines, manifest).where(F.col("n_fields") == 2)
            .select("manifest", "line_no", "id", "label"))


def read_manifest_text(spark: SparkSession, path: str) -> DataFrame:
    """Manifest files on disk as ``manifest, line_no, line``.

    ``line_no`` orders the lines of a file but is not their position.
    """
    return (spark.read.text(path)
            .select(F.col("_metadata.file_name").alias("manifest"),
                    F.monotonically_increasing_id().alias("line_no"),
                    F.col("value").alias("line")))
