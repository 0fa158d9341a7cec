"""Writers for the feature table: CSV with a header, and LIBSVM text.

Both write a folder of part files, overwriting it. Part files are written by the executors
in parallel, so row order is not the manifest's; do not pair CSV and LIBSVM lines by
position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytefam.functions.vocab import N_BYTES, VOCAB

CSV_SUFFIX = ".csv"
LIBSVM_SUFFIX = ".svm.txt"
FEATURE_NAME = "hex_file_token_count_feature"


def output_names(base: str = FEATURE_NAME, subtrain: bool = False) -> tuple[str, str]:
    """File names of the CSV and LIBSVM outputs; ``.subtrain`` goes before the endings."""
    stem = f"{base}.subtrain" if subtrain else base
    return stem + CSV_SUFFIX, stem + LIBSVM_SUFFIX


def wide_columns(df: DataFrame) -> DataFrame:
    """``ID, Label, 00..FF`` from ``id, label, counts``."""
    return df.select(F.col("id").alias("ID"), F.col("label").alias("Label"),
                     *[F.col("counts")[i].alias(VOCAB[i]) for i in range(N_BYTES)])


def write_feature_csv(df: DataFrame, path: str) -> None:
    """Write ``id, label, counts`` as CSV with the header ``ID,Label,00,…,FF``, overwriting ``path``."""
    (wide_columns(df).write.mode("overwrite")
     .option("header", True)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def libsvm_line(label: Column, counts: Column) -> Column:
    """``label 1:c0 2:c1 … 256:c255``: one-based indices, zero counts written, integers."""
    pairs = F.transform(counts, lambda c, i: F.concat((i + 1).cast("string"), F.lit(":"), c.cast("string")))
    return F.concat_ws(" ", label.cast("string"), F.array_join(pairs, " "))


def write_libsvm(df: DataFrame, path: str) -> None:
    """Write ``id, label, counts`` as LIBSVM text lines (no id, no header), overwriting ``path``."""
    df.select(libsvm_line(F.col("label"), F.col("counts")).alias("value")).write.mode("overwrite").text(path)
