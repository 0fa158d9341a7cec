"""Exact de-duplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by digest. New rows are
reduced to their distinct digests, those already in the index are removed by a sort-merge
anti-join that reads the index without shuffling it, and the rest is appended.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytefam.llm.text_groups import number_rows, table_name


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case, as 32 bytes; a null text counts as empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lower, 256))


@dataclass
class DigestIndex:
    """The digests seen so far, stored under ``path``.

    ``buckets`` is fixed when the index is made and read back afterwards, so every later run
    joins bucket by bucket. Columns: digest, keep_id (the row that stays), group_size (rows with
    that text in the batch that brought it).
    """

    spark: SparkSession
    path: str
    buckets: int = 64

    def __post_init__(self) -> None:
        layout = f"{self.path}/layout"
        try:
            self.buckets = self.spark.read.schema("buckets int").parquet(layout).first().buckets
        except AnalysisException:
            self.spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.parquet(layout)
        self.table = table_name("digest_index", self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, group_size BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}/digests'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the texts of ``digests`` (doc_id, digest) that the index lacks.

        Of equal new texts the largest doc_id stays. A text already in the index keeps its row.
        """
        distinct = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        new = distinct.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def members(self, digests: DataFrame) -> DataFrame:
        """Each row of ``digests`` with the keep_id and group_size of its text.

        The index is read as plain files here: with both sides shuffled, Spark can split the
        partition of a text that very many rows share.
        """
        plain = self.spark.read.schema(self.rows().schema).parquet(f"{self.path}/digests")
        return digests.join(plain.hint("merge"), "digest")


def exact_duplicates(docs: DataFrame, index: DigestIndex, scratch: str) -> DataFrame:
    """Add ``docs`` to ``index`` and say for each row which row of equal text stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256; one row per input row. Texts are equal
    when they are identical after lower-casing A-Z; null counts as empty. The digests are written
    to the new folder ``scratch`` so the texts are read once. Rows with a null doc_id are compared
    like all others and stay only if no row with an id has their text.
    """
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")).write.parquet(scratch)
    digests = index.spark.read.schema("doc_id long, digest binary").parquet(scratch)
    index.add(digests)
    return index.members(digests).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def keep_one_of_each(docs: DataFrame, index: DigestIndex, scratch: str) -> DataFrame:
    """The rows of ``docs`` whose text is new to ``index``, one for each text, with all their columns.

    The row with the largest doc_id stays; of equal rows one stays. Rows are numbered in a table
    below ``scratch``, so that only digests and numbers are compared and joined.
    """
    numbered = number_rows(docs, f"{scratch}/rows")
    rows = numbered.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), text_digest(F.col("doc.text")).alias("digest"))
    rows.write.parquet(f"{scratch}/new")
    digests = index.spark.read.schema(rows.schema).parquet(f"{scratch}/new")
    new = digests.join(index.rows().select("digest").hint("merge"), "digest", "left_anti")
    # A null doc_id sorts before all others.
    best = new.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("best"))
    best.select("best.row").write.parquet(f"{scratch}/kept")
    index.add(digests)
    kept = index.spark.read.schema("row long").parquet(f"{scratch}/kept")
    return numbered.join(kept, "row", "left_semi").select("doc.*")
