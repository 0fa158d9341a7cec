"""The corpus as a folder of Parquet tables, one per name.

``dump_files`` lists the dump files, ``dump_lines`` holds their text lines (not in file
order, some delivered twice), ``manifest_lines`` and ``feature_csv`` hold the raw lines of
label manifests and of feature files written earlier, and ``families`` names the classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("dump_files", "dump_lines", "manifest_lines", "feature_csv", "families")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Corpus:
    """Lazy handles on the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)

    @property
    def dump_files(self) -> DataFrame:
        return self.table("dump_files")

    @property
    def dump_lines(self) -> DataFrame:
        return self.table("dump_lines")

    @property
    def manifest_lines(self) -> DataFrame:
        return self.table("manifest_lines")

    @property
    def feature_csv(self) -> DataFrame:
        return self.table("feature_csv")

    @property
    def families(self) -> DataFrame:
        return self.table("families")
