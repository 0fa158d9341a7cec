"""Restartable extraction and in-place merges of histogram tables.

Resumable extraction works in two committed stages under one output folder:

1. ``_work/histograms``: the histograms of every file of the folder, written once by one
   pass over the lines and partitioned by ``chunk = pmod(xxhash64(id), n_chunks)``.
2. ``_work/rows/chunk=k``: the feature rows of the manifest ids in chunk ``k``. A chunk is
   written with overwrite, then recorded in ``_work/ledger/chunk=k``. A restart skips
   recorded chunks and rewrites any chunk that was written but not recorded, so no row is
   written twice. When every chunk is recorded the CSV and LIBSVM outputs are written.

Stage 1 is skipped on restart once its ``_SUCCESS`` marker exists. Each chunk reads only
its own partition of the histograms.

The merge keeps a Parquet table partitioned by ``bucket = pmod(xxhash64(id), n_buckets)``.
Merged buckets are staged in a new folder, then swapped in with dynamic partition
overwrite, so untouched buckets are never rewritten and running a merge again changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytefam.operators.histogram import attach_labels
from bytefam.plans.jobs import folder_histograms, write_features
from bytefam.session import run_folder
from bytefam.sources.dumps import TRAIN, check_files_exist, folder_files, lines_of
from bytefam.sources.manifest import TRAIN_MANIFEST, parse_manifest
from bytefam.sources.tables import Corpus


def _bucket(id_col: F.Column, n: int) -> F.Column:
    return F.pmod(F.xxhash64(id_col), F.lit(n)).cast("int")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _committed(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def check_same_inputs(rows: DataFrame, files: DataFrame, n_chunks: int, path: str) -> None:
    """Record what an extraction works on at ``path``, or refuse to go on with anything else.

    Finished chunks belong to one manifest, listing and chunk count; mixed with others they would
    give wrong or missing rows.
    """
    spark = rows.sparkSession
    digests = [df.agg(F.concat_ws(":", F.count("*"), F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(38,0)")), F.lit(0)))).first()[0]
               for df, columns in ((rows, ("id", "label")), (files, ("path", "size_bytes")))]
    now = (n_chunks, *digests)
    known = _read_or_none(spark, path)
    if known is None:
        spark.createDataFrame([now], "n_chunks int, manifest string, files string").write.parquet(path)
    elif (before := tuple(known.select("n_chunks", "manifest", "files").first())) != now:
        changed = [name for name, a, b in zip(("n_chunks", "manifest", "file listing"), before, now, strict=True) if a != b]
        raise ValueError(f"cannot resume: {', '.join(changed)} changed since the extraction began; use a new output folder")


def resume_extract_features(manifest_lines: DataFrame, files: DataFrame, lines: DataFrame, out_dir: str,
                            manifest: str = TRAIN_MANIFEST, folder: str = TRAIN, n_chunks: int = 16,
                            stop_after: int | None = None) -> DataFrame | None:
    """Run or resume the extraction into ``out_dir``; returns the finished table, or None if stopped.

    ``stop_after`` ends this run after that many chunks, as an interruption would.
    """
    if isinstance(n_chunks, bool) or not isinstance(n_chunks, int) or n_chunks < 1:
        raise ValueError(f"n_chunks must be a positive integer, got {n_chunks!r}")
    spark = manifest_lines.sparkSession
    work = f"{out_dir.rstrip('/')}/_work"
    rows = parse_manifest(manifest_lines, manifest, strict=True)
    check_files_exist(rows, files, folder)

    check_same_inputs(rows, files, n_chunks, f"{work}/inputs")
    hist_path = f"{work}/histograms"
    if not _committed(spark, hist_path):
        (folder_histograms(files, lines, folder).withColumn("chunk", _bucket(F.col("id"), n_chunks))
         .write.mode("overwrite").partitionBy("chunk").parquet(hist_path))

    ledger = _read_or_none(spark, f"{work}/ledger")
    done = set() if ledger is None else {r["chunk"] for r in ledger.select("chunk").distinct().collect()}
    keyed = rows.withColumn("chunk", _bucket(F.col("id"), n_chunks))
    written = 0
    for k in range(n_chunks):
        if k in done:
            continue
        if stop_after is not None and written >= stop_after:
            return None
        hist = spark.read.parquet(hist_path).where(F.col("chunk") == k).select("id", "counts")
        part = attach_labels(keyed.where(F.col("chunk") == k), hist)
        part.write.mode("overwrite").parquet(f"{work}/rows/chunk={k}")
        n_rows = spark.read.parquet(f"{work}/rows/chunk={k}").count()
        (spark.createDataFrame([(k, n_rows)], "chunk int, n_rows bigint")
         .write.mode("overwrite").parquet(f"{work}/ledger/chunk={k}"))
        written += 1

    features = spark.read.parquet(f"{work}/rows").select("id", "label", "counts")
    write_features(features, out_dir, subtrain=("subtrain" in folder))
    return features


#: Samples in a bucket of a new histogram table.
BUCKET_ROWS = 20_000


def upsert_histograms(source: DataFrame, table_path: str, staging_dir: str, n_buckets: int | None = None) -> None:
    """Merge ``id, counts`` rows into the table at ``table_path`` (created when absent).

    ``n_buckets`` counts when the table is made (without it, one for every ``BUCKET_ROWS`` rows, at
    least 16); later merges use the count stored with it, which is written before the table.
    An existing id gets its counts replaced and a new id is inserted. Only the buckets the
    source touches are read and rewritten; the list of those buckets (at most
    ``n_buckets`` numbers) is the only thing that reaches the driver.
    """
    spark = source.sparkSession
    layout = f"{table_path.rstrip('/')}/_layout"
    stored = _read_or_none(spark, layout)
    if stored is None:
        n_buckets = n_buckets or max(16, -(-source.count() // BUCKET_ROWS))
        spark.createDataFrame([(n_buckets,)], "n_buckets int").write.parquet(layout)
    else:
        n_buckets = stored.first().n_buckets
    src = source.select("id", "counts").withColumn("bucket", _bucket(F.col("id"), n_buckets))
    target = _read_or_none(spark, table_path)
    if target is None:
        src.write.mode("append").partitionBy("bucket").parquet(table_path)
        return
    touched = [r["bucket"] for r in src.select("bucket").distinct().collect()]
    kept = (target.where(F.col("bucket").isin(touched))
            .join(src.select("id"), "id", "left_anti").select("id", "counts", "bucket"))
    kept.unionByName(src).write.mode("overwrite").partitionBy("bucket").parquet(staging_dir)
    (spark.read.parquet(staging_dir).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table_path))


def read_histogram_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("id", "counts")


# Files listed before this instant form the existing table; later ones are merged into it.
UPSERT_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def upsert_feature_table_query(spark: SparkSession, root: str) -> DataFrame:
    """Build the table from files listed before the cutoff, merge the later ones, return it."""
    c = Corpus(spark, root)
    run = run_folder(spark, "upsert")
    table = f"{run}/histograms"
    listing = folder_files(c.dump_files, TRAIN)
    cutoff = F.lit(UPSERT_CUTOFF)

    def hist_of(cond):
        subset = c.dump_files.join(listing.where(cond).select("path"), "path", "left_semi")
        return folder_histograms(subset, lines_of(subset, c.dump_lines), TRAIN)

    upsert_histograms(hist_of(F.col("listed_at") < cutoff), table, f"{run}/staging-0")
    upsert_histograms(hist_of(F.col("listed_at") >= cutoff), table, f"{run}/staging-1")
    return read_histogram_table(spark, table)


def resume_extract_features_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the resumable extraction to the end in a new folder and return the written rows."""
    c = Corpus(spark, root)
    out = run_folder(spark, "resume-extract")
    return resume_extract_features(c.manifest_lines, c.dump_files, c.dump_lines, out)
