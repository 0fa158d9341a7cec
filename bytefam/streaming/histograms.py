"""Streaming jobs: per-sample histograms as dump files are listed, and running corpus totals.

Both use a file stream source, so progress is the source's offsets in the checkpoint
folder, and a restart resumes after the last committed micro-batch.

* Histograms: the stream is the file listing. Each micro-batch gets the complete
  histograms of the files it lists (see :func:`batch_histograms` for how often the line
  table is read) and writes them under its batch id, replacing any
  earlier attempt of the same batch. A replayed batch therefore writes the same rows
  again instead of adding them, and late-listed files count in full because nothing is
  dropped by a watermark. The current table keeps, per id, the row of the latest batch.
* Totals: the stream is the line table. Copies of a line are dropped with streaming
  de-duplication on ``(path, line_no)`` and the valid tokens are counted in a streaming
  aggregate whose complete result replaces the totals table after every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from bytefam.functions.tokens import byte_value, dense_counts, is_byte_token, pieces, strip_cr, token_of
from bytefam.operators.histogram import byte_histogram, file_counts
from bytefam.session import run_folder
from bytefam.sources.dumps import TRAIN, folder_files, folder_lines


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet table ``<root>/<name>.parquet``.

    A table stored as a folder streams its part files; a table stored as one file streams
    its parent folder filtered to that file name, since a stream needs a folder to watch.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
    folder, pattern = (path, "*.parquet") if is_dir else (root.rstrip("/"), f"{name}.parquet")
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema).option("pathGlobFilter", pattern)
    if is_dir:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def batch_histograms(lines: DataFrame, folder: str, available_now: bool) -> Callable[[DataFrame, int], DataFrame]:
    """A function that gives ``id, counts`` of the files that a batch lists, from the files and the batch's id.

    A new stream that ends with what is listed now goes through all files in its batches. So the
    first batch counts the lines of the whole folder and the others look their files up. Later runs
    and streams without an end have few new files a batch, and read only the lines of these.
    """
    own = folder_lines(lines, folder)
    counted = None

    def histograms_of(files: DataFrame, batch_id: int) -> DataFrame:
        nonlocal counted
        if available_now and batch_id == 0:
            table = run_folder(lines.sparkSession, "counted-files")
            file_counts(own, copies=True).write.parquet(table)
            counted = lines.sparkSession.read.parquet(table)
        listed = files.select("path").distinct()
        if counted is None:
            return byte_histogram(files, own.join(listed, "path", "left_semi"), copies=True)
        # Counts take far more memory than disk, by which the planner would choose to broadcast them.
        return byte_histogram(files, own, counted=counted.join(listed, "path", "left_semi").hint("merge"))

    return histograms_of


def start_histogram_stream(listings: DataFrame, lines: DataFrame, out_dir: str, checkpoint: str,
                           folder: str = TRAIN, available_now: bool = True) -> StreamingQuery:
    """Start keeping histograms of ``folder``'s files up to date from a stream of listings."""
    base = out_dir.rstrip("/")
    histograms_of = batch_histograms(lines, folder, available_now)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        histograms_of(folder_files(batch, folder), batch_id).write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    writer = listings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_dump_dir_stream(spark: SparkSession, dump_dir: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep histograms of the ``*.bytes`` files landing in ``dump_dir`` up to date.

    The file source hands each new file to exactly one micro-batch, whole, so a batch reads
    only its own files and their histograms are complete; the lines of a large file are
    still split over many tasks. Zero-length files are skipped by Spark's file scans and
    get no row here; :func:`bytefam.operators.histogram.attach_labels` gives such samples
    zeros when the manifest is joined.
    """
    folder = dump_dir.rstrip("/")
    name = folder.rsplit("/", 1)[-1]
    reader = spark.readStream.option("pathGlobFilter", "*.bytes")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.text(folder).select(
        F.concat(F.lit(f"{name}/"), F.col("_metadata.file_name")).alias("path"),
        strip_cr(F.col("value")).alias("line"))
    base = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("path").distinct().select(
            F.regexp_replace(F.substring_index("path", "/", -1), r"\.bytes\z", "").alias("id"), "path")
        byte_histogram(files, batch).write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_histograms(spark: SparkSession, out_dir: str) -> DataFrame:
    """``id, counts`` from the batches written so far; the latest batch wins for an id."""
    batches = spark.read.parquet(out_dir)
    latest = Window.partitionBy("id").orderBy(F.desc("batch_id"))
    return (batches.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") == 1)
            .select("id", "counts"))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a state store.

    The line de-duplication keeps one key per distinct ``(path, line_no)`` for the life of
    the query (the lines carry no event time to expire them by), which outgrows executor
    memory on a large corpus; RocksDB keeps it on local disk and checkpoints it incrementally.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(key, default) == default:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start_totals_stream(lines: DataFrame, out_dir: str, checkpoint: str, folder: str = TRAIN,
                        available_now: bool = True) -> StreamingQuery:
    """Start counting valid tokens over a stream of dump lines of ``folder``."""
    use_disk_state_store(lines.sparkSession)
    counted = (lines.where(F.col("path").startswith(f"{folder}/"))
               .dropDuplicates(["path", "line_no"])
               .select(F.explode(pieces(strip_cr(F.col("line")))).alias("token"))
               .where(is_byte_token(F.col("token")))
               .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    target = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (counted.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``token, n``: 256 rows in byte order, 0 for tokens not seen yet."""
    totals = spark.read.parquet(out_dir).select(byte_value(F.col("token")).alias("pos"), "n")
    packed = totals.agg(F.map_from_entries(F.collect_list(F.struct("pos", "n"))).alias("m"))
    return (packed.select(F.posexplode(dense_counts(F.col("m"))).alias("pos", "n"))
            .select(token_of(F.col("pos")).alias("token"), "n"))


def stream_extract_features_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream the corpus listing through the histogram job to the end; return the histograms."""
    run = run_folder(spark, "stream-histograms")
    lines = spark.read.parquet(f"{root.rstrip('/')}/dump_lines.parquet")
    query = start_histogram_stream(table_stream(spark, root, "dump_files"), lines,
                                   f"{run}/histograms", f"{run}/checkpoint")
    query.awaitTermination()
    return current_histograms(spark, f"{run}/histograms")


def stream_byte_totals_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream the corpus lines through the totals job to the end; return the 256 totals."""
    run = run_folder(spark, "stream-totals")
    query = start_totals_stream(table_stream(spark, root, "dump_lines", max_files_per_trigger=64),
                                f"{run}/totals", f"{run}/checkpoint")
    query.awaitTermination()
    return current_totals(spark, f"{run}/totals")
