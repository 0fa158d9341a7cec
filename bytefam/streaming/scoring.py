"""Streaming jobs on newly listed dump files: a family for each, and drift away from the training data.

Both follow the file listing as a stream. Each micro-batch writes one row per file it lists under
its batch id, replacing an earlier attempt of the same batch, so a restart goes on after the last
finished batch and counts or scores no file twice. The forest is fitted once and saved; a restart
loads it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from bytefam.functions.tokens import with_total
from bytefam.operators.forest import fit_forest
from bytefam.plans.jobs import feature_vectors
from bytefam.plans.pipelines import NORMALIZER, pipeline_for
from bytefam.sources.dumps import TRAIN, folder_files
from bytefam.streaming.histograms import batch_histograms


def start_file_stream(listings: DataFrame, lines: DataFrame, describe: Callable[[DataFrame], DataFrame], out_dir: str,
                      checkpoint: str, folder: str = TRAIN, available_now: bool = True) -> StreamingQuery:
    """Write ``describe(files)`` for each batch of listed files; files have id, counts and modified_at."""
    histograms_of = batch_histograms(lines, folder, available_now)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = folder_files(batch, folder)
        counted = histograms_of(files, batch_id).join(files.select("id", "modified_at"), "id")
        describe(counted).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    writer = listings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def latest_rows(batches: DataFrame) -> DataFrame:
    """One row per id from the batches written so far, that of its latest batch."""
    latest = Window.partitionBy("id").orderBy(F.desc("batch_id"))
    return batches.withColumn("turn", F.row_number().over(latest)).where("turn = 1").drop("turn", "batch_id")


def saved_forest(feature_lines: DataFrame, model_dir: str, num_trees: int = 500, seed: int = 42, **forest_params) -> str:
    """The path of the L1-normalised forest kept in ``model_dir``, fitted on all feature rows if there is none yet.

    The path is recorded once the model is saved as a whole, so a stop in between leaves no half model in use.
    """
    spark, record = feature_lines.sparkSession, f"{model_dir.rstrip('/')}/fitted"
    try:
        return spark.read.schema("path string").parquet(record).first().path
    except AnalysisException:
        pass
    vectors = feature_vectors(feature_lines)
    model = fit_forest(pipeline_for(NORMALIZER, vectors, num_trees=num_trees, seed=seed, **forest_params), vectors)
    path = f"{model_dir.rstrip('/')}/model-{uuid.uuid4().hex[:12]}"
    model.save(path)
    spark.createDataFrame([(path,)], "path string").write.parquet(record)
    return path


def start_scoring_stream(listings: DataFrame, lines: DataFrame, model_path: str, out_dir: str, checkpoint: str,
                         folder: str = TRAIN, available_now: bool = True) -> StreamingQuery:
    """Give each file of a stream of listings a family, by a saved forest; see :func:`current_scores`."""
    model = PipelineModel.load(model_path)

    def score(files: DataFrame) -> DataFrame:
        vectors = files.select("id", array_to_vector(F.transform("counts", lambda c: c.cast("double"))).alias("features"))
        return model.transform(vectors).select("id", "prediction", F.array_max(vector_to_array("probability")).alias("probability"))

    return start_file_stream(listings, lines, score, out_dir, checkpoint, folder, available_now)


def current_scores(spark, out_dir: str) -> DataFrame:
    """``id, prediction, probability`` of every file scored so far."""
    return latest_rows(spark.read.parquet(out_dir)).select("id", "prediction", "probability")


def frequencies(counts: Column) -> Column:
    """Counts divided by their sum; null if that is zero."""
    return with_total(counts, lambda total: F.when(total > 0, F.transform(counts, lambda n: n / total)))


def mean_profile(frequencies_by: DataFrame, *keys: str) -> DataFrame:
    """``keys, pos, mean``: the mean frequency of each byte value over rows that have any bytes."""
    each = frequencies_by.where("frequencies IS NOT NULL").select(*keys, F.posexplode("frequencies").alias("pos", "share"))
    return each.groupBy(*keys, "pos").agg(F.avg("share").alias("mean"))


def start_drift_stream(listings: DataFrame, lines: DataFrame, out_dir: str, checkpoint: str,
                       folder: str = TRAIN, available_now: bool = True) -> StreamingQuery:
    """Keep the byte frequencies of each file of a stream of listings with the week it was changed in."""
    day = F.floor(F.unix_micros("modified_at") / 86_400_000_000)
    # Day 0 was a Thursday; weeks begin on Monday, in UTC at any session time zone.
    week = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))
    describe = lambda files: files.select("id", week.alias("week"), frequencies(F.col("counts")).alias("frequencies"))
    return start_file_stream(listings, lines, describe, out_dir, checkpoint, folder, available_now)


def current_drift(feature_rows: DataFrame, out_dir: str) -> DataFrame:
    """``week, n_files, n_empty, drift`` of the files seen so far, against feature rows (``counts``).

    Drift is half the summed difference between the week's mean byte frequencies and those of the
    feature rows: 0 for equal profiles, 1 for profiles without a common byte. It is null if either
    side holds no byte.
    """
    files = latest_rows(feature_rows.sparkSession.read.parquet(out_dir))
    reference = mean_profile(feature_rows.select(frequencies(F.col("counts")).alias("frequencies"))).withColumnRenamed("mean", "usual")
    apart = mean_profile(files, "week").join(reference, "pos").groupBy("week").agg((F.sum(F.abs(F.col("mean") - F.col("usual"))) / 2).alias("drift"))
    sizes = files.groupBy("week").agg(F.count(F.lit(1)).alias("n_files"), F.count_if(F.col("frequencies").isNull()).alias("n_empty"))
    return sizes.join(apart, "week", "left").select("week", "n_files", "n_empty", "drift")
