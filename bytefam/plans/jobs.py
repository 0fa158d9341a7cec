"""End-to-end jobs: extract the feature table, classify, sweep, cross-validate, score.

Only file paths, fitted models and one-row scores reach the driver; every table stays
distributed. Parameters are validated before any data is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bytefam.functions.split import train_share
from bytefam.operators.bigrams import file_pair_gains, file_pairs, pair_vectors, single_pairs
from bytefam.operators.forest import accuracy, fit_forest
from bytefam.operators.histogram import attach_labels, byte_histogram
from bytefam.operators.split import assign_fold, split_train_test
from bytefam.operators.vectors import to_labeled_vectors
from bytefam.plans.pipelines import (
    NO_TRANSFORMER, NORMALIZER, STRING_INDEXER, TRANSFORMERS, check_transformer, pipeline_for, score_columns,
)
from bytefam.session import ensure_checkpoint_dir
from bytefam.sources.dumps import TRAIN, check_files_exist, folder_files, folder_lines, id_of_path, lines_of
from bytefam.sources.feature_csv import FEATURE_FILE, parse_feature_lines
from bytefam.sources.manifest import TRAIN_MANIFEST, parse_manifest
from bytefam.sources.sinks import output_names, write_feature_csv, write_libsvm

# Train shares compared by the sweep, each with its test share.
SWEEP_SPLITS = ((0.9, 0.1), (0.8, 0.2), (0.7, 0.3), (0.6, 0.4), (0.5, 0.5))


def folder_histograms(files: DataFrame, lines: DataFrame, folder: str = TRAIN) -> DataFrame:
    """``id, counts`` for every file of a folder."""
    return byte_histogram(folder_files(files, folder), folder_lines(lines, folder), copies=True)


def feature_table(manifest_lines: DataFrame, files: DataFrame, lines: DataFrame,
                  manifest: str = TRAIN_MANIFEST, folder: str = TRAIN) -> DataFrame:
    """``id, label, counts``: one row per manifest data line, counts from ``<folder>/<id>.bytes``.

    Fails on a manifest line without two fields and on a listed id without a dump file;
    both checks read only the manifest and the listing.
    """
    rows = parse_manifest(manifest_lines, manifest, strict=True)
    check_files_exist(rows, files, folder)
    return attach_labels(rows, folder_histograms(files, lines, folder))


def write_features(features: DataFrame, out_dir: str, subtrain: bool = False) -> tuple[str, str]:
    """Write CSV and LIBSVM under ``out_dir``; returns both paths."""
    csv_name, svm_name = output_names(subtrain=subtrain)
    base = out_dir.rstrip("/")
    write_feature_csv(features, f"{base}/{csv_name}")
    write_libsvm(features, f"{base}/{svm_name}")
    return f"{base}/{csv_name}", f"{base}/{svm_name}"


def extract_features(manifest_lines: DataFrame, files: DataFrame, lines: DataFrame, out_dir: str,
                     manifest: str = TRAIN_MANIFEST, folder: str = TRAIN,
                     subtrain: bool | None = None) -> DataFrame:
    """Build the feature table once, write it as CSV and LIBSVM, and return it.

    The table is checkpointed to the shared checkpoint folder, so both writers (and any
    fit that follows) read it instead of re-running the histogram plan.
    """
    ensure_checkpoint_dir(manifest_lines.sparkSession)
    features = feature_table(manifest_lines, files, lines, manifest, folder).checkpoint(eager=True)
    write_features(features, out_dir, subtrain=("subtrain" in folder) if subtrain is None else subtrain)
    return features


def listed_file_pairs(manifest_lines: DataFrame, files: DataFrame, lines: DataFrame,
                      manifest: str = TRAIN_MANIFEST, folder: str = TRAIN) -> tuple[DataFrame, DataFrame]:
    """The manifest's rows (``id, label``) and the byte pairs of their files (``id, pairs, n``), a row for each file.

    Fails on malformed manifest lines and missing files; only lines of listed files are read.
    """
    rows = parse_manifest(manifest_lines, manifest, strict=True)
    check_files_exist(rows, files, folder)
    listed = folder_files(files, folder).join(rows.select("id").distinct(), "id", "left_semi")
    of_folder = lines.where(F.col("path").startswith(f"{folder}/"))
    return rows, file_pairs(lines_of(listed, of_folder)).select(id_of_path(F.col("path")).alias("id"), "pairs", "n")


def listed_pair_counts(manifest_lines: DataFrame, files: DataFrame, lines: DataFrame,
                       manifest: str = TRAIN_MANIFEST, folder: str = TRAIN) -> tuple[DataFrame, DataFrame]:
    """:func:`listed_file_pairs` with a row for each file and pair: ``id, pair, n``."""
    rows, counts = listed_file_pairs(manifest_lines, files, lines, manifest, folder)
    return rows, single_pairs(counts, "id")


def choose_pairs(rows: DataFrame, counts: DataFrame, n_pairs: int) -> DataFrame:
    """``place, pair, n_rows, gain`` of the ``n_pairs`` pairs that tell most about the labels of ``rows``.

    ``counts`` has id and pairs, a row for each file.
    """
    from pyspark.sql.window import Window

    best = file_pair_gains(rows, counts).orderBy(F.desc("gain"), "pair").limit(n_pairs)
    place = F.row_number().over(Window.orderBy(F.desc("gain"), "pair")) - 1
    return best.select(place.alias("place"), "pair", "n_rows", "gain")


def classify_pairs(manifest_lines: DataFrame, files: DataFrame, lines: DataFrame, out_dir: str,
                   n_pairs: int = 1000, num_trees: int = 500, train: float = 0.7, test: float = 0.3, seed: int = 42,
                   manifest: str = TRAIN_MANIFEST, folder: str = TRAIN) -> Classification:
    """Choose byte pairs on the training side, then fit and score a forest on their frequencies.

    The chosen pairs are written to ``<out_dir>/pairs`` with their gain. Test rows influence neither
    the choice nor the fit.
    """
    check_forest_params(num_trees, seed)
    train_share(train, test)
    spark = manifest_lines.sparkSession
    ensure_checkpoint_dir(spark)
    rows, counts = listed_file_pairs(manifest_lines, files, lines, manifest, folder)
    counts = counts.checkpoint()
    train_rows, _ = split_train_test(rows, train, test, seed)
    choose_pairs(train_rows, counts, n_pairs).write.parquet(f"{out_dir.rstrip('/')}/pairs")
    chosen = spark.read.parquet(f"{out_dir.rstrip('/')}/pairs")
    vectors = to_labeled_vectors(pair_vectors(rows, counts, chosen), "label", "frequencies")
    return classify(vectors, NO_TRANSFORMER, num_trees, train, test, seed)


def feature_vectors(feature_lines: DataFrame, file: str | None = FEATURE_FILE) -> DataFrame:
    """``id, label, features`` from the lines of a feature file; malformed lines fail the job."""
    return to_labeled_vectors(parse_feature_lines(feature_lines, file), "label", "counts")


def check_forest_params(num_trees: int, seed: int) -> None:
    if isinstance(num_trees, bool) or not isinstance(num_trees, int) or num_trees < 1:
        raise ValueError(f"num_trees must be a positive integer, got {num_trees!r}")
    if isinstance(seed, bool) or not isinstance(seed, int):
        raise ValueError(f"seed must be an integer, got {seed!r}")


@dataclass
class Classification:
    transformer: str
    model: PipelineModel
    predictions: DataFrame
    score: DataFrame


def classify(vectors: DataFrame, transformer: str = NORMALIZER, num_trees: int = 500,
             train: float = 0.7, test: float = 0.3, seed: int = 42, p: float = 1.0,
             partitions: int | None = None, **forest_params) -> Classification:
    """Split, fit the chosen pipeline on the training rows, predict and score the test rows.

    Rows that the caller keeps in memory are used as they are and stay there; others are computed once
    and kept in the checkpoint folder, for the fit and the predictions.
    """
    check_transformer(transformer)
    train_share(train, test)
    check_forest_params(num_trees, seed)
    if vectors.storageLevel == StorageLevel.NONE:
        ensure_checkpoint_dir(vectors.sparkSession)
        vectors = vectors.checkpoint()
    pipeline = pipeline_for(transformer, vectors, p=p, num_trees=num_trees, seed=seed, **forest_params)
    train_rows, test_rows = split_train_test(vectors, train, test, seed)
    model = fit_forest(pipeline, train_rows, partitions)
    predictions = model.transform(test_rows)
    label_col, prediction_col = score_columns(transformer)
    return Classification(transformer, model, predictions, accuracy(predictions, label_col, prediction_col))


def predictions_in_label_space(result: Classification) -> DataFrame:
    """``id, label, prediction`` with the prediction as a label (decoded for StringIndexer)."""
    pred = result.predictions
    if result.transformer == STRING_INDEXER:
        return pred.select("id", "label", F.col("predictedLabel").cast("double").alias("prediction"))
    return pred.select("id", "label", "prediction")


SWEEP_SCHEMA = T.StructType([
    T.StructField("transformer", T.StringType()), T.StructField("train", T.DoubleType()),
    T.StructField("test", T.DoubleType()), T.StructField("n_test", T.LongType()),
    T.StructField("n_correct", T.LongType()), T.StructField("accuracy", T.DoubleType()),
])


def sweep(vectors: DataFrame, transformers: Sequence[str] = TRANSFORMERS,
          splits: Sequence[tuple[float, float]] = SWEEP_SPLITS, num_trees: int = 500, seed: int = 42,
          parallel_fits: int = 4, **forest_params) -> DataFrame:
    """Score every transformer at every split over one loaded feature table.

    The table is persisted once for all cells. Cells are independent fits, so up to
    ``parallel_fits`` of them run as concurrent Spark jobs.
    """
    for name in transformers:
        check_transformer(name)
    for tr, te in splits:
        train_share(tr, te)
    check_forest_params(num_trees, seed)
    data = vectors.persist(StorageLevel.MEMORY_AND_DISK)

    def cell(job):
        name, (tr, te) = job
        r = classify(data, name, num_trees, tr, te, seed, **forest_params).score.first()
        return (name, float(tr), float(te), r["n_test"], r["n_correct"], r["accuracy"])

    jobs = [(name, s) for s in splits for name in transformers]
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
            rows = list(pool.map(cell, jobs))
    finally:
        data.unpersist()
    return vectors.sparkSession.createDataFrame(rows, SWEEP_SCHEMA)


def best_by_split(results: DataFrame, transformers: Sequence[str] = TRANSFORMERS) -> DataFrame:
    """Per train share, the transformer with the highest accuracy; ties go to the earlier option."""
    from pyspark.sql.window import Window

    order = F.array_position(F.array(*[F.lit(t) for t in transformers]), F.col("transformer"))
    w = Window.partitionBy("train").orderBy(F.desc_nulls_last("accuracy"), order)
    return (results.withColumn("rank", F.row_number().over(w)).where(F.col("rank") == 1)
            .select("train", "test", "n_test", "transformer", "accuracy"))


FOLD_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()), T.StructField("n_test", T.LongType()),
    T.StructField("n_correct", T.LongType()), T.StructField("accuracy", T.DoubleType()),
])


def cross_validate(vectors: DataFrame, k: int = 5, transformer: str = NORMALIZER, num_trees: int = 500,
                   seed: int = 42, parallel_fits: int = 4, partitions: int | None = None,
                   **forest_params) -> DataFrame:
    """k-fold cross-validation by the hashed fold of each id; one score row per fold."""
    check_transformer(transformer)
    check_forest_params(num_trees, seed)
    data = assign_fold(vectors, k, seed).persist(StorageLevel.MEMORY_AND_DISK)

    def fold(i: int):
        pipeline = pipeline_for(transformer, data, num_trees=num_trees, seed=seed, **forest_params)
        model = fit_forest(pipeline, data.where(F.col("fold") != i), partitions)
        label_col, prediction_col = score_columns(transformer)
        r = accuracy(model.transform(data.where(F.col("fold") == i)), label_col, prediction_col).first()
        return (i, r["n_test"], r["n_correct"], r["accuracy"])

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
            rows = list(pool.map(fold, range(k)))
    finally:
        data.unpersist()
    return vectors.sparkSession.createDataFrame(rows, FOLD_SCHEMA)


AUDIT = "id string, label double, fold int, prediction double, label_probability double, suspect boolean"


def audit_labels(features: DataFrame, k: int = 5, num_trees: int = 500, seed: int = 42,
                 partitions: int | None = None, **forest_params) -> DataFrame:
    """Judge every labelled sample by a forest that never saw it, to find labels that are probably wrong.

    ``features`` has id, label and counts. Each of ``k`` folds by id is judged by a normalised forest
    fitted on the others. Returns one row per distinct (id, label): fold, prediction,
    label_probability (0 for a label that the other folds lack) and suspect (prediction and label
    differ); the last three are null if the other folds have no rows.
    """
    check_forest_params(num_trees, seed)
    ensure_checkpoint_dir(features.sparkSession)
    data = assign_fold(to_labeled_vectors(features, "label", "counts"), k, seed).checkpoint()
    judged = []
    for fold in (r.fold for r in data.select("fold").distinct().orderBy("fold").collect()):
        mine, others = data.where(F.col("fold") == fold), data.where(F.col("fold") != fold)
        if others.isEmpty():
            judged.append(mine.select("id", "label", "fold", *(F.lit(None).cast(t).alias(c) for c, t in (("prediction", "double"), ("label_probability", "double"), ("suspect", "boolean")))))
            continue
        model = fit_forest(pipeline_for(NORMALIZER, others, num_trees=num_trees, seed=seed, **forest_params), others, partitions)
        own = F.coalesce(F.try_element_at(vector_to_array(F.col("probability")), F.col("label").cast("int") + 1), F.lit(0.0))
        judged.append(model.transform(mine).select("id", "label", "fold", "prediction", own.alias("label_probability"), (F.col("prediction") != F.col("label")).alias("suspect")))
    if not judged:
        return features.sparkSession.createDataFrame([], AUDIT)
    every = judged[0]
    for more in judged[1:]:
        every = every.union(more)
    return every.dropDuplicates(["id", "label"])


FAMILIES = range(1, 10)


def class_probabilities(predictions: DataFrame, classes: Sequence[int] = FAMILIES) -> DataFrame:
    """``id, prediction, prob_<c>`` per class; a class the forest never saw gets 0."""
    probs = vector_to_array(F.col("probability"))
    return predictions.select(
        "id", "prediction",
        *[F.coalesce(F.try_element_at(probs, F.lit(c + 1)), F.lit(0.0)).alias(f"prob_{c}") for c in classes])


def score_unlabeled(manifest_lines: DataFrame, files: DataFrame, lines: DataFrame,
                    manifest: str = TRAIN_MANIFEST, folder: str = TRAIN, num_trees: int = 500,
                    seed: int = 42, p: float = 1.0, partitions: int | None = None,
                    **forest_params) -> DataFrame:
    """Fit the normalised forest on every labelled sample and score the folder's unlabelled files.

    The histograms of the whole folder are computed once and checkpointed; the labelled rows
    are a join with the manifest and the unlabelled ones an anti-join. Fails on a label above 9,
    which the result has no column for.
    """
    check_forest_params(num_trees, seed)
    ensure_checkpoint_dir(manifest_lines.sparkSession)
    rows = parse_manifest(manifest_lines, manifest, strict=True)
    check_files_exist(rows, files, folder)
    hist = folder_histograms(files, lines, folder).checkpoint()
    labelled = to_labeled_vectors(attach_labels(rows, hist), "label", "counts")
    model = fit_forest(pipeline_for(NORMALIZER, labelled, p=p, num_trees=num_trees, seed=seed, **forest_params), labelled, partitions)
    if model.stages[-1].numClasses > len(FAMILIES) + 1:
        raise ValueError(f"labels must be 1 to {len(FAMILIES)}, got {model.stages[-1].numClasses - 1}")
    unlabelled = hist.join(rows.select("id").distinct(), "id", "left_anti")
    vectors = unlabelled.select(
        "id", array_to_vector(F.transform("counts", lambda c: c.cast("double"))).alias("features"))
    return class_probabilities(model.transform(vectors))
