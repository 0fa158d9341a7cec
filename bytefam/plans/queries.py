"""Named jobs over a corpus folder of Parquet tables, each ``(spark, tables_dir) -> DataFrame``.

These wire the sources, operators and jobs to the corpus layout: the train manifest is
``trainLabels.csv`` and its dumps are in folder ``train``; old feature rows are the lines
of ``hex_file_token_count_feature.csv``. Forests use 500 trees and seed 42 throughout.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytefam.operators import histogram as H
from bytefam.operators import reports as R
from bytefam.operators import transforms as TF
from bytefam.operators.bigrams import byte_pair_counts, file_pair_gains
from bytefam.operators.forest import (
    confusion_matrix as confusion, fit_forest, majority_baseline as majority, per_class_recall as recall,
)
from bytefam.operators.grams import family_signatures, gram_sets, near_copies, signature_candidates
from bytefam.operators.sequences import map_regions, scan_signatures
from bytefam.operators.split import assign_side, split_train_test as split_rows
from bytefam.plans import jobs
from bytefam.plans.pipelines import (
    check_transformer,
    MIN_MAX_SCALER, NO_TRANSFORMER, NORMALIZER, STANDARD_SCALER, STRING_INDEXER, pipeline_for,
)
from bytefam.session import run_folder
from bytefam.sources.dumps import SUBTRAIN, TRAIN, check_files_exist, distinct_lines, folder_files, id_of_path, lines_of
from bytefam.sources.feature_csv import HEADER, parse_feature_lines
from bytefam.sources.manifest import SUBTRAIN_MANIFEST, TRAIN_MANIFEST, parse_manifest
from bytefam.sources.tables import Corpus

TREES = 500
SEED = 42
#: Join keys over which the lines of one file are spread.
JOIN_PARTS = 16


def _train_lines(c: Corpus) -> DataFrame:
    return distinct_lines(c.dump_lines, TRAIN)


def _train_files(c: Corpus) -> DataFrame:
    return folder_files(c.dump_files, TRAIN)


# ---- manifests and dumps -------------------------------------------------------------------

def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Train manifest rows as ``id, label`` strings; a malformed line fails the job."""
    return parse_manifest(Corpus(spark, root).manifest_lines, TRAIN_MANIFEST).select("id", "label")


def read_hex_dumps(spark: SparkSession, root: str) -> DataFrame:
    """``id, line_no, line``: the distinct lines of every train file named in the manifest.

    The lines of one very large file are spread over several join keys.
    """
    c = Corpus(spark, root)
    ids = parse_manifest(c.manifest_lines, TRAIN_MANIFEST).select("id").distinct()
    check_files_exist(ids, c.dump_files, TRAIN)
    part = F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))).alias("part")
    paths = _train_files(c).join(ids, "id").select("id", "path", part)
    lines = _train_lines(c).withColumn("part", F.pmod("line_no", F.lit(JOIN_PARTS)).cast("int"))
    return lines.join(paths, ["path", "part"]).select("id", "line_no", "line")


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """``id, line_no, pos, token``: every space-separated piece of every train line."""
    return H.tokenize(_train_lines(Corpus(spark, root)))


def keep_byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``id, line_no, pos, token`` for the pieces that are valid byte tokens."""
    return H.keep_byte_tokens(H.tokenize(_train_lines(Corpus(spark, root))))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``id, token, n`` per train sample and valid token."""
    return H.count_tokens(_train_lines(Corpus(spark, root)))


def byte_histogram(spark: SparkSession, root: str) -> DataFrame:
    """``id, counts`` for every train file, zero-filled."""
    c = Corpus(spark, root)
    return jobs.folder_histograms(c.dump_files, c.dump_lines, TRAIN)


def byte_bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """``id, pair, n``: adjacent byte pairs of every train file, also across line ends."""
    lines = Corpus(spark, root).dump_lines.where(F.col("path").startswith(f"{TRAIN}/"))
    return byte_pair_counts(lines).select(id_of_path(F.col("path")).alias("id"), "pair", "n")


def scan_byte_signatures(spark: SparkSession, root: str) -> DataFrame:
    """``id, signature, n, first_line_no``: where train files hold known byte signatures."""
    lines = Corpus(spark, root).dump_lines.where(F.col("path").startswith(f"{TRAIN}/"))
    return scan_signatures(lines).select(id_of_path(F.col("path")).alias("id"), "signature", "n", "first_line_no")


def map_dump_regions(spark: SparkSession, root: str) -> DataFrame:
    """``id, start, length, kind, entropy``: plain, packed and unreadable regions of every train file."""
    lines = Corpus(spark, root).dump_lines.where(F.col("path").startswith(f"{TRAIN}/"))
    return map_regions(lines).select(id_of_path(F.col("path")).alias("id"), "start", "length", "kind", "entropy")


def rank_byte_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """``pair, n_rows, gain``: how much each byte pair's presence tells about a train sample's family."""
    c = Corpus(spark, root)
    return file_pair_gains(*jobs.listed_file_pairs(c.manifest_lines, c.dump_files, c.dump_lines))


def classify_byte_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Fit and score the forest on the 1,000 byte pairs that best tell the training samples' families apart."""
    c = Corpus(spark, root)
    return jobs.classify_pairs(c.manifest_lines, c.dump_files, c.dump_lines, run_folder(spark, "classify-pairs"), num_trees=TREES, seed=SEED).score


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """``path_a, path_b, similarity``: dump files of both folders that are nearly the same."""
    return near_copies(Corpus(spark, root).dump_lines)


def build_family_signatures(spark: SparkSession, root: str) -> DataFrame:
    """``label, step, signature, n_new, n_family, n_other``: four-byte signatures for each train family."""
    c = Corpus(spark, root)
    rows = parse_manifest(c.manifest_lines, TRAIN_MANIFEST, strict=True).select("id", "label")
    check_files_exist(rows, c.dump_files, TRAIN)
    listed = _train_files(c).join(rows.select("id").distinct(), "id", "left_semi")
    sets = gram_sets(lines_of(listed, c.dump_lines.where(F.col("path").startswith(f"{TRAIN}/"))))
    return family_signatures(rows, signature_candidates(rows, sets.select(id_of_path(F.col("path")).alias("id"), "grams")))


def audit_labels(spark: SparkSession, root: str) -> DataFrame:
    """Train manifest labels beside the prediction of a forest that never saw the sample."""
    return jobs.audit_labels(attach_labels(spark, root), num_trees=TREES, seed=SEED)


def histogram_long_form(spark: SparkSession, root: str) -> DataFrame:
    """``id, pos, token, n``: 256 rows per train file."""
    return H.histogram_long_form(byte_histogram(spark, root))


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """``id, label, counts`` per train manifest row."""
    c = Corpus(spark, root)
    return jobs.feature_table(c.manifest_lines, c.dump_files, c.dump_lines)


def extract_features(spark: SparkSession, root: str) -> DataFrame:
    """Build the train feature table, write CSV and LIBSVM to a new run folder, return the rows."""
    c = Corpus(spark, root)
    return jobs.extract_features(c.manifest_lines, c.dump_files, c.dump_lines,
                                 run_folder(spark, "extract"))


def extract_subtrain_features(spark: SparkSession, root: str) -> DataFrame:
    """The same for the subtrain manifest and folder, under the ``.subtrain`` output names."""
    c = Corpus(spark, root)
    return jobs.extract_features(c.manifest_lines, c.dump_files, c.dump_lines,
                                 run_folder(spark, "extract-subtrain"),
                                 manifest=SUBTRAIN_MANIFEST, folder=SUBTRAIN)


def write_feature_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the train feature table as CSV and return its data lines, read back as text."""
    from bytefam.sources.sinks import write_feature_csv as write

    out = run_folder(spark, "feature-csv")
    write(attach_labels(spark, root), out)
    return spark.read.text(out).where(F.col("value") != HEADER).select(F.col("value").alias("line"))


def write_libsvm(spark: SparkSession, root: str) -> DataFrame:
    """Write the train feature table as LIBSVM text and return the written lines."""
    from bytefam.sources.sinks import write_libsvm as write

    out = run_folder(spark, "libsvm")
    write(attach_labels(spark, root), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def token_drop_report(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return H.token_drop_report(_train_files(c), _train_lines(c))


def empty_samples(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return R.empty_samples(_train_files(c), _train_lines(c))


def corpus_byte_totals(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return R.corpus_byte_totals(c.dump_files, distinct_lines(c.dump_lines, None))


def approx_distinct_samples_per_byte(spark: SparkSession, root: str) -> DataFrame:
    lines = Corpus(spark, root).dump_lines
    return R.approx_distinct_samples_per_byte(lines.where(F.col("path").startswith(f"{TRAIN}/")))


def duplicate_dumps(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_dumps(byte_histogram(spark, root))


def subtrain_copy_check(spark: SparkSession, root: str) -> DataFrame:
    """Compare each subtrain file with its original; only train files of those names are counted."""
    c = Corpus(spark, root)
    copies = c.dump_files.where(F.col("dir") == SUBTRAIN)
    originals = c.dump_files.where(F.col("dir") == TRAIN).join(copies.select("file_name"), "file_name", "left_semi")
    return R.subtrain_copy_check(jobs.folder_histograms(copies, c.dump_lines, SUBTRAIN),
                                 jobs.folder_histograms(originals, lines_of(originals, c.dump_lines), TRAIN))


def sample_byte_entropy(spark: SparkSession, root: str) -> DataFrame:
    """``id, n_bytes, n_distinct, entropy`` per train file, from its byte histogram."""
    return R.byte_entropy(byte_histogram(spark, root))


def entropy_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per train manifest label: rows, empty samples, and mean and spread of sample byte entropy."""
    return R.entropy_by_class(attach_labels(spark, root))


def byte_frequency_by_class(spark: SparkSession, root: str) -> DataFrame:
    return R.byte_frequency_by_class(attach_labels(spark, root))


def validate_manifest(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return R.validate_manifest(c.manifest_lines, c.dump_files)


def missing_dumps(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return R.missing_dumps(c.manifest_lines, c.dump_files)


def unlisted_dumps(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return R.unlisted_dumps(c.manifest_lines, c.dump_files)


def repeated_manifest_ids(spark: SparkSession, root: str) -> DataFrame:
    return R.repeated_manifest_ids(Corpus(spark, root).manifest_lines)


def conflicting_labels(spark: SparkSession, root: str) -> DataFrame:
    return R.conflicting_labels(Corpus(spark, root).manifest_lines)


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return R.class_distribution(c.manifest_lines, c.families)


# ---- the old feature rows ------------------------------------------------------------------

def _feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return parse_feature_lines(Corpus(spark, root).feature_csv)


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    return jobs.feature_vectors(Corpus(spark, root).feature_csv)


def read_feature_csv(spark: SparkSession, root: str) -> DataFrame:
    """``id, label, counts`` of the old feature file; a malformed line fails the job."""
    return _feature_rows(spark, root)


def check_feature_csv(spark: SparkSession, root: str) -> DataFrame:
    """``file, line_no, reason`` for lines of both feature files the classifier would reject."""
    from bytefam.sources.feature_csv import feature_line_reason, is_header

    lines = Corpus(spark, root).feature_csv.where(~is_header(F.col("line")))
    return (lines.select("file", "line_no", feature_line_reason(F.col("line"), quoted_ids=False).alias("reason"))
            .where(F.col("reason").isNotNull()))


def to_labeled_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``id, label, features`` (double label, 256 doubles)."""
    return _vectors(spark, root).select("id", "label", vector_to_array("features").alias("features"))


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """``id, side`` for every feature row, by the seeded hash of its id."""
    return assign_side(_feature_rows(spark, root)).select("id", "side")


def train_test_class_balance(spark: SparkSession, root: str) -> DataFrame:
    return R.class_balance(assign_side(_feature_rows(spark, root)))


def split_leakage(spark: SparkSession, root: str) -> DataFrame:
    train, test = split_rows(_feature_rows(spark, root))
    return R.split_leakage(train, test)


def feature_column_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.feature_column_stats(_feature_rows(spark, root))


def byte_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.byte_count_quantiles(_feature_rows(spark, root))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The 20 feature rows with the smallest id: ``id, label, counts`` (counts as doubles)."""
    rows = _feature_rows(spark, root)
    return (rows.orderBy("id").limit(20)
            .select("id", "label", F.transform("counts", lambda c: c.cast("double")).alias("counts")))


def index_labels(spark: SparkSession, root: str) -> DataFrame:
    _, out = TF.index_labels(_vectors(spark, root))
    return out.select("id", "label", F.col("indexedLabel").alias("indexed_label"))


def label_index_map(spark: SparkSession, root: str) -> DataFrame:
    """``label, n, label_index`` per distinct label (label as decimal text)."""
    vectors = _vectors(spark, root)
    model, _ = TF.index_labels(vectors)
    index = spark.createDataFrame(list(enumerate(model.labels)), "label_index int, label string")
    counts = vectors.groupBy(F.col("label").cast("string").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(index, "label").select("label", "n", "label_index")


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    model, out = TF.index_labels(_vectors(spark, root))
    decoded = TF.decode_labels(out, model.labels, input_col="indexedLabel", output_col="decoded_label")
    return decoded.select("id", F.col("indexedLabel").alias("indexed_label"), "decoded_label")


def index_features(spark: SparkSession, root: str) -> DataFrame:
    _, out = TF.index_features(_vectors(spark, root))
    return out.select("id", vector_to_array("indexedFeatures").alias("indexed_features"))


def categorical_feature_map(spark: SparkSession, root: str) -> DataFrame:
    """``feature, value, category`` for every feature the indexer treats as categorical."""
    model, _ = TF.index_features(_vectors(spark, root))
    rows = [(int(f), float(v), int(i)) for f, m in model.categoryMaps.items() for v, i in m.items()]
    return spark.createDataFrame(rows, "feature int, value double, category int")


def _array_out(df: DataFrame, col: str) -> DataFrame:
    return df.select("id", vector_to_array(col).alias("features"))


def normalize_l1(spark: SparkSession, root: str) -> DataFrame:
    return _array_out(TF.normalize(_vectors(spark, root), p=1.0), "normFeatures")


def normalize_l2(spark: SparkSession, root: str) -> DataFrame:
    return _array_out(TF.normalize(_vectors(spark, root), p=2.0), "normFeatures")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Each count divided by its column's exact sample standard deviation; 0 where it is 0 or undefined."""
    rows = _feature_rows(spark, root)
    stats = R.feature_column_stats(rows).select("token", "stddev").collect()
    by_token = {r["token"]: r["stddev"] for r in stats}
    from bytefam.functions.vocab import VOCAB

    std = F.array(*[F.lit(by_token.get(t)).cast("double") for t in VOCAB])
    scaled = F.transform("counts", lambda x, i: F.when(
        F.coalesce(std[i], F.lit(0.0)) == 0, F.lit(0.0)).otherwise(x.cast("double") / std[i]))
    return rows.select("id", scaled.alias("features"))


def min_max_scale(spark: SparkSession, root: str) -> DataFrame:
    _, out = TF.min_max_scale(_vectors(spark, root))
    return _array_out(out, "scaledFeatures")


# ---- classification ------------------------------------------------------------------------

def _classify(spark: SparkSession, root: str, transformer: str, p: float = 1.0) -> jobs.Classification:
    check_transformer(transformer)
    return jobs.classify(_vectors(spark, root), transformer, TREES, 0.7, 0.3, SEED, p=p)


def classify_features(spark: SparkSession, root: str, transformer: str = NORMALIZER) -> DataFrame:
    """The classifier job: one row ``transformer, n_test, n_correct, accuracy``."""
    result = _classify(spark, root, transformer)
    return result.score.select(F.lit(transformer).alias("transformer"), "n_test", "n_correct", "accuracy")


def classify_raw(spark: SparkSession, root: str) -> DataFrame:
    return jobs.predictions_in_label_space(_classify(spark, root, NO_TRANSFORMER))


def classify_indexed(spark: SparkSession, root: str) -> DataFrame:
    return jobs.predictions_in_label_space(_classify(spark, root, STRING_INDEXER))


def classify_normalized_l1(spark: SparkSession, root: str) -> DataFrame:
    return jobs.predictions_in_label_space(_classify(spark, root, NORMALIZER, p=1.0))


def classify_normalized_l2(spark: SparkSession, root: str) -> DataFrame:
    return jobs.predictions_in_label_space(_classify(spark, root, NORMALIZER, p=2.0))


def classify_standardized(spark: SparkSession, root: str) -> DataFrame:
    return jobs.predictions_in_label_space(_classify(spark, root, STANDARD_SCALER))


def classify_min_max(spark: SparkSession, root: str) -> DataFrame:
    return jobs.predictions_in_label_space(_classify(spark, root, MIN_MAX_SCALER))


def transformer_sweep(spark: SparkSession, root: str) -> DataFrame:
    return jobs.sweep(_vectors(spark, root), num_trees=TREES, seed=SEED)


def best_transformer_by_split(spark: SparkSession, root: str) -> DataFrame:
    return jobs.best_by_split(transformer_sweep(spark, root))


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the L1-normalised forest and describe it: one row of model shape and training size."""
    vectors = _vectors(spark, root)
    train, _ = split_rows(vectors)
    model = fit_forest(pipeline_for(NORMALIZER, vectors, num_trees=TREES, seed=SEED), train)
    rf = model.stages[-1]
    n_train = train.count()
    return spark.createDataFrame(
        [(rf.getNumTrees, rf.numFeatures, rf.numClasses, int(rf.totalNumNodes), n_train)],
        "num_trees int, num_features int, num_classes int, total_nodes int, n_train bigint")


def forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """``token, importance, rank``: how much each byte's frequency decides the default forest's splits.

    Importances come from the fitted L1-normalised forest and sum to 1; rank 1 is the most
    important byte, ties broken by byte order.
    """
    from bytefam.functions.tokens import token_of
    from pyspark.sql.window import Window

    vectors = _vectors(spark, root)
    train, _ = split_rows(vectors)
    model = fit_forest(pipeline_for(NORMALIZER, vectors, num_trees=TREES, seed=SEED), train)
    weights = [float(x) for x in model.stages[-1].featureImportances.toArray()]
    df = spark.createDataFrame(list(enumerate(weights)), "pos int, importance double")
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("pos")))
    return df.select(token_of(F.col("pos")).alias("token"), "importance", rank.alias("rank"))


def predict_families(spark: SparkSession, root: str) -> DataFrame:
    result = _classify(spark, root, NORMALIZER)
    return result.predictions.select("id", "label", vector_to_array("probability").alias("probability"),
                                     "prediction")


def accuracy_score(spark: SparkSession, root: str) -> DataFrame:
    return _classify(spark, root, NORMALIZER).score


def preview_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The five test predictions with the smallest ids."""
    pred = jobs.predictions_in_label_space(_classify(spark, root, NORMALIZER))
    return pred.orderBy("id").limit(5)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return confusion(_classify(spark, root, NORMALIZER).predictions)


def per_class_recall(spark: SparkSession, root: str) -> DataFrame:
    return recall(_classify(spark, root, NORMALIZER).predictions)


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    rows = _feature_rows(spark, root).select("id", F.col("label").cast("double").alias("label"))
    train, test = split_rows(rows)
    return majority(train, test)


def cross_validate_forest(spark: SparkSession, root: str) -> DataFrame:
    return jobs.cross_validate(_vectors(spark, root), k=5, num_trees=TREES, seed=SEED)


def extract_and_classify(spark: SparkSession, root: str) -> DataFrame:
    """Extract the train features, then fit and score the L1-normalised forest on them."""
    from bytefam.operators.vectors import to_labeled_vectors as vectors_of

    features = extract_features(spark, root)
    result = jobs.classify(vectors_of(features, "label", "counts"), NORMALIZER, TREES, 0.7, 0.3, SEED)
    return result.score


def score_unlabeled_samples(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return jobs.score_unlabeled(c.manifest_lines, c.dump_files, c.dump_lines, num_trees=TREES, seed=SEED)
