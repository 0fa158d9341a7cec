"""Data-quality reports over manifests, dumps and feature tables.

Each report is one aggregate or join plan. Groups are keyed by sample or by byte
position and pre-aggregated map-side, so a hot key (a large file, a common all-zero
histogram) is reduced to one row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytefam.functions.csvline import is_whole_number
from bytefam.functions.tokens import byte_value, dense_counts, is_byte_token, pieces, strip_cr, token_of, with_total, zero_counts
from bytefam.functions.vocab import N_BYTES
from bytefam.operators.histogram import line_piece_stats, token_counts
from bytefam.sources.dumps import SUBTRAIN, TRAIN, folder_files
from bytefam.sources.manifest import SUBTRAIN_MANIFEST, TRAIN_MANIFEST, data_lines, parse_manifest


def manifest_folder(manifest: F.Column) -> F.Column:
    """The dump folder a manifest describes: subtrain for the subtrain manifest, train otherwise."""
    return F.when(manifest == SUBTRAIN_MANIFEST, F.lit(SUBTRAIN)).otherwise(F.lit(TRAIN))


def _listed(files: DataFrame) -> DataFrame:
    return folder_files(files, None).select(F.col("dir").alias("folder"), "id").distinct() \
        .withColumn("has_file", F.lit(True))


def validate_manifest(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``manifest, line_no, line, reason`` for every data line extraction would reject or mishandle.

    Reasons, first match wins: ``field_count``, ``leading_underscore``, ``no_dump_file``,
    ``label_not_numeric``.
    """
    rows = data_lines(lines).withColumn("folder", manifest_folder(F.col("manifest")))
    joined = rows.join(_listed(files), ["folder", "id"], "left")
    reason = (F.when(F.col("n_fields") != 2, F.lit("field_count"))
              .when(F.col("id").startswith("_"), F.lit("leading_underscore"))
              .when(F.col("has_file").isNull(), F.lit("no_dump_file"))
              .when(~is_whole_number(F.col("label")), F.lit("label_not_numeric")))
    return (joined.select("manifest", "line_no", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def missing_dumps(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``manifest, id, n_lines`` for manifest ids without a file in their folder."""
    rows = parse_manifest(lines, strict=False).withColumn("folder", manifest_folder(F.col("manifest")))
    return (rows.join(_listed(files), ["folder", "id"], "left_anti")
            .groupBy("manifest", "id").agg(F.count(F.lit(1)).alias("n_lines")))


def unlisted_dumps(lines: DataFrame, files: DataFrame, manifest: str = TRAIN_MANIFEST,
                   folder: str = TRAIN) -> DataFrame:
    """``id, path, size_bytes, listed_at`` of folder files with no line in the manifest."""
    ids = parse_manifest(lines, manifest, strict=False).select("id").distinct()
    return (folder_files(files, folder).join(ids, "id", "left_anti")
            .select("id", "path", "size_bytes", "listed_at"))


def repeated_manifest_ids(lines: DataFrame) -> DataFrame:
    """``manifest, id, n_lines, n_labels`` for ids on two or more data lines of one manifest."""
    return (parse_manifest(lines, strict=False)
            .groupBy("manifest", "id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("label").alias("n_labels"))
            .where(F.col("n_lines") >= 2))


def conflicting_labels(lines: DataFrame) -> DataFrame:
    """``manifest, id, labels`` for ids given two or more distinct labels in one manifest."""
    distinct = parse_manifest(lines, strict=False).select("manifest", "id", "label").distinct()
    return (distinct.groupBy("manifest", "id").agg(F.array_sort(F.collect_list("label")).alias("labels"))
            .where(F.size("labels") >= 2))


def class_distribution(lines: DataFrame, families: DataFrame, manifest: str = TRAIN_MANIFEST) -> DataFrame:
    """``label, class_id, family, n_lines, n_ids`` per distinct label of a manifest."""
    per_label = (parse_manifest(lines, manifest, strict=False).groupBy("label")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("id").alias("n_ids")))
    class_id = F.when(is_whole_number(F.col("label")), F.col("label").try_cast("int"))
    fam = families.select("class_id", "family")
    return (per_label.withColumn("class_id", class_id).join(fam, "class_id", "left")
            .select("label", "class_id", "family", "n_lines", "n_ids"))


def empty_samples(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``id, size_bytes, n_lines`` of listed files without a single valid token."""
    stats = line_piece_stats(lines)
    joined = files.select("id", "path", "size_bytes").join(stats, "path", "left")
    return (joined.where(F.coalesce(F.col("n_valid"), F.lit(0)) == 0)
            .select("id", "size_bytes", F.coalesce(F.col("n_lines"), F.lit(0).cast("bigint")).alias("n_lines")))


def _dense_long(per_key: DataFrame, key: str, value: str, keys: DataFrame) -> DataFrame:
    """``key, pos, token, <value>``: 256 rows per key of ``keys``, 0 where ``per_key`` has none."""
    packed = (per_key.groupBy(key)
              .agg(F.map_from_entries(F.collect_list(F.struct("pos", value))).alias("m"))
              .select(key, dense_counts(F.col("m")).alias("arr")))
    return (keys.join(packed, key, "left")
            .select(key, F.posexplode(F.coalesce(F.col("arr"), zero_counts())).alias("pos", value))
            .select(key, "pos", token_of(F.col("pos")).alias("token"), value))


def corpus_byte_totals(files: DataFrame, lines: DataFrame,
                       folders: tuple[str, ...] = (TRAIN, SUBTRAIN)) -> DataFrame:
    """``dir, token, n``: valid occurrences of each token per folder, 256 rows per folder."""
    spark = files.sparkSession
    per_path = token_counts(lines)
    listing = folder_files(files, None).select("path", "dir")
    per_dir = (per_path.join(listing, "path").groupBy("dir", "pos")
               .agg(F.sum("n").cast("bigint").alias("n")))
    keys = spark.createDataFrame([(d,) for d in folders], "dir string")
    return _dense_long(per_dir, "dir", "n", keys).select("dir", "token", "n")


def approx_distinct_samples_per_byte(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``token, n_samples``: approximate count of files holding each token (HyperLogLog++).

    Copies of a line change nothing, so the lines go to the sketches without a shuffle.
    """
    spark = lines.sparkSession
    tokens = lines.select("path", F.explode(F.array_distinct(pieces(strip_cr(F.col("line"))))).alias("token"))
    per_pos = (tokens.where(is_byte_token(F.col("token"))).groupBy(byte_value(F.col("token")).alias("pos"))
               .agg(F.approx_count_distinct("path", rsd).cast("bigint").alias("n_samples"))
               .withColumn("k", F.lit(0)))
    keys = spark.createDataFrame([(0,)], "k int")
    return _dense_long(per_pos, "k", "n_samples", keys).select("token", "n_samples")


def duplicate_dumps(histogram: DataFrame) -> DataFrame:
    """``id, group_id, group_size`` for files whose 256 counts equal another file's.

    Groups are found by aggregating on the counts array, then joined back; no pairs are
    formed, so a group of thousands of all-zero files costs one row per file.
    """
    groups = (histogram.groupBy("counts")
              .agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return histogram.join(groups, "counts").select("id", "group_id", "group_size")


def subtrain_copy_check(subtrain_hist: DataFrame, train_hist: DataFrame) -> DataFrame:
    """``id, has_original, same_counts`` per subtrain file against the train file of the same name."""
    train = train_hist.select("id", F.col("counts").alias("train_counts"), F.lit(True).alias("has_original"))
    return (subtrain_hist.join(train, "id", "left")
            .select("id", F.coalesce(F.col("has_original"), F.lit(False)).alias("has_original"),
                    F.coalesce(F.col("counts") == F.col("train_counts"), F.lit(False)).alias("same_counts")))


def frequencies(counts: F.Column) -> F.Column:
    """Counts divided by their sum; an all-zero row stays zero."""
    return with_total(counts, lambda total: F.transform(counts, lambda c: F.when(total == 0, F.lit(0.0)).otherwise(c / total)))


def byte_frequency_by_class(features: DataFrame) -> DataFrame:
    """``label, token, n_rows, mean_freq``: mean byte-frequency profile per label."""
    exploded = features.select("label", F.posexplode(frequencies(F.col("counts"))).alias("pos", "freq"))
    return (exploded.groupBy("label", "pos")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("freq").alias("mean_freq"))
            .select("label", token_of(F.col("pos")).alias("token"), "n_rows", "mean_freq"))


def feature_column_stats(features: DataFrame) -> DataFrame:
    """``token, n, min, max, mean, stddev`` per byte position of integer counts.

    Sums are exact decimals, so the mean and the sample standard deviation are correctly
    rounded whatever the row order; stddev is null for a single row.
    """
    x = F.col("x").cast("decimal(38,0)")
    per_pos = (features.select(F.posexplode("counts").alias("pos", "x"))
               .groupBy("pos")
               .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("min"), F.max("x").alias("max"),
                    F.sum(x).alias("s1"), F.sum(x * x).alias("s2")))
    n = F.col("n").cast("decimal(38,0)")
    var = F.when(F.col("n") > 1, (n * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
                 / (F.col("n") * (F.col("n") - 1)).cast("double"))
    return per_pos.select(
        token_of(F.col("pos")).alias("token"), "n",
        F.col("min").cast("double").alias("min"), F.col("max").cast("double").alias("max"),
        (F.col("s1").cast("double") / F.col("n").cast("double")).alias("mean"),
        F.sqrt(var).alias("stddev"))


def byte_count_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``token, p50, p90, p99``: approximate percentiles of each byte column's counts."""
    qs = F.percentile_approx(F.col("x"), [0.5, 0.9, 0.99], accuracy)
    return (features.select(F.posexplode("counts").alias("pos", "x"))
            .groupBy("pos").agg(qs.alias("q"))
            .select(token_of(F.col("pos")).alias("token"),
                    *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def split_leakage(train: DataFrame, test: DataFrame) -> DataFrame:
    """``id, n_matches``: test rows whose counts equal at least one training row's."""
    train_groups = train.groupBy("counts").agg(F.count(F.lit(1)).alias("n_matches"))
    return test.join(train_groups, "counts").select("id", "n_matches")


def class_balance(sided: DataFrame) -> DataFrame:
    """``side, label, n``: rows per label on each side of a split."""
    return sided.groupBy("side", F.col("label").cast("double").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))


__all__ = [
    "N_BYTES", "approx_distinct_samples_per_byte", "byte_count_quantiles", "byte_entropy", "byte_frequency_by_class", "entropy_by_class", "entropy_of",
    "class_balance", "class_distribution", "conflicting_labels", "corpus_byte_totals", "duplicate_dumps",
    "empty_samples", "feature_column_stats", "frequencies", "manifest_folder", "missing_dumps",
    "repeated_manifest_ids", "split_leakage", "subtrain_copy_check", "unlisted_dumps", "validate_manifest",
]


def byte_entropy(histogram: DataFrame) -> DataFrame:
    """``id, n_bytes, n_distinct, entropy``: Shannon entropy in bits of each sample's byte distribution.

    Packed or encrypted code spreads over all byte values (close to 8 bits); plain code and
    data sit well below. A sample without valid tokens gets 0 bytes and a null entropy.
    """
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda acc, c: acc + c)
    return histogram.select(
        "id", total.alias("n_bytes"), F.size(F.filter("counts", lambda c: c > 0)).alias("n_distinct"),
        entropy_of(F.col("counts")).alias("entropy"))


def entropy_of(counts: F.Column) -> F.Column:
    """Shannon entropy in bits of a count array; null when all counts are zero."""
    def entropy(total: F.Column) -> F.Column:
        terms = F.transform(F.filter(counts, lambda c: c > 0), lambda c: (c / total) * F.log2(c / total))
        return F.when(total > 0, -F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t))

    return with_total(counts, entropy)


def entropy_by_class(features: DataFrame) -> DataFrame:
    """``label, n_rows, n_empty, mean_entropy, stddev_entropy`` over ``id, label, counts`` rows.

    Rows without a single valid byte count in ``n_empty`` and are left out of the entropy
    statistics; the standard deviation is the sample one, null for fewer than two rows.
    """
    e = entropy_of(F.col("counts"))
    return (features.select("label", e.alias("entropy")).groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("entropy").isNull()).alias("n_empty"),
                 F.avg("entropy").alias("mean_entropy"),
                 F.stddev_samp("entropy").alias("stddev_entropy")))
