"""Command-line jobs over files on disk, for ``spark-submit`` or ``python -m bytefam``.

``extract`` reads a label manifest and a folder of ``<id>.bytes`` hex dumps and writes the
feature table as CSV and LIBSVM. ``classify`` reads a feature CSV, fits the chosen pipeline
and prints the test accuracy and the first predictions. Both use the active Spark session
(or make one), so cluster settings come from ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from bytefam.plans import jobs
from bytefam.plans.pipelines import NORMALIZER, TRANSFORMERS, check_transformer
from bytefam.session import ensure_checkpoint_dir
from bytefam.sources.feature_csv import read_feature_text
from bytefam.sources.listed_files import look_up_dumps, read_listed_dumps
from bytefam.sources.manifest import parse_manifest, read_manifest_text


def extract(spark: SparkSession, manifest_path: str, dump_dir: str, out_dir: str):
    """Feature rows of the manifest's samples; writes both outputs under ``out_dir``.

    Only the dump files that the manifest lists are looked up and opened.
    """
    ensure_checkpoint_dir(spark)
    folder = dump_dir.rstrip("/").rsplit("/", 1)[-1]
    manifest = read_manifest_text(spark, manifest_path)
    ids = parse_manifest(manifest, strict=True)
    files = look_up_dumps(ids, dump_dir).checkpoint()
    return jobs.extract_features(manifest, files, read_listed_dumps(files, dump_dir), out_dir, manifest=None,
                                 folder=folder, subtrain="subtrain" in dump_dir)


def classify(spark: SparkSession, feature_path: str, transformer: str = NORMALIZER, num_trees: int = 500,
             train: float = 0.7, test: float = 0.3, seed: int = 42) -> jobs.Classification:
    check_transformer(transformer)
    vectors = jobs.feature_vectors(read_feature_text(spark, feature_path), file=None)
    return jobs.classify(vectors, transformer, num_trees, train, test, seed)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bytefam")
    sub = parser.add_subparsers(dest="job", required=True)
    ex = sub.add_parser("extract", help="build and write the byte-count feature table")
    ex.add_argument("manifest")
    ex.add_argument("dump_dir")
    ex.add_argument("out_dir")
    cl = sub.add_parser("classify", help="fit a forest on a feature CSV and score it")
    cl.add_argument("features")
    cl.add_argument("--transformer", default=NORMALIZER, choices=TRANSFORMERS)
    cl.add_argument("--trees", type=int, default=500)
    cl.add_argument("--train", type=float, default=0.7)
    cl.add_argument("--test", type=float, default=0.3)
    cl.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"bytefam-{args.job}").getOrCreate()
    if args.job == "extract":
        rows = extract(spark, args.manifest, args.dump_dir, args.out_dir)
        print(f"wrote {rows.count()} feature rows under {args.out_dir}")
    else:
        result = classify(spark, args.features, args.transformer, args.trees, args.train, args.test, args.seed)
        result.score.show()
        jobs.predictions_in_label_space(result).orderBy("id").show(5)


if __name__ == "__main__":
    main()
