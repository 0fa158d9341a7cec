"""Named jobs over a folder of corpus tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytefam.llm import byte_bpe, exact_dedup, exact_substrings, fill_in_middle, neighbours, odd_sketch, packing, passages, ppm, simhash, text_groups, toxicity, whitening
from bytefam.session import run_folder
from bytefam.sources.tables import load_table


def deduplicate_exactly(spark: SparkSession, tables: str) -> DataFrame:
    """Index every document's digest and name the document that stays for each text."""
    folder = run_folder(spark, "exact-dedup")
    index = exact_dedup.DigestIndex(spark, f"{folder}/index")
    return exact_dedup.exact_duplicates(load_table(spark, tables, "documents"), index, f"{folder}/new")


def find_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth one in a graph of all vectors."""
    return neighbours.nearest_neighbours(load_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def pack_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Place all documents in training windows of 1,024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(load_table(spark, tables, "documents"), ranks)


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents whose three-word SimHash fingerprints lie within two bits."""
    return simhash.near_duplicate_groups(load_table(spark, tables, "documents"))


def encode_and_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Turn all documents into byte-level BPE ids and back, with digests of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip_digests(load_table(spark, tables, "documents"), ranks)


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents for toxicity; a fixed quarter of the labels is held out from learning."""
    docs, labels = load_table(spark, tables, "documents"), load_table(spark, tables, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def remove_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Remove every 50-byte string that an earlier document holds, and describe what is left."""
    cleaned = exact_substrings.remove_repeats(load_table(spark, tables, "documents"), run_folder(spark, "exact-substrings"))
    return cleaned.drop("kept")


def score_language(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents by a byte model and by word counts; a seventh of them is held out from both."""
    docs = load_table(spark, tables, "documents")
    learn = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(7)) != 2
    scored = ppm.score_texts(docs.select("doc_id", "text", learn.alias("learn")), run_folder(spark, "language-model"))
    return scored.withColumn("learn", ~F.col("learn")).withColumnRenamed("learn", "held_out")


def find_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Find passages of 50 words or more that an earlier document holds, allowing small changes."""
    texts = text_groups.write_groups(load_table(spark, tables, "documents").select("doc_id", "text"), run_folder(spark, "passages"))
    return passages.find_passages(texts).drop("text_group", "row_id")


def group_by_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents that share at least 85 % of their five-word shingles, and name the one that stays."""
    return odd_sketch.near_duplicate_classes(load_table(spark, tables, "documents"))


def form_fill_in_middle(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite all documents for learning to fill in the middle, and digest the output and the text it leads back to."""
    formed = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(load_table(spark, tables, "documents")))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256")]
    return formed.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Project all embeddings on their eight leading components, scaled to unit variance."""
    return whitening.whiten(load_table(spark, tables, "embeddings"))
