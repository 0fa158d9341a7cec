"""CSV and LIBSVM outputs round-trip to the rows that were written."""

from pyspark.ml.functions import vector_to_array

from bytefam.sources.feature_csv import HEADER, read_feature_csv
from bytefam.sources.sinks import output_names, write_feature_csv, write_libsvm


def rows():
    return [("aID", "3", list(range(256))), ("b", "1", [0] * 256), ("c", "9", [7] * 255 + [123456789012])]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(rows(), "id string, label string, counts array<bigint>")
    write_feature_csv(df, f"{scratch}/f.csv")
    text = [r.value for r in spark.read.text(f"{scratch}/f.csv").collect()]
    assert HEADER in text and len([t for t in text if t != HEADER]) == 3
    back = {(r.id, r.label, tuple(r.counts)) for r in read_feature_csv(spark, f"{scratch}/f.csv").collect()}
    assert back == {(i, l, tuple(c)) for i, l, c in rows()}


def test_libsvm_lines_and_reader(spark, scratch):
    df = spark.createDataFrame(rows(), "id string, label string, counts array<bigint>")
    write_libsvm(df, f"{scratch}/f.svm.txt")
    text = sorted(r.value for r in spark.read.text(f"{scratch}/f.svm.txt").collect())
    assert text[0].startswith("1 1:0 2:0 ") and text[0].endswith(" 256:0")
    loaded = spark.read.format("libsvm").option("numFeatures", 256).load(f"{scratch}/f.svm.txt")
    got = sorted((r.label, tuple(r.f)) for r in loaded.select("label", vector_to_array("features").alias("f")).collect())
    assert got == sorted((float(l), tuple(float(x) for x in c)) for _, l, c in rows())


def test_output_names():
    assert output_names() == ("hex_file_token_count_feature.csv", "hex_file_token_count_feature.svm.txt")
    assert output_names(subtrain=True) == ("hex_file_token_count_feature.subtrain.csv",
                                           "hex_file_token_count_feature.subtrain.svm.txt")
