"""Readers and writers: the corpus tables, manifests, dump lines and feature files."""

from bytefam.sources.dumps import (
    SUBTRAIN, TRAIN, check_files_exist, distinct_lines, folder_files, id_of_path, missing_files,
    read_dump_dir,
)
from bytefam.sources.feature_csv import (
    FEATURE_FILE, HEADER, feature_line_reason, parse_feature_lines, read_feature_csv,
    read_feature_text,
)
from bytefam.sources.manifest import (
    SUBTRAIN_MANIFEST, TRAIN_MANIFEST, check_manifest, manifest_fields, parse_manifest,
    read_manifest_text,
)
from bytefam.sources.sinks import libsvm_line, output_names, write_feature_csv, write_libsvm
from bytefam.sources.tables import Corpus, load_table

__all__ = [
    "FEATURE_FILE", "HEADER", "SUBTRAIN", "SUBTRAIN_MANIFEST", "TRAIN", "TRAIN_MANIFEST", "Corpus",
    "check_files_exist", "check_manifest", "distinct_lines", "feature_line_reason", "folder_files",
    "id_of_path", "libsvm_line", "load_table", "manifest_fields", "missing_files", "output_names",
    "parse_feature_lines", "parse_manifest", "read_dump_dir", "read_feature_csv",
    "read_feature_text", "read_manifest_text", "write_feature_csv", "write_libsvm",
]
