"""bytefam: sort binary samples into families by their byte content, on Spark.

Reads hex dumps and label manifests, builds a 256-bin byte histogram per sample in one
distributed plan, writes the features as CSV or LIBSVM, and trains, scores and compares
random-forest pipelines with repeatable splits.
"""

__version__ = "0.1.0"
