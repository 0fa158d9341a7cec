"""Labelled vectors: a double label and a dense feature vector per sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _check_type(name: str, dtype: T.DataType) -> None:
    if not isinstance(dtype, (T.StringType, *_NUMERIC)):
        raise TypeError(f"column {name!r} must hold numbers or numeric text, not {dtype.simpleString()}")


def _as_double(c: Column, what: Column) -> Column:
    """ANSI cast that names the row on failure instead of silently producing null."""
    d = c.try_cast("double")
    return F.when(c.isNull() | d.isNotNull(), d).otherwise(
        F.raise_error(F.concat(F.lit("not a number: "), c.cast("string"), F.lit(" in "), what)))


def to_labeled_vectors(df: DataFrame, label_col: str = "label",
                       features: str | Sequence[str] = "counts", id_col: str = "id") -> DataFrame:
    """``id, label, features`` with a double label and a ``VectorUDT`` of doubles.

    ``features`` is one array column or a list of scalar columns. Strings must be numeric
    text; booleans and other types are rejected from the schema, so ``true`` never turns
    into 1.0.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    _check_type(label_col, schema[label_col])
    where = F.col(id_col).cast("string")
    if isinstance(features, str):
        dtype = schema[features]
        if not isinstance(dtype, T.ArrayType):
            raise TypeError(f"column {features!r} must be an array, not {dtype.simpleString()}")
        _check_type(features, dtype.elementType)
        arr = F.transform(F.col(features), lambda x: _as_double(x, where))
    else:
        for c in features:
            _check_type(c, schema[c])
        arr = F.array(*[_as_double(F.col(c), where) for c in features])
    return df.select(F.col(id_col).cast("string").alias("id"),
                     _as_double(F.col(label_col), where).alias("label"),
                     array_to_vector(arr).alias("features"))
