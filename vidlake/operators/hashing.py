"""A deterministic per-row hash for salts and slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def row_hash(df: DataFrame) -> Column:
    """xxhash64 of a row's values; map columns, which Spark cannot hash, are left out.

    The same row always gets the same hash, so a retried task assigns the
    same salt or slice.
    """
    cols = [f.name for f in df.schema.fields if not _has_map(f.dataType)]
    return F.xxhash64(*cols) if cols else F.lit(0).cast("bigint")
