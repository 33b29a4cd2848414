"""Previous-value lookups and the guarded percentage change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: str, col: str, out: str) -> DataFrame:
    """Add ``out``: ``col`` of the same key's previous row in ``order``.

    Missing rows are skipped, not treated as zero. A row whose order value is
    NULL has no previous row and is none to others.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn(out, F.when(F.col(order).isNotNull(), F.lag(col).over(w)))


def percent_change(current: Column, previous: Column) -> Column:
    """``(current - previous) * 100 / previous`` as a double; NULL if previous is NULL or 0."""
    return F.try_divide((current - previous) * F.lit(100.0), previous.cast("double"))
