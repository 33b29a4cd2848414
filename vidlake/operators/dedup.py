"""Whole-row dedup and first-seen selection.

First-seen is an aggregation, not a window: ``min`` over a struct led by the
ordering columns keeps the whole winning row, and Spark combines it on the
map side before the shuffle, so a key holding a third of all rows never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows over ``cols``; NULLs compare equal."""
    return df.select(*cols).dropDuplicates()


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             values: Sequence[str]) -> DataFrame:
    """Per ``keys``, the ``values`` of the row that is smallest in ``order``.

    ``order`` should make rows of a key distinct (for example fetch order
    then position) so the choice does not depend on partitioning.
    """
    packed = F.struct(*[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
                      *[F.col(v).alias(f"_value{i}") for i, v in enumerate(values)])
    firsts = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return firsts.select(*keys, *[F.col("_first").getField(f"_value{i}").alias(v)
                                  for i, v in enumerate(values)])
