"""Top-n rows per group that hold up when one group holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.operators.hashing import row_hash

# Hash slices a group is first cut in, and how many slices each later level
# merges: for n = 5000 a task then ranks at most 320,000 survivors of even the
# largest group.
DEFAULT_SPLITS = 4096
FANOUT = 64


def _partial_limit_threshold(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000")
    return int(value)


def _cut(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    ranked = df.withColumn("_slice_rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("_slice_rank") <= n).drop("_slice_rank")


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", splits: int = DEFAULT_SPLITS,
                    fanout: int = FANOUT) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1.

    ``order`` should be a total order of a group's rows, so the result does
    not depend on partitioning. For small ``n`` Spark limits each group on
    the map side before the shuffle (a partial window group limit), so a hot
    group ships at most ``n`` rows per input partition. Above that threshold
    the rows of each group are spread over ``splits`` hash slices and cut to
    ``n`` per slice; slices are then merged ``fanout`` at a time and cut
    again until one remains. Every row of a group's true top ``n`` survives
    each cut, so the answer is exact, and no task ever ranks more than one
    slice of a group or ``n * fanout`` survivors, however large the group.
    """
    if n <= _partial_limit_threshold(df):
        ranked = df.withColumn(rank_col, F.row_number().over(
            Window.partitionBy(*groups).orderBy(*order)))
        return ranked.where(F.col(rank_col) <= n)
    current = df.withColumn("_slice", F.pmod(row_hash(df), F.lit(splits)))
    width = splits
    while width > 1:
        current = _cut(current, [*groups, "_slice"], order, n)
        width = -(-width // fanout)
        current = current.withColumn("_slice", F.floor(F.col("_slice") / fanout))
    ranked = current.drop("_slice").withColumn(rank_col, F.row_number().over(
        Window.partitionBy(*groups).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= n)
