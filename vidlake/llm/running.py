"""Running totals and dense numbers within groups, when one group may hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_total(df: DataFrame, group: str, slice_col: str, order: list[str | Column], value: str,
                  total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows before each row of its ``group``.

    Rows come in the order of ``slice_col`` and then ``order``. Each slice is
    summed alone and starts from the sums of the slices before it, so a task
    holds one slice of a group and never the whole of it.
    """
    slices = df.groupBy(group, slice_col).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy("_g").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(F.col(group).alias("_g"), F.col(slice_col).alias("_s"), "_sum").select(
        "_g", "_s", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = (Window.partitionBy(group, slice_col).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = df.withColumn(total, F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = summed[group].eqNullSafe(starts["_g"]) & (summed[slice_col] == starts["_s"])
    return (summed.join(starts, same).withColumn(total, F.col(total) + F.col("_start"))
            .drop("_g", "_s", "_start"))
