"""Exact medians per key and row numbers over a whole table, without one task that holds a key or the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = 64  # value ranges for each doubling


def group_medians(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per ``key`` the exact median of the whole numbers in ``value``, as a double; NULLs do not count.

    For an even number of values it is the mean of the middle two. Values are
    counted by range first, about 1% wide, which tells the one or two ranges
    that hold the middle; only their values are put in order.
    """
    size = F.col(value).cast("double")
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_range", (F.signum(size) * F.floor(F.log2(1 + F.abs(size)) * STEPS)).cast("int"))
    along = Window.partitionBy(key)
    ranges = counts.groupBy(key, "_range").agg(F.sum("_n").alias("_size")).select(
        key, "_range", "_size", F.sum("_size").over(along).alias("_total"),
        (F.sum("_size").over(along.orderBy("_range")) - F.col("_size")).alias("_before"))
    low, high = F.expr("(_total - 1) div 2"), F.expr("_total div 2")  # places of the middle, from 0
    middle = ranges.where((F.col("_before") <= high) & (F.col("_before") + F.col("_size") > low)).drop("_size")
    inside = Window.partitionBy(key, "_range").orderBy(value)
    ends = F.col("_before") + F.sum("_n").over(inside)
    placed = counts.join(middle, [key, "_range"]).withColumn("_end", ends).withColumn("_start", F.col("_end") - F.col("_n"))

    def at(place):
        return F.max(F.when((F.col("_start") <= place) & (place < F.col("_end")), F.col(value).cast("double")))

    return placed.groupBy(key).agg(((at(low) + at(high)) / 2).alias(name))


def numbered(rows: DataFrame, order: Sequence[str], name: str, folder: str) -> DataFrame:
    """``rows`` with their place, from 0, in ``order``, which must make them distinct.

    Rows are sorted into slices of similar size, stored in the new shared
    ``folder``, so that a retried task finds the same slices.
    """
    rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()).write.parquet(folder)
    sliced = rows.sparkSession.read.parquet(folder)
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))  # a row for each slice, so one task may add them up
    starts = sizes.select("_slice", (F.sum("_size").over(Window.orderBy("_slice")) - F.col("_size")).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    return sliced.join(F.broadcast(starts), "_slice").withColumn(name, F.col("_start") + within - 1).drop("_slice", "_start")
