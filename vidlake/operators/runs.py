"""Runs of equal values in an order, also where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def value_runs(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, folder: str) -> DataFrame:
    """One row per unbroken run of equal ``value`` within ``keys``, in ``order``.

    Returns ``keys``, ``run`` (from 1), ``value``, ``first`` and ``next`` (the
    order columns of the run's first row and of the following run's, as
    structs; ``next`` is NULL for the last run) and ``size``. ``order`` makes
    rows of a key distinct; ``value`` and ``keys`` hold no NULL.

    Rows are sorted over all keys into slices of similar size, so a large key
    has many. Runs are found within each slice; a summary per key and slice
    tells where they continue. ``folder`` is a new shared folder for the two
    tables this needs.
    """
    keys, order = list(keys), list(order)
    rows.select(*keys, *order, F.col(value).alias("value")).repartitionByRange(*keys, *order).withColumn(
        "slice", F.spark_partition_id()).write.parquet(f"{folder}/slices")
    sliced = rows.sparkSession.read.parquet(f"{folder}/slices")
    within = Window.partitionBy(*keys, "slice").orderBy(*order)
    changed = F.coalesce(F.col("value") != F.lag("value").over(within), F.lit(False)).cast("long")
    marked = sliced.withColumn("changed", changed).withColumn("changes", F.sum("changed").over(
        within.rowsBetween(Window.unboundedPreceding, 0)))

    along = Window.partitionBy(*keys).orderBy("slice")
    place = F.struct(*order)
    ends = sliced.groupBy(*keys, "slice").agg(F.min_by("value", place).alias("first"), F.max_by("value", place).alias("last"))
    inner = marked.groupBy(*keys, "slice").agg(F.sum("changed").alias("inner"))
    begins = F.coalesce(F.col("first") != F.lag("last").over(along), F.lit(True)).cast("long")
    ends = ends.join(inner, [*keys, "slice"]).withColumn("begins", begins)
    before = F.coalesce(F.sum(F.col("inner") + F.col("begins")).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = ends.select(*keys, "slice", (before + F.col("begins")).alias("offset"))

    numbered = marked.join(offsets, [*keys, "slice"]).withColumn("run", F.col("offset") + F.col("changes"))
    numbered.groupBy(*keys, "run").agg(
        F.first("value").alias("value"), F.min(place).alias("first"), F.count(F.lit(1)).alias("size")
    ).write.parquet(f"{folder}/runs")
    runs = rows.sparkSession.read.parquet(f"{folder}/runs")
    following = runs.select(*keys, (F.col("run") - 1).alias("run"), F.col("first").alias("next"))
    return runs.join(following, [*keys, "run"], "left")
