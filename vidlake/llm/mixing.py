"""Mixing sources to target weights by weighted fair queueing.

The documents of each source are shuffled and queue up. A document finishes
at the words of its source up to and with it, divided by the source's weight.
Taking documents in order of finish time serves the sources in proportion to
their weights at any moment, until the budget of the mix is spent. A source
that runs out starts over, up to a number of repeats, and then leaves its share
to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidlake.llm.running import running_total
from vidlake.llm.shipping import stored
from vidlake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 50_000


def cycling_weights(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``(source, weight)``: the weights in turn over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.select("source").distinct().select("source", cycle[place % len(weights)].alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, repeats: int) -> DataFrame:
    """``(source, source_size, weight, target)`` from the ``size`` of each document.

    ``share`` times all words is shared by weight; what a source cannot use
    within ``repeats`` passes goes to the others. The level up to which all
    sources are served is found from the order in which they run out, on one
    row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = totals["source"].eqNullSafe(weights["source"])
    full = F.col("source_size") * F.lit(float(repeats))
    rows = totals.join(weights, same).select(totals["source"], "source_size", "weight").withColumn(
        "runs_out", full / F.col("weight"))
    order = Window.orderBy("runs_out", F.col("source").asc_nulls_last())
    earlier, later = (order.rowsBetween(Window.unboundedPreceding, -1),
                      order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    budget = F.sum("source_size").over(everyone) * F.lit(share)
    level = (budget - F.coalesce(F.sum(full).over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    # The first source that does not run out below its level sets it; later ones compute less.
    rows = rows.withColumn("level", F.when(level <= F.col("runs_out"), level))
    level = F.max("level").over(everyone)
    return rows.withColumn("target", F.least(full, F.coalesce(level * F.col("weight"), full))).select(
        "source", "source_size", "weight", "target")


def _served(docs: DataFrame, key: Column, weights: DataFrame | None, share: float, repeats: int, id_col: str,
            text_col: str, source_col: str) -> DataFrame:
    """One row per ``key``: its document, ``rows`` that are equal to it, and when the mix takes it.

    Each copy of a document has a finish time of its own: the words of its
    source up to and with it, those of earlier passes included, divided by the
    weight. All copies stand in one order, which is cut at the budget.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    found = docs.select(key.alias("key"), F.struct(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                                   size.alias("size")).alias("document"))
    entries = stored(found.groupBy("key").agg(F.min("document").alias("document"), F.count("*").alias("rows")).select(
        "key", "document.*", "rows"), "document_sizes").withColumn("words", F.col("size") * F.col("rows"))
    sizes = entries.select("source", F.col("words").alias("size"))
    slices = max(64, entries.count() // SLICE_ROWS)
    targets = source_targets(sizes, weights or cycling_weights(sizes), share, repeats).withColumnRenamed("source", "_source")
    shuffled = entries.withColumn("place", F.xxhash64("key", F.lit("place")))
    queue = running_total(shuffled.withColumn("_slice", F.pmod("place", F.lit(slices))), "source", "_slice", ["place", "key"],
                          "words", "before")
    queue = stored(queue.join(targets, queue["source"].eqNullSafe(targets["_source"])).drop("_source", "_slice"), "document_queue")

    copies = queue.where("words > 0").select("key", "words", "before", "source_size", "weight", F.explode(
        F.sequence(F.lit(1), F.lit(repeats))).alias("turn"))
    finish = ((F.col("turn") - 1) * F.col("source_size") + F.col("before") + F.col("words")) / F.col("weight")
    order = ["finish", "key", "turn"]
    copies = copies.select("key", "words", "turn", finish.alias("finish")).repartitionByRange(*order).select(
        "*", F.spark_partition_id().alias("part"), F.lit(0).alias("all"))
    spent = running_total(stored(copies, "document_order"), "all", "part", order, "words", "spent")
    budget = share * (entries.agg(F.sum("words")).first()[0] or 0)
    taken = spent.where(F.col("spent") + F.col("words") / 2 <= budget).groupBy("key").agg(
        F.array_sort(F.collect_list("finish")).alias("finishes"))
    return queue.join(taken, "key", "left").withColumn("finishes", F.coalesce("finishes", F.expr("CAST(array() AS array<double>)")))


def _key(id_col: str, text_col: str, source_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col), F.col(source_col))


def schedule(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, repeats: int = 2,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document, and when.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` words of its source, ``copies`` taken (0 to
    ``repeats``) and the ``finishes`` of these. Whole documents are taken: the
    one that crosses the budget is in if at least half of it fits. A null text
    has size 0; a null source is a source; rows without words are never taken.
    Rows with the same id, text and source, null ids too, are taken together.
    The order depends on these values alone, so reruns agree.
    """
    served = _served(docs, _key(id_col, text_col, source_col), weights, share, repeats, id_col, text_col, source_col)
    return served.select("doc_id", "source", "size", "source_size", "target", F.size("finishes").alias("copies"), "finishes",
                         F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("_row")).drop("_row")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, repeats: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix with all their columns, in order of finish time; see :func:`schedule`.

    A document that is taken twice comes twice, each time at a finish time of its own.
    """
    key = _key(id_col, text_col, source_col)
    taken = _served(docs, key, weights, share, repeats, id_col, text_col, source_col).select(
        "key", F.explode("finishes").alias("finish"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key")).join(taken, "key")
    return rows.repartitionByRange("finish", "key").sortWithinPartitions("finish", "key").select("row.*")


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of 150% of all words takes from each document."""
    return schedule(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
