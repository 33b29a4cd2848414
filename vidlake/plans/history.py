"""The history of subscriber and view counts that each refresh overwrites.

Every count that a good response reports is an observation. Observations are
kept in a table of their own; unbroken runs of equal values are the versions.
Responses that land late can split a version, so the versions of every channel
or video with new observations are made anew from all it has, and the result
does not depend on the order in which responses land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.text import parse_count
from vidlake.operators.runs import value_runs
from vidlake.plans.load import lasting_warehouse
from vidlake.plans.responses import good_responses
from vidlake.schemas import CHANNELS_BODY, COUNT_OBSERVATIONS, HISTORY_TABLES, STATS_BODY
from vidlake.session import run_folder
from vidlake.sources.paths import delete_path
from vidlake.sources.tables import read_table
from vidlake.sources.warehouse import loads_folder, stage, switch_tables

ORDER = ["fetched_at", "seq", "response_id", "pos"]


def count_observations(responses: DataFrame) -> DataFrame:
    """Every subscriber and view count in good responses, with when it was fetched.

    An absent count is 0; text that is no integer gives no observation. An
    item without id stands for what was asked for, but batched popular
    details without one are skipped.
    """
    parts = []
    for metric, endpoints, schema, field in (("subscribers", ["channels"], CHANNELS_BODY, "subscriberCount"),
                                             ("views", ["video_stats", "popular_stats"], STATS_BODY, "viewCount")):
        items = good_responses(responses, endpoints, schema).select(
            "endpoint", "request_key", *ORDER[:3], F.posexplode("doc.items").alias("pos", "item"))
        asked = F.when(F.col("endpoint") != "popular_stats", F.col("request_key"))
        parts.append(items.select(F.lit(metric).alias("metric"), F.coalesce("item.id", asked).alias("id"),
                                  parse_count(F.col(f"item.statistics.{field}"), True).alias("value"),
                                  *ORDER[:3], F.col("pos").cast("long").alias("pos")))
    return parts[0].unionByName(parts[1]).where("id IS NOT NULL AND value IS NOT NULL")


def count_versions(observations: DataFrame, folder: str) -> DataFrame:
    """One row per unbroken run of equal values of a metric and id; ``folder`` is a new shared folder."""
    runs = value_runs(observations, ["metric", "id"], ORDER, "value", folder)
    return runs.select("metric", "id", F.col("run").alias("version"), "value",
                       F.col("first.fetched_at").alias("valid_from"), F.col("next.fetched_at").alias("valid_to"),
                       F.col("size").alias("observations"))


def extend_history(spark: SparkSession, responses: DataFrame, database: str) -> DataFrame:
    """Add the counts of ``responses`` to the history kept in ``database``; returns the whole history.

    Responses that were added before change nothing. Both tables change
    together, and not at all if a step fails.
    """
    log, history = f"{database}.count_observations", f"{database}.count_history"
    loads, scratch = loads_folder(spark, database), run_folder(spark, "count_history")
    known = spark.table(log)
    fresh = count_observations(responses).join(known.select("metric", "response_id", "pos"),
                                               ["metric", "response_id", "pos"], "left_anti")
    fresh.write.parquet(f"{scratch}/fresh")
    fresh = spark.read.parquet(f"{scratch}/fresh").select(*COUNT_OBSERVATIONS.names)
    changed = fresh.select("metric", "id").distinct()
    everything = known.unionByName(fresh)
    versions = count_versions(everything.join(changed, ["metric", "id"], "left_semi"), f"{scratch}/versions")
    untouched = spark.table(history).join(changed, ["metric", "id"], "left_anti")
    staged = {log: stage(spark, everything, log, loads)}
    try:
        staged[history] = stage(spark, untouched.unionByName(versions), history, loads)
    except BaseException:
        delete_path(spark, staged[log])
        raise
    switch_tables(spark, staged)
    return spark.table(history)


def count_history_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Extend the count history of a lasting database by all landed responses."""
    database = lasting_warehouse(spark, data_dir, database, HISTORY_TABLES)
    return extend_history(spark, read_table(spark, data_dir, "api_responses"), database)
