"""Where the extraction lost a video, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.dates import parse_iso_utc
from vidlake.operators.joins import salted_join
from vidlake.operators.ranking import top_n_per_group
from vidlake.plans.extract import VIDEO_CAP, WINDOW_END, WINDOW_START, window_bounds
from vidlake.plans.responses import classify_responses, first_video_stats, search_items
from vidlake.sources.tables import read_table

# What removes an item, in the order of the extraction; the last stands for items that pass.
ITEM_STEPS = ["other_channel", "undated", "out_of_window", "kept"]


def trace_videos(channels: DataFrame, responses: DataFrame, videos: DataFrame, start: str = WINDOW_START,
                 end: str = WINDOW_END, cap: int = VIDEO_CAP) -> DataFrame:
    """One row per video that a search found or that is loaded, with the step that removed its last item.

    ``outcome`` is ``unseen`` (loaded, but in no good search page),
    ``other_channel`` (found only under channels that are not watched),
    ``undated``, ``out_of_window``, ``no_view_count``, ``over_cap`` or
    ``extracted``. For ``no_view_count``, ``reason`` is the label of the last
    response that should have held the count, NULL if none was requested.
    """
    found = search_items(responses, ["video_search"]).where("videoid IS NOT NULL").select(
        "videoid", "channelid", "seq", "pos", "published")
    watched = channels.select("channelid", F.lit(True).alias("_watched")).dropDuplicates()
    asked = responses.where("endpoint = 'video_search'").select(F.col("request_key").alias("channelid"))
    lo, hi = window_bounds(start, end)
    published = F.col("publishdate")
    step = (F.when(F.col("_watched").isNull(), 0).when(published.isNull(), 1)
            .when((published < lo) | (published > hi), 2).otherwise(3))
    items = salted_join(found, watched, ["channelid"], "left", keys_of=asked).withColumn(
        "publishdate", parse_iso_utc(F.col("published"))).withColumn("_step", step)
    first = F.min(F.when(F.col("_step") == 3, F.struct("seq", "pos", "channelid", "publishdate")))
    traced = items.groupBy("videoid").agg(F.count(F.lit(1)).alias("items"), F.max("_step").alias("_step"), first.alias("_first"))

    counted = traced.where("_step = 3").select("videoid", "_first.channelid", "_first.publishdate").join(
        first_video_stats(responses).select("videoid"), "videoid")
    latest = top_n_per_group(counted, ["channelid"], [F.col("publishdate").desc(), F.col("videoid").asc()], cap)
    ends = counted.select("videoid", F.lit(False).alias("_latest")).unionByName(
        latest.select("videoid", F.lit(True).alias("_latest"))).groupBy("videoid").agg(F.max("_latest").alias("_latest"))
    answers = classify_responses(responses.where("endpoint = 'video_stats'")).groupBy(
        F.col("request_key").alias("videoid")).agg(F.max_by("status", F.struct("seq", "response_id")).alias("_answer"))
    loaded = videos.select("videoid", F.lit(True).alias("_loaded")).where("videoid IS NOT NULL").dropDuplicates()

    outcome = (F.when(F.col("_step").isNull(), "unseen")
               .when(F.col("_step") < 3, F.get(F.array(*map(F.lit, ITEM_STEPS)), F.col("_step")))
               .when(F.col("_latest").isNull(), "no_view_count")
               .when(F.col("_latest"), "extracted").otherwise("over_cap"))
    every = traced.drop("_first").join(ends, "videoid", "left").join(answers, "videoid", "left").join(loaded, "videoid", "full")
    return every.withColumn("outcome", outcome).select(
        "videoid", "outcome", F.when(F.col("outcome") == "no_view_count", F.col("_answer")).alias("reason"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"), F.coalesce("_loaded", F.lit(False)).alias("loaded"))


def trace_videos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace_videos(*(read_table(spark, data_dir, name) for name in ("channel_stats", "api_responses", "landed_videos")))
