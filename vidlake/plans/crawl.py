"""What a restarted daily crawl still has to ask for, so that quota goes only to missing data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.plans.responses import good_responses, pending_stats_requests, resume_video_crawl
from vidlake.schemas import ANSWERED_BODY
from vidlake.session import run_folder
from vidlake.sources.tables import read_table

PER_CHANNEL = ("channels", "popular_search", "popular_stats")


def answered_requests(responses: DataFrame) -> DataFrame:
    """One row per request with a good response: ``endpoint``, ``request_key``, ``filled``, ``channelid``.

    ``filled`` says whether any good response held items. ``channelid`` is what
    the first good response to a handle search found.
    """
    good = good_responses(responses, ["channel_search", *PER_CHANNEL], ANSWERED_BODY)
    found = F.get_json_object(F.get("doc.items", 0).getField("id"), "$.channelId")
    return good.groupBy("endpoint", "request_key").agg(
        F.bool_or(F.coalesce(F.size("doc.items") > 0, F.lit(False))).alias("filled"),
        F.min_by(F.when(F.col("endpoint") == "channel_search", found), F.struct("seq", "response_id")).alias("channelid"))


def crawl_plan(handles: DataFrame, responses: DataFrame, folder: str) -> DataFrame:
    """Every request to make next, over all endpoints: ``endpoint``, ``request_key``, ``page_token``.

    Handles without an answer are searched again. Channels found are asked for
    their statistics; those that have them, for their popular videos, the
    details of these and the next page of their videos. Videos found lack a
    view count until a response gives one. A request that fails again changes
    nothing. The responses are summed up once, in ``folder``.
    """
    answered_requests(responses).write.parquet(f"{folder}/answered")
    answered = handles.sparkSession.read.parquet(f"{folder}/answered")
    searches = answered.where("endpoint = 'channel_search'").select(
        F.col("request_key").alias("handle"), "channelid", F.lit(True).alias("answered"))
    listed = handles.select("handle").dropDuplicates().join(searches, "handle", "left")
    searching = listed.where("answered IS NULL").select(
        F.lit("channel_search").alias("endpoint"), F.col("handle").alias("request_key"), F.lit(None).cast("string").alias("page_token"))

    def has(endpoint: str, filled: bool = False) -> Column:
        fits = (F.col("endpoint") == endpoint) & (F.col("filled") if filled else F.lit(True))
        return F.bool_or(fits).alias(f"{endpoint}_{'filled' if filled else 'good'}")

    channels = answered.where(F.col("endpoint").isin(*PER_CHANNEL)).groupBy(F.col("request_key").alias("channelid")).agg(
        *[has(endpoint) for endpoint in PER_CHANNEL], has("channels", True), has("popular_search", True))
    state = (listed.where("channelid IS NOT NULL").select("channelid").dropDuplicates().join(channels, "channelid", "left")
             .fillna(False).join(resume_video_crawl(responses), "channelid", "left"))

    def ask(endpoint: str, needed: Column, token: Column | None = None) -> Column:
        return F.when(needed, F.struct(F.lit(endpoint).alias("endpoint"), F.col("channelid").alias("request_key"),
                                       (F.lit(None) if token is None else token).cast("string").alias("page_token")))

    known = F.col("channels_filled")
    requests = F.array_compact(F.array(
        ask("channels", ~F.col("channels_good")),
        ask("popular_search", known & ~F.col("popular_search_good")),
        ask("popular_stats", known & F.col("popular_search_filled") & ~F.col("popular_stats_good")),
        ask("video_search", known & ~F.coalesce("complete", F.lit(False)), F.col("next_token"))))
    asking = state.select(F.explode(requests).alias("request")).select("request.*")
    counting = pending_stats_requests(responses).select(
        F.lit("video_stats").alias("endpoint"), F.col("videoid").alias("request_key"), F.lit(None).cast("string").alias("page_token"))
    return searching.unionByName(asking).unionByName(counting)


def crawl_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next requests after all landed responses."""
    return crawl_plan(read_table(spark, data_dir, "channel_handles"), read_table(spark, data_dir, "api_responses"),
                      run_folder(spark, "crawl_plan"))
