"""The whole daily run: responses to files, files to a lasting warehouse, warehouse to a report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.dates import trailing_months
from vidlake.operators.dedup import first_by
from vidlake.plans.chains import extract_all
from vidlake.plans.extract import WINDOW_END, WINDOW_START
from vidlake.plans.load import lasting_warehouse, typed_popular, video_table_rows
from vidlake.session import run_folder
from vidlake.sources.tables import read_table
from vidlake.sources.warehouse import loads_folder, refresh_together


def channel_report(channels: DataFrame, videos: DataFrame, popular: DataFrame, as_of: str | dt.date,
                   months: int = 12) -> DataFrame:
    """Each row of the channel table with what the other two tables know about its channel.

    ``recent_videos`` counts the ``months`` complete months before that of
    ``as_of``. The top video is the most viewed popular one, NULL views last,
    ties by smallest id. Both video tables shrink to a row per channel before
    they are joined.
    """
    first, end = (F.lit(day).cast("timestamp_ntz") for day in trailing_months(as_of, months))
    recent = (F.col("publishdate") >= first) & (F.col("publishdate") < end)
    loaded = videos.groupBy("channelid").agg(
        F.count(F.lit(1)).alias("loaded_videos"), F.count_if(recent).alias("recent_videos"),
        F.avg("viewcount").alias("avg_views"))
    ranked = popular.withColumn("unknown", F.col("viewcount").isNull()).withColumn("fewest", F.bitwise_not("viewcount"))
    top = first_by(ranked, ["channelid"], ["unknown", "fewest", "videoid", "title"], ["title", "viewcount"])
    joined = channels.join(loaded, "channelid", "left").join(
        top.withColumnsRenamed({"title": "top_title", "viewcount": "top_views"}), "channelid", "left")
    return joined.select("channelid", "channelname", "subscribercount", "videocount",
                         F.coalesce("loaded_videos", F.lit(0)).alias("loaded_videos"),
                         F.coalesce("recent_videos", F.lit(0)).alias("recent_videos"), "avg_views", "top_title", "top_views")


def daily_warehouse_run(spark: SparkSession, handles: DataFrame, responses: DataFrame, database: str,
                        start: str = WINDOW_START, end: str = WINDOW_END, as_of: str | dt.date = WINDOW_END) -> DataFrame:
    """Extract everything, replace the rows of ``database`` by it and report on its channels.

    The three tables change together once all new rows are written and
    checked: a run that fails, or finds nothing for one of them, leaves the
    old rows of all. A second run over the same responses changes nothing.
    """
    files = extract_all(spark, handles, responses, run_folder(spark, "daily_warehouse_run"), start, end)
    tables = {
        f"{database}.channel_details": files["channel_details"],
        f"{database}.video_details": video_table_rows(files["video_details"]),
        f"{database}.popular_video_details": typed_popular(files["popular_video_details"]).dropDuplicates(),
    }
    refresh_together(spark, tables, loads_folder(spark, database), min_rows=1)
    return channel_report(*map(spark.table, tables), as_of)


def daily_warehouse_run_job(spark: SparkSession, data_dir: str, start: str = WINDOW_START, end: str = WINDOW_END,
                            as_of: str = WINDOW_END, database: str | None = None) -> DataFrame:
    """The daily run over the landed handles and responses; see :func:`daily_warehouse_run`."""
    return daily_warehouse_run(spark, read_table(spark, data_dir, "channel_handles"),
                               read_table(spark, data_dir, "api_responses"), lasting_warehouse(spark, data_dir, database),
                               start, end, as_of)
