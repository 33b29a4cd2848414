"""The daily runs: the extraction chain, the load chain, and responses to a report.

Stages talk only through the files they write, as separate scheduled jobs
would: the id file feeds the channel extraction, whose statistics file
names the channels whose videos and popular videos are extracted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.plans.extract import (WINDOW_END, WINDOW_START, extract_channel_ids, extract_channels, extract_popular,
                                   extract_videos, write_channel_details, write_channel_ids,
                                   write_popular, write_videos)
from vidlake.plans.load import fresh_warehouse, load_channels, load_popular, load_videos
from vidlake.plans.reports import monthly_change
from vidlake.schemas import VIDEO_COLUMNS
from vidlake.session import run_folder
from vidlake.sources.tables import read_table


def _summary(name: str, path: str, df: DataFrame) -> DataFrame:
    return df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("stage"), F.lit(path).alias("path"), "rows")


def extract_all(spark: SparkSession, handles: DataFrame, responses: DataFrame, folder: str,
                start: str = WINDOW_START, end: str = WINDOW_END) -> dict[str, DataFrame]:
    """Run the four extraction stages under ``folder``; what reads back from each one's files, by name.

    Every stage reads what the one before wrote. Each output is as many files
    as tasks wrote it.
    """
    ids = write_channel_ids(spark, extract_channel_ids(handles, responses), f"{folder}/channel_ids", False)
    channels = write_channel_details(spark, extract_channels(ids, responses), f"{folder}/channel_details", False)
    videos = write_videos(spark, extract_videos(channels, responses, start, end), f"{folder}/video_details")
    popular = write_popular(spark, extract_popular(channels, responses), f"{folder}/popular_video_details", False)
    return {"channel_ids": ids, "channel_details": channels, "video_details": videos, "popular_video_details": popular}


def extraction_chain(spark: SparkSession, handles: DataFrame, responses: DataFrame,
                     folder: str) -> DataFrame:
    """Run the four extraction stages under ``folder``; one summary row per written output."""
    outputs = extract_all(spark, handles, responses, folder)
    return reduce(DataFrame.unionByName, [_summary(name, f"{folder}/{name}", df) for name, df in outputs.items()])


def load_chain(spark: SparkSession, landed_csv: DataFrame, landed_videos: DataFrame,
               database: str, staging_root: str) -> DataFrame:
    """Refresh the channel, video and popular tables in turn; one row count per table."""
    channels = load_channels(spark, landed_csv, f"{database}.channel_details", staging_root)
    videos = load_videos(spark, landed_videos, f"{database}.video_details", staging_root)
    popular = load_popular(spark, landed_csv, f"{database}.popular_video_details", staging_root)
    return (_summary("channel_details", f"{database}.channel_details", channels)
            .unionByName(_summary("video_details", f"{database}.video_details", videos))
            .unionByName(_summary("popular_video_details", f"{database}.popular_video_details",
                                  popular)))


def extraction_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction_chain(spark, read_table(spark, data_dir, "channel_handles"),
                            read_table(spark, data_dir, "api_responses"),
                            run_folder(spark, "extraction_chain"))


def load_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    database, folder = fresh_warehouse(spark, "load_chain")
    return load_chain(spark, read_table(spark, data_dir, "landed_csv"),
                      read_table(spark, data_dir, "landed_videos"), database, f"{folder}/staging")


def responses_to_monthly_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract windowed videos, store them by day, load the video table, report monthly change."""
    channels = read_table(spark, data_dir, "channel_stats")
    responses = read_table(spark, data_dir, "api_responses")
    database, folder = fresh_warehouse(spark, "responses_to_monthly_change")
    stored = write_videos(spark, extract_videos(channels, responses), f"{folder}/video_details")
    table = load_videos(spark, stored.select(*VIDEO_COLUMNS), f"{database}.video_details",
                        f"{folder}/staging")
    return monthly_change(table, channels)
