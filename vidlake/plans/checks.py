"""Checks of the documented keys: orphan videos and repeated primary keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators.joins import salted_join
from vidlake.plans.load import popular_table
from vidlake.plans.reports import video_table
from vidlake.sources.tables import read_table


def orphan_videos(landed_videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct (channel id, video id) of videos whose channel id is not in the channel table.

    Rows are counted per pair before the anti join, so the join moves one
    row per video rather than every landed copy.
    """
    counts = landed_videos.groupBy("channelid", "videoid").agg(F.count(F.lit(1)).alias("row_count"))
    known = channels.select("channelid").dropDuplicates()
    return salted_join(counts, known, ["channelid"], "left_anti", keys_of=landed_videos).select(
        "channelid", "videoid", "row_count")


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-NULL values of ``key`` used by two or more rows, with their row counts."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") >= 2).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
        "row_count")


def key_violations(channels: DataFrame, videos: DataFrame, popular: DataFrame) -> DataFrame:
    """Every primary-key value used by more than one row, per warehouse table."""
    return (repeated_keys(channels, "channelid", "channel_details")
            .unionByName(repeated_keys(videos, "videoid", "video_details"))
            .unionByName(repeated_keys(popular, "videoid", "popular_video_details")))


def orphan_videos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_videos(read_table(spark, data_dir, "landed_videos"),
                         read_table(spark, data_dir, "channel_stats"))


def key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_violations(read_table(spark, data_dir, "channel_stats"),
                          video_table(read_table(spark, data_dir, "landed_videos")),
                          popular_table(read_table(spark, data_dir, "landed_csv")))


# Reference SQL (DuckDB, landed tables as views under their names).
ORPHAN_VIDEOS_SQL = """
SELECT channelid, videoid, COUNT(*) AS row_count FROM landed_videos l
WHERE NOT EXISTS (SELECT 1 FROM channel_stats c WHERE c.channelid = l.channelid)
GROUP BY channelid, videoid
"""
