"""Round trips through the file formats the pipeline stores: headed CSV and day-partitioned Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlake.plans.load import popular_text_rows
from vidlake.plans.reports import video_table
from vidlake.schemas import POPULAR_HEADER, VIDEO_DETAILS
from vidlake.session import run_folder
from vidlake.sources.files import (read_csv, read_parquet_by_day, string_schema, write_parquet_by_day,
                                   write_single_csv)
from vidlake.sources.tables import read_table


def csv_round_trip(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write string rows as one headed CSV file and read them back as strings."""
    write_single_csv(rows, path, rows.columns)
    return read_csv(spark, path, string_schema(rows.columns))


def day_partition_round_trip(spark: SparkSession, videos: DataFrame, root: str) -> DataFrame:
    """Write videos under Year=/Month=/Day= folders and read the whole tree back."""
    write_parquet_by_day(videos, root, "publishdate")
    return read_parquet_by_day(spark, root, VIDEO_DETAILS)


def csv_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = popular_text_rows(read_table(spark, data_dir, "landed_csv")).select(*POPULAR_HEADER)
    return csv_round_trip(spark, rows, f"{run_folder(spark, 'csv_round_trip')}/popular")


def day_partition_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    videos = video_table(read_table(spark, data_dir, "landed_videos"))
    return day_partition_round_trip(spark, videos,
                                    f"{run_folder(spark, 'day_partition_round_trip')}/videos")


# Reference SQL (DuckDB) for the Parquet round trip.
DAY_PARTITION_ROUND_TRIP_SQL = """
SELECT DISTINCT channelid, videoid, title, publishdate, viewcount,
  strftime(publishdate, '%Y') AS "Year", strftime(publishdate, '%m') AS "Month",
  strftime(publishdate, '%d') AS "Day"
FROM landed_videos
"""
