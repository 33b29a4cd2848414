"""The extraction jobs: landed responses to the files the loads read.

* handles to a handle-to-id CSV file,
* ids from landed id files to a channel-statistics CSV file,
* windowed search results with view counts to day-partitioned Parquet,
* each channel's all-time most viewed videos to one CSV file.

Each job is one lazy plan from the response scan to the write. Bad
responses lose only their own rows: they are filtered out by the good
response test and show up in ``classify_responses``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.functions.dates import as_date, parse_iso_utc
from vidlake.functions.text import decode_entities
from vidlake.operators.dedup import first_by
from vidlake.operators.joins import salted_join
from vidlake.operators.ranking import top_n_per_group
from vidlake.plans.responses import (GOOD_CTE, ITEMS_CTE, count_sql, first_seen, first_video_stats,
                                     parse_channels, parse_video_stats, resolve_handles,
                                     search_items)
from vidlake.schemas import (CHANNEL_DETAILS, CHANNEL_DETAILS_HEADER, CHANNEL_IDS_HEADER,
                             POPULAR_HEADER, VIDEO_DETAILS)
from vidlake.session import run_folder
from vidlake.sources.files import (read_csv, read_parquet_by_day, write_parquet_by_day,
                                   write_single_csv)
from vidlake.sources.landed_csv import landed_files, parse_landed_csv
from vidlake.sources.tables import read_table

# The extraction window, both days whole, and the per-channel caps.
WINDOW_START = "2023-08-11"
WINDOW_END = "2024-08-10"
VIDEO_CAP = 5000
POPULAR_CAP = 50

CHANNEL_IDS_FILE = T.StructType([T.StructField("handle", T.StringType()),
                                 T.StructField("channelid", T.StringType())])
POPULAR_FILE = T.StructType([
    T.StructField("channelid", T.StringType()), T.StructField("videoid", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("viewcount", T.LongType()),
    T.StructField("publishdate", T.StringType())])


def extract_channel_ids(handles: DataFrame, responses: DataFrame) -> DataFrame:
    """Every distinct listed handle with its resolved channel id (NULL if unresolved)."""
    return resolve_handles(handles, responses)


def landed_channel_ids(id_files: DataFrame) -> DataFrame:
    """Handles and channel ids of landed handle-to-id files."""
    return parse_landed_csv(id_files, CHANNEL_IDS_HEADER, ["handle", "channelid"])


def extract_channels(channel_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Statistics of every distinct resolved id in ``channel_ids``, from its first good non-empty response."""
    ids = channel_ids.where(F.col("channelid").isNotNull()).select("channelid").dropDuplicates()
    stats = parse_channels(responses).withColumnRenamed("channelid", "_item_id")
    joined = ids.join(stats, ids["channelid"] == stats["request_key"])
    return joined.select("channelid", "channelname", "subscribercount", "videocount")


def window_bounds(start: str, end: str) -> tuple:
    """First second of ``start`` and last second of ``end`` as TIMESTAMP_NTZ literals."""
    lo = f"{as_date(start).isoformat()} 00:00:00"
    hi = f"{as_date(end).isoformat()} 23:59:59"
    return F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")


def extract_videos(channels: DataFrame, responses: DataFrame, start: str = WINDOW_START,
                   end: str = WINDOW_END, cap: int = VIDEO_CAP) -> DataFrame:
    """Unique, dated, decoded videos of the window with their first good view count.

    Items of watched channels are dated (offsets to UTC; missing or junk
    times drop out), kept inside the window, reduced to the first-seen item
    per video over all channels, given the view count of the video's first
    good stats response (videos without one drop out), cut to each
    channel's ``cap`` latest, and only then decoded, so the Python helper
    sees each kept title once.
    """
    watched = channels.select("channelid").dropDuplicates()
    asked = responses.where("endpoint = 'video_search'").select(F.col("request_key").alias("channelid"))
    items = salted_join(search_items(responses, ["video_search"]), watched, ["channelid"], "left_semi", keys_of=asked)
    lo, hi = window_bounds(start, end)
    dated = items.withColumn("publishdate", parse_iso_utc(F.col("published")))
    dated = dated.where((F.col("publishdate") >= lo) & (F.col("publishdate") <= hi))
    first = first_seen(dated, ["channelid", "title", "publishdate"])
    counted = first.join(first_video_stats(responses), "videoid")
    latest = top_n_per_group(counted, ["channelid"],
                             [F.col("publishdate").desc(), F.col("videoid").asc()], cap)
    return latest.select("channelid", "videoid", decode_entities(F.col("title")).alias("title"),
                         "publishdate", "viewcount")


def extract_popular(channels: DataFrame, responses: DataFrame, k: int = POPULAR_CAP) -> DataFrame:
    """Each watched channel's ``k`` most viewed videos of all time, titles still encoded.

    Detail rows of batched responses take the title of the first search
    item for the same channel and video; rows without one drop out.
    """
    watched = channels.select("channelid").dropDuplicates()
    hits = search_items(responses, ["popular_search"]).where(F.col("videoid").isNotNull())
    titles = first_by(hits, ["channelid", "videoid"], ["seq", "response_id", "pos"], ["title"])
    details = parse_video_stats(responses, ["popular_stats"]).withColumnRenamed("request_key", "channelid")
    # The title test is per (channel, video), so taking each pair's first
    # detail row before the join leaves the per-video first unchanged while
    # repeated fetches of one pair shrink to a row before they shuffle.
    per_pair = first_by(details, ["channelid", "videoid"], ["seq", "response_id", "pos"],
                        ["seq", "response_id", "pos", "viewcount", "published_text"])
    asked = responses.where("endpoint = 'popular_stats'").select(F.col("request_key").alias("channelid"))
    per_pair = salted_join(per_pair, watched, ["channelid"], "left_semi", keys_of=asked)
    titled = per_pair.join(titles, ["channelid", "videoid"])
    first = first_by(titled, ["videoid"], ["seq", "response_id", "pos"],
                     ["channelid", "title", "viewcount", "published_text"])
    top = top_n_per_group(first, ["channelid"],
                          [F.col("viewcount").desc_nulls_last(), F.col("videoid").asc()], k)
    return top.select("channelid", "videoid", "title", "viewcount",
                      F.col("published_text").alias("publishdate"))


# Jobs over a data folder: each writes its file to a fresh run folder and
# returns what reads back from it.

def write_channel_ids(spark: SparkSession, df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    write_single_csv(df.select("handle", "channelid"), path, CHANNEL_IDS_HEADER, single_file)
    return read_csv(spark, path, CHANNEL_IDS_FILE, CHANNEL_IDS_HEADER)


def write_channel_details(spark: SparkSession, df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    write_single_csv(df.select("channelid", "channelname", "subscribercount", "videocount"), path,
                     CHANNEL_DETAILS_HEADER, single_file)
    return read_csv(spark, path, CHANNEL_DETAILS, CHANNEL_DETAILS_HEADER)


def write_videos(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    write_parquet_by_day(df, root, "publishdate")
    return read_parquet_by_day(spark, root, VIDEO_DETAILS)


def write_popular(spark: SparkSession, df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    write_single_csv(df.select("channelid", "videoid", "title", "viewcount", "publishdate"), path,
                     POPULAR_HEADER, single_file)
    return read_csv(spark, path, POPULAR_FILE, POPULAR_HEADER)


def extract_channel_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = extract_channel_ids(read_table(spark, data_dir, "channel_handles"),
                             read_table(spark, data_dir, "api_responses"))
    return write_channel_ids(spark, df, f"{run_folder(spark, 'extract_channel_ids')}/channel_ids")


def extract_channels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    id_files = landed_files(read_table(spark, data_dir, "landed_csv"), "channel_ids")
    df = extract_channels(landed_channel_ids(id_files), read_table(spark, data_dir, "api_responses"))
    return write_channel_details(spark, df,
                                 f"{run_folder(spark, 'extract_channels')}/channel_details")


def extract_videos_job(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                       end: str = WINDOW_END) -> DataFrame:
    df = extract_videos(read_table(spark, data_dir, "channel_stats"),
                        read_table(spark, data_dir, "api_responses"), start, end)
    back = write_videos(spark, df, f"{run_folder(spark, 'extract_videos')}/video_details")
    return back.select("channelid", "videoid", "title", "publishdate", "viewcount")


def extract_popular_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = extract_popular(read_table(spark, data_dir, "channel_stats"),
                         read_table(spark, data_dir, "api_responses"))
    return write_popular(spark, df,
                         f"{run_folder(spark, 'extract_popular')}/popular_video_details")


# Reference SQL (DuckDB, landed tables as views under their names). The video
# extraction decodes titles and the channel extraction reads CSV text, which
# DuckDB cannot do; they are checked against direct Python computations.


EXTRACT_CHANNEL_IDS_SQL = f"""
WITH {GOOD_CTE},
h AS (SELECT DISTINCT handle FROM channel_handles),
s AS (
  SELECT request_key AS handle, json_extract_string(sb, '$.items[0].id.channelId') AS channelid,
         seq, response_id
  FROM good WHERE endpoint = 'channel_search'
),
f AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY handle ORDER BY seq, response_id) AS rn FROM s)
  WHERE rn = 1
)
SELECT h.handle, f.channelid FROM h LEFT JOIN f ON h.handle = f.handle
"""

EXTRACT_POPULAR_SQL = f"""
WITH {ITEMS_CTE},
ps AS (
  SELECT request_key AS channelid, item->>'$.id.videoId' AS videoid, item->>'$.snippet.title' AS title,
         seq, response_id, pos
  FROM items WHERE endpoint = 'popular_search' AND item->>'$.id.videoId' IS NOT NULL
),
t AS (
  SELECT channelid, videoid, title FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY channelid, videoid ORDER BY seq, response_id, pos) AS rn
    FROM ps) WHERE rn = 1
),
d AS (
  SELECT request_key AS channelid, COALESCE(item->>'$.id', request_key) AS videoid,
         {count_sql("(item->>'$.statistics.viewCount')")} AS viewcount,
         item->>'$.snippet.publishedAt' AS publishdate, seq, response_id, pos
  FROM items
  WHERE endpoint = 'popular_stats' AND request_key IN (SELECT channelid FROM channel_stats)
),
k AS (SELECT d.*, t.title FROM d JOIN t ON d.channelid = t.channelid AND d.videoid = t.videoid),
f AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY videoid ORDER BY seq, response_id, pos) AS rn FROM k)
  WHERE rn = 1
),
top AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY channelid ORDER BY viewcount DESC NULLS LAST, videoid) AS r2
  FROM f
)
SELECT channelid, videoid, title, viewcount, publishdate FROM top WHERE r2 <= {POPULAR_CAP}
"""
