"""The reporting queries over the channel and video tables.

``channels`` has the channel table's columns (channelid, channelname,
subscribercount, videocount); ``videos`` the video table's (channelid,
videoid, title, publishdate, viewcount); ``popular`` the popular table's.
Joins to channels are inner: orphan videos and idle channels drop out, and a
channel id listed twice counts its videos twice, as a plain SQL join does.

Facts are aggregated per channel id before they meet the channel table, so
the join sees one row per channel and month rather than one per video, and a
channel holding a large share of all videos is combined on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.dates import as_date, month_label, month_start, months_between, trailing_months
from vidlake.operators.dedup import distinct_rows
from vidlake.operators.joins import salted_join
from vidlake.operators.ranking import top_n_per_group
from vidlake.operators.windows import percent_change, with_previous
from vidlake.plans.load import popular_table
from vidlake.schemas import VIDEO_COLUMNS
from vidlake.sources.tables import read_table

# Reporting range of the dashboard and as-of date of the trailing reports in the
# ``_job`` forms; the trailing reports themselves run as of today unless told.
REPORT_START = "2023-08-11"
REPORT_END = "2024-08-10"
AS_OF = "2024-08-10"


def _ts(day: dt.date, end_of_day: bool = False) -> Column:
    """A TIMESTAMP_NTZ literal; built from text so no time zone takes part."""
    text = f"{day.isoformat()} {'23:59:59' if end_of_day else '00:00:00'}"
    return F.lit(text).cast("timestamp_ntz")


def video_table(landed_videos: DataFrame) -> DataFrame:
    """The video table as loaded: distinct rows of the landed video columns."""
    return distinct_rows(landed_videos, VIDEO_COLUMNS)


def in_range(videos: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Videos published in [lo, hi), compared on the bare column so Parquet can skip."""
    ts = F.col("publishdate")
    return videos.where((ts >= _ts(lo)) & (ts < _ts(hi)))


def subscriber_counts(channels: DataFrame) -> DataFrame:
    """Subscribers of every channel row, unfiltered and undeduplicated."""
    return channels.select("channelname", "subscribercount")


def videos_published(channels: DataFrame) -> DataFrame:
    """The lifetime video count the API reports for every channel row."""
    return channels.select("channelname", "videocount")


def top_videos(popular: DataFrame, channels: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed distinct (channel name, title, views, time) rows.

    Ties break on the remaining columns, NULLs last, so the same rows come
    back under any partitioning. The sort runs as a per-partition top-n
    followed by one small merge.
    """
    slim = popular.select("channelid", "title", "viewcount", "publishdate").dropDuplicates()
    pairs = salted_join(slim, channels.select("channelid", "channelname"), ["channelid"], keys_of=popular)
    rows = pairs.select("channelname", "title", "viewcount", "publishdate").dropDuplicates()
    return rows.orderBy(F.col("viewcount").desc_nulls_last(), F.col("channelname").asc_nulls_last(),
                        F.col("title").asc_nulls_last(), F.col("publishdate").asc_nulls_last()).limit(n)


def avg_views(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Mean views per video for each channel name (namesakes merge), highest first."""
    per_channel = videos.groupBy("channelid").agg(
        F.sum(F.col("viewcount").cast("decimal(28,0)")).alias("_views"), F.count("viewcount").alias("_counted"))
    pairs = per_channel.join(channels.select("channelid", "channelname"), "channelid")
    out = pairs.groupBy("channelname").agg(
        F.try_divide(F.sum("_views").cast("double"), F.sum("_counted")).alias("avg_views_per_video"))
    return out.orderBy(F.col("avg_views_per_video").desc_nulls_last())


def monthly_dashboard(videos: DataFrame, channels: DataFrame, start: str = REPORT_START,
                      end: str = REPORT_END, measure: str = "videos") -> DataFrame:
    """One row per channel name, one column per calendar month, newest first.

    Videos count from ``start`` 00:00:00 through ``end`` 00:00:00 inclusive,
    as a BETWEEN on date literals reads. ``measure`` is ``videos`` (videos
    with an id) or ``views`` (sum of views). Empty cells are 0; a sum too
    large for a BIGINT is NULL.
    """
    lo, hi = as_date(start), as_date(end)
    ts = F.col("publishdate")
    kept = videos.where((ts >= _ts(lo)) & (ts <= _ts(hi)))
    value = F.count("videoid") if measure == "videos" else F.sum(F.col("viewcount").cast("decimal(19,0)"))
    facts = kept.groupBy("channelid", month_start(ts).alias("month")).agg(value.alias("_value"))
    pairs = facts.join(channels.select("channelid", "channelname"), "channelid")
    months = months_between(lo, hi)
    cells = [F.coalesce(F.sum(F.when(F.col("month") == F.lit(m), F.col("_value"))),
                        F.lit(0)).try_cast("bigint").alias(month_label(m)) for m in months]
    return pairs.groupBy("channelname").agg(*cells).orderBy(F.col("channelname").asc_nulls_last())


def channel_month_counts(videos: DataFrame) -> DataFrame:
    """Videos and views per channel id and calendar month; empty months are absent.

    ``views`` is NULL if no view count is known or the sum is too large for a BIGINT.
    """
    return videos.groupBy("channelid", month_start(F.col("publishdate")).alias("month")).agg(
        F.count(F.lit(1)).alias("videocount"), F.sum(F.col("viewcount").cast("decimal(19,0)")).try_cast("bigint").alias("views"))


def monthly_change(videos: DataFrame, channels: DataFrame, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """Videos per channel and month with the change from its previous active month.

    Optional ``start`` / ``end`` restrict publish times to [start, end).
    Months without videos are skipped, so the previous month is the latest
    earlier month that has videos.
    """
    if start is not None and end is not None:
        videos = in_range(videos, as_date(start), as_date(end))
    counts = videos.groupBy("channelid", month_start(F.col("publishdate")).alias("month")).agg(
        F.count(F.lit(1)).alias("videocount"))
    ranked = with_previous(counts, "channelid", "month", "videocount", "_previous")
    changed = ranked.withColumn("percentchange", percent_change(F.col("videocount"), F.col("_previous")))
    out = changed.join(channels.select("channelid", "channelname"), "channelid")
    return (out.select("channelname", "month", "videocount", "percentchange")
            .orderBy(F.col("channelname").asc_nulls_last(), F.col("month").asc_nulls_last()))


def monthly_change_trailing_year(videos: DataFrame, channels: DataFrame, as_of: str | dt.date | None = None,
                                 months: int = 12) -> DataFrame:
    """Monthly change over the ``months`` complete months before ``as_of``'s month."""
    lo, hi = trailing_months(as_of or dt.date.today(), months)
    return monthly_change(videos, channels, lo.isoformat(), hi.isoformat())


def consistent_channels(videos: DataFrame, channels: DataFrame, as_of: str | dt.date | None = None,
                        months: int = 12) -> DataFrame:
    """Names of channel rows whose id has a video in each of the last ``months`` complete months."""
    lo, hi = trailing_months(as_of or dt.date.today(), months)
    active = (in_range(videos, lo, hi)
              .select("channelid", month_start(F.col("publishdate")).alias("month")).dropDuplicates())
    steady = active.groupBy("channelid").agg(F.count(F.lit(1)).alias("_months")).where(
        F.col("_months") == months)
    out = steady.join(channels.select("channelid", "channelname"), "channelid")
    return out.select("channelname").orderBy(F.col("channelname").asc_nulls_last())


def view_outliers(videos: DataFrame, channels: DataFrame, k: float = 2.0) -> DataFrame:
    """Distinct videos with views above the global mean plus ``k`` sample deviations.

    The threshold covers every video, orphans included, and is planned as a
    scalar subquery: one small aggregate, no join.
    """
    threshold = videos.agg(F.avg("viewcount") + F.lit(k) * F.stddev_samp("viewcount")).scalar()
    high = videos.where(F.col("viewcount") > threshold).select("channelid", "title", "viewcount")
    out = salted_join(high.dropDuplicates(), channels.select("channelid", "channelname"), ["channelid"], keys_of=videos)
    return (out.select("channelname", "title", "viewcount").dropDuplicates()
            .orderBy(F.col("viewcount").desc_nulls_last()))


def channel_view_outliers(videos: DataFrame, channels: DataFrame, as_of: str | dt.date | None = None,
                          months: int = 12, k: float = 2.0) -> DataFrame:
    """Per channel, videos of the trailing months above that channel's mean plus ``k`` deviations.

    Thresholds are one aggregate row per channel id, joined back to the
    videos; a channel with fewer than two counted videos has none.
    """
    lo, hi = trailing_months(as_of or dt.date.today(), months)
    # Rows without views or channel can neither set nor pass a limit; dropping
    # them on both branches keeps the branches identical, so the video table
    # is computed once and its exchange reused.
    recent = in_range(videos, lo, hi).where(
        F.col("viewcount").isNotNull() & F.col("channelid").isNotNull())
    limits = recent.groupBy("channelid").agg(
        (F.avg("viewcount") + F.lit(k) * F.stddev_samp("viewcount")).alias("_limit"))
    # The small per-channel sides meet first; the videos then take part in
    # one salted join, so a channel holding a third of them is spread over
    # several tasks.
    named = limits.join(channels.select("channelid", "channelname"), "channelid")
    out = salted_join(recent, named, ["channelid"], keys_of=videos).where(F.col("viewcount") > F.col("_limit"))
    return (out.select("channelname", "title", "viewcount").dropDuplicates()
            .orderBy(F.col("viewcount").desc_nulls_last()))


def top_videos_per_channel(videos: DataFrame, k: int = 50) -> DataFrame:
    """Each channel's ``k`` most viewed videos, ranked from 1, NULL views last."""
    order = [F.col("viewcount").desc_nulls_last(), F.col("videoid").asc_nulls_last(),
             F.col("title").asc_nulls_last(), F.col("publishdate").asc_nulls_last()]
    ranked = top_n_per_group(videos, ["channelid"], order, k)
    return ranked.select("channelid", F.col("rank").cast("int"), "videoid", "title", "viewcount",
                         "publishdate")


def latest_videos_per_channel(videos: DataFrame, n: int = 5000) -> DataFrame:
    """Each channel's ``n`` most recently published videos, ranked newest first."""
    order = [F.col("publishdate").desc_nulls_last(), F.col("videoid").asc_nulls_last(),
             F.col("viewcount").asc_nulls_last(), F.col("title").asc_nulls_last()]
    ranked = top_n_per_group(videos, ["channelid"], order, n)
    return ranked.select("channelid", F.col("rank").cast("int"), "videoid", "title", "publishdate",
                         "viewcount")


def channel_lookup(channels: DataFrame) -> DataFrame:
    """One channel id per non-NULL channel name; namesakes resolve to their smallest id."""
    return (channels.where(F.col("channelname").isNotNull())
            .groupBy("channelname").agg(F.min("channelid").alias("channelid")))


# Jobs over a data folder of landed tables.

def _videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_table(read_table(spark, data_dir, "landed_videos"))


def _channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channel_stats")


def subscriber_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriber_counts(_channels(spark, data_dir))


def videos_published_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return videos_published(_channels(spark, data_dir))


def top_videos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_videos(popular_table(read_table(spark, data_dir, "landed_csv")),
                      _channels(spark, data_dir))


def avg_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_views(_videos(spark, data_dir), _channels(spark, data_dir))


def monthly_dashboard_job(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                          end: str = REPORT_END) -> DataFrame:
    return monthly_dashboard(_videos(spark, data_dir), _channels(spark, data_dir), start, end)


def monthly_views_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_dashboard(_videos(spark, data_dir), _channels(spark, data_dir), measure="views")


def monthly_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_change(_videos(spark, data_dir), _channels(spark, data_dir))


def monthly_change_trailing_year_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return monthly_change_trailing_year(_videos(spark, data_dir), _channels(spark, data_dir), as_of)


def consistent_channels_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return consistent_channels(_videos(spark, data_dir), _channels(spark, data_dir), as_of)


def view_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_outliers(_videos(spark, data_dir), _channels(spark, data_dir))


def channel_view_outliers_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return channel_view_outliers(_videos(spark, data_dir), _channels(spark, data_dir), as_of)


def channel_month_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_month_counts(_videos(spark, data_dir))


def top_videos_per_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_videos_per_channel(_videos(spark, data_dir))


def latest_videos_per_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_videos_per_channel(_videos(spark, data_dir))


def channel_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_lookup(_channels(spark, data_dir))


# Reference SQL (DuckDB, landed tables as views under their names) stating
# what each report returns, for tests.

_V = ("v AS (SELECT DISTINCT channelid, videoid, title, publishdate, viewcount "
      "FROM landed_videos)")

SUBSCRIBER_COUNTS_SQL = "SELECT channelname, subscribercount FROM channel_stats"

VIDEOS_PUBLISHED_SQL = "SELECT channelname, videocount FROM channel_stats"

AVG_VIEWS_SQL = f"""
WITH {_V}
SELECT c.channelname, CAST(AVG(v.viewcount) AS DOUBLE) AS avg_views_per_video
FROM v JOIN channel_stats c ON v.channelid = c.channelid
GROUP BY c.channelname
ORDER BY avg_views_per_video DESC
"""


def _dashboard_sql(cell: str) -> str:
    cols = ",\n  ".join(
        cell.format(m=m.strftime("%Y-%m"), label=month_label(m))
        for m in months_between(REPORT_START, REPORT_END))
    return f"""
WITH {_V},
p AS (
  SELECT c.channelname, strftime(v.publishdate, '%Y-%m') AS m, v.videoid, v.viewcount
  FROM v JOIN channel_stats c ON v.channelid = c.channelid
  WHERE v.publishdate BETWEEN TIMESTAMP '{REPORT_START} 00:00:00' AND TIMESTAMP '{REPORT_END} 00:00:00'
)
SELECT channelname,
  {cols}
FROM p GROUP BY channelname ORDER BY channelname
"""


MONTHLY_DASHBOARD_SQL = _dashboard_sql(
    "COUNT(videoid) FILTER (WHERE m = '{m}') AS \"{label}\"")

MONTHLY_VIEWS_DASHBOARD_SQL = _dashboard_sql(
    "CAST(COALESCE(SUM(viewcount) FILTER (WHERE m = '{m}'), 0) AS BIGINT) AS \"{label}\"")


def _monthly_change_sql(where: str) -> str:
    return f"""
WITH {_V},
m AS (
  SELECT channelid, CAST(date_trunc('month', publishdate) AS DATE) AS month, COUNT(*) AS videocount
  FROM v {where} GROUP BY 1, 2
),
r AS (
  SELECT *, LAG(videocount) OVER (PARTITION BY channelid ORDER BY month) AS prev FROM m
)
SELECT c.channelname, r.month, r.videocount,
  CASE WHEN r.prev IS NULL OR r.prev = 0 THEN NULL
       ELSE (r.videocount - r.prev) * CAST(100.0 AS DOUBLE) / r.prev END AS percentchange
FROM r JOIN channel_stats c ON r.channelid = c.channelid
ORDER BY c.channelname, r.month
"""


MONTHLY_CHANGE_SQL = _monthly_change_sql("")

MONTHLY_CHANGE_TRAILING_YEAR_SQL = _monthly_change_sql(
    "WHERE publishdate >= TIMESTAMP '2023-08-01 00:00:00' AND publishdate < TIMESTAMP '2024-08-01 00:00:00'")

CONSISTENT_CHANNELS_SQL = f"""
WITH {_V},
m AS (
  SELECT DISTINCT channelid, date_trunc('month', publishdate) AS month FROM v
  WHERE publishdate >= TIMESTAMP '2023-08-01 00:00:00' AND publishdate < TIMESTAMP '2024-08-01 00:00:00'
),
q AS (SELECT channelid FROM m GROUP BY channelid HAVING COUNT(*) = 12)
SELECT c.channelname FROM q JOIN channel_stats c ON q.channelid = c.channelid
ORDER BY c.channelname
"""

VIEW_OUTLIERS_SQL = f"""
WITH {_V}
SELECT DISTINCT c.channelname, v.title, v.viewcount
FROM v JOIN channel_stats c ON v.channelid = c.channelid
WHERE v.viewcount > (SELECT AVG(viewcount) + 2 * STDDEV_SAMP(viewcount) FROM v)
ORDER BY v.viewcount DESC
"""

CHANNEL_VIEW_OUTLIERS_SQL = """
WITH v AS (
  SELECT DISTINCT channelid, videoid, title, publishdate, viewcount FROM landed_videos
  WHERE publishdate >= TIMESTAMP '2023-08-01 00:00:00' AND publishdate < TIMESTAMP '2024-08-01 00:00:00'
),
t AS (SELECT channelid, AVG(viewcount) + 2 * STDDEV_SAMP(viewcount) AS lim FROM v GROUP BY channelid)
SELECT DISTINCT c.channelname, v.title, v.viewcount
FROM v JOIN t ON v.channelid = t.channelid JOIN channel_stats c ON v.channelid = c.channelid
WHERE v.viewcount > t.lim
ORDER BY v.viewcount DESC
"""

CHANNEL_MONTH_COUNTS_SQL = f"""
WITH {_V}
SELECT channelid, CAST(date_trunc('month', publishdate) AS DATE) AS month,
  COUNT(*) AS videocount, CAST(SUM(viewcount) AS BIGINT) AS views
FROM v GROUP BY 1, 2
"""

TOP_VIDEOS_PER_CHANNEL_SQL = f"""
WITH {_V},
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY channelid
    ORDER BY viewcount DESC NULLS LAST, videoid, title, publishdate) AS rn
  FROM v
)
SELECT channelid, CAST(rn AS INTEGER) AS rank, videoid, title, viewcount, publishdate
FROM r WHERE rn <= 50
"""

LATEST_VIDEOS_PER_CHANNEL_SQL = f"""
WITH {_V},
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY channelid
    ORDER BY publishdate DESC, videoid, viewcount NULLS LAST, title) AS rn
  FROM v
)
SELECT channelid, CAST(rn AS INTEGER) AS rank, videoid, title, publishdate, viewcount
FROM r WHERE rn <= 5000
"""

CHANNEL_LOOKUP_SQL = """
SELECT channelname, MIN(channelid) AS channelid FROM channel_stats
WHERE channelname IS NOT NULL GROUP BY channelname
"""
