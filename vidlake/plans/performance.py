"""How well videos do: by the words of their titles, by age, and next to their channel's other videos.

``videos`` holds landed video rows, repeats included; ``channels`` the channel
table. A channel with a large share of all videos is combined on the map side
or cut into days, so no task holds all its videos.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.functions.dates import as_date
from vidlake.operators.dedup import distinct_rows, first_by
from vidlake.operators.joins import salted_join
from vidlake.operators.order import group_medians, numbered
from vidlake.operators.ranking import top_n_per_group
from vidlake.plans.reports import AS_OF
from vidlake.schemas import VIDEO_COLUMNS
from vidlake.session import run_folder
from vidlake.sources.tables import read_table

# A letter or decimal digit of any script, then letters, combining marks and digits.
TERM = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"
BEFORE = 9  # earlier videos that a video is compared with
PEERS = 25  # channels on either side that a channel is compared with


def title_term_views(videos: DataFrame) -> DataFrame:
    """Per title word: videos and channels that use it, and its ``lift`` on views.

    A lift of 1.5 means about half as many views again as the channels' usual
    (the mean of ``ln(1 + views)``). Words are lower-cased and count once per
    title. Rows without a title, a channel or a view count of 0 or more take
    no part.

    Words are first summed up per channel, so a word in every title shrinks to
    a row per channel before it is shuffled, and its channels are counted
    exactly without a set of them.
    """
    counted = distinct_rows(videos, VIDEO_COLUMNS).where("title IS NOT NULL AND channelid IS NOT NULL AND viewcount >= 0")
    counted = counted.select("channelid", "title", F.log1p("viewcount").alias("_log"))
    usual = counted.groupBy("channelid").agg(F.avg("_log").alias("_usual"))
    words = F.transform(F.regexp_extract_all("title", F.lit(TERM), F.lit(0)), F.lower)
    per_channel = counted.select("channelid", "_log", F.explode(F.array_distinct(words)).alias("term")).groupBy(
        "channelid", "term").agg(F.count(F.lit(1)).alias("_videos"), F.sum("_log").alias("_logs"))
    gains = salted_join(per_channel, usual, ["channelid"], keys_of=videos).withColumn(
        "_gain", F.col("_logs") - F.col("_videos") * F.col("_usual"))
    return gains.groupBy("term").agg(
        F.sum("_videos").alias("videos"), F.count(F.lit(1)).alias("channels"),
        F.exp(F.sum("_gain") / F.sum("_videos")).alias("lift"))


def views_by_video_age(videos: DataFrame, channels: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Videos and mean views per channel and age in whole months on the day ``as_of`` (today unless told).

    Later videos are left out. Orphan videos drop out too, and a channel with
    two names appears under each.
    """
    day = as_date(as_of or dt.date.today())
    published = F.col("publishdate")
    months = (F.lit(day.year * 12 + day.month) - F.year(published) * 12 - F.month(published)
              - F.when(F.dayofmonth(published) > day.day, 1).otherwise(0))
    after = F.lit(f"{day + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
    ages = distinct_rows(videos, VIDEO_COLUMNS).where(published < after).groupBy(
        "channelid", months.cast("int").alias("age_months")).agg(
        F.count(F.lit(1)).alias("videos"), F.avg("viewcount").alias("avg_views"))
    names = distinct_rows(channels, ["channelid", "channelname"])
    return ages.join(names, "channelid").select("channelid", "channelname", "age_months", "videos", "avg_views")


def with_values_before(rows: DataFrame, key: str, time: str, tie: str, value: str, n: int, name: str) -> DataFrame:
    """Add ``name``: the non-NULL ``value`` of the ``n`` rows just before each row of its ``key``.

    Rows are ordered by ``time``, then ``tie``, which together differ within a
    key. Each day of a key is a group of its own; the last ``n`` rows before
    it join it as guests, so a large key spreads over as many tasks as it has days.
    """
    order = [time, tie]
    daily = rows.withColumn("_day", F.to_date(time))
    last = top_n_per_group(daily.select(key, "_day", *order, value), [key, "_day"], [F.col(c).desc() for c in order], n)
    ends = last.groupBy(key, "_day").agg(F.collect_list(F.struct(*order, value)).alias("_end"))
    # Each earlier day has a row, so the last n days hold the last n rows.
    earlier = ends.withColumn("_ends", F.collect_list("_end").over(
        Window.partitionBy(key).orderBy("_day").rowsBetween(-n, -1)))
    latest = F.slice(F.sort_array(F.flatten("_ends"), asc=False), 1, n)
    guests = earlier.select(key, "_day", F.explode(latest).alias("_guest")).select(
        key, "_day", "_guest.*", F.lit(True).alias("_is_guest"))
    along = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(-n, -1)
    both = daily.withColumn("_is_guest", F.lit(False)).unionByName(guests, allowMissingColumns=True)
    return both.withColumn(name, F.collect_list(value).over(along)).where(~F.col("_is_guest")).drop("_day", "_is_guest")


def video_scorecard(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Each video's place by views among its channel's ten latest when it came out, and its views per subscriber.

    A video counts once, with its highest view count. ``place`` is 1 if none
    of the nine videos before it has more views; ``usual_views`` is their
    median. Later videos change neither. A channel listed with several names
    or subscriber counts repeats its videos; orphan videos drop out.
    """
    ranked = videos.select(*VIDEO_COLUMNS, F.col("viewcount").isNull().alias("_uncounted"),
                           F.bitwise_not("viewcount").alias("_fewer"), F.col("title").isNull().alias("_untitled"))
    once = first_by(ranked, ["videoid"], ["_uncounted", "_fewer", "publishdate", "channelid", "_untitled", "title"],
                    ["channelid", "title", "publishdate", "viewcount"])
    compared = with_values_before(once, "channelid", "publishdate", "videoid", "viewcount", BEFORE, "_before")
    more = F.size(F.filter("_before", lambda views: views > F.col("viewcount")))
    ordered, size = F.array_sort("_before"), F.size("_before")
    middle = [F.get(ordered, F.floor(at / 2).cast("int")).cast("double") for at in (size - 1, size)]
    scored = compared.select("channelid", "videoid", "title", "publishdate", "viewcount",
                             F.when(F.col("viewcount").isNotNull(), more + 1).alias("place"),
                             F.when(size > 0, (middle[0] + middle[1]) / 2).alias("usual_views"))
    listed = distinct_rows(channels, ["channelid", "channelname", "subscribercount"])
    return salted_join(scored, listed, ["channelid"], keys_of=videos).select(
        "channelid", "channelname", "subscribercount", "videoid", "title", "publishdate", "viewcount", "place", "usual_views",
        F.when(F.col("subscribercount") > 0, F.col("viewcount") / F.col("subscribercount")).alias("views_per_subscriber"))


def peer_benchmark(videos: DataFrame, channels: DataFrame, folder: str, peers: int = PEERS) -> DataFrame:
    """Each channel's median views next to those of the channels closest to it in subscribers.

    Channels are ordered by subscribers (the highest count listed), then id;
    the ``peers`` before and after a channel are its peers. ``better_than`` is
    the share of them with lower median views. Channels without counted views
    or with a hidden (0) or missing subscriber count take no part. ``folder``
    is a new shared folder for the ordered channels.
    """
    usual = group_medians(distinct_rows(videos, VIDEO_COLUMNS), "channelid", "viewcount", "usual_views")
    sizes = channels.groupBy("channelid").agg(F.max("subscribercount").alias("subscribers")).where("subscribers > 0")
    ranked = numbered(sizes.join(usual, "channelid"), ["subscribers", "channelid"], "_place", folder)
    # Stretches of the order are compared apart; channels near an end also go to the next stretch as guests.
    width = 40 * peers
    home, *near = (F.floor((F.col("_place") + shift) / width) for shift in (0, -peers, peers))
    spread = ranked.withColumn("_home", home).withColumn("_stretch", F.explode(F.array_distinct(F.array(home, *near))))
    along = Window.partitionBy("_stretch").orderBy("_place")
    around = F.concat(F.collect_list("usual_views").over(along.rowsBetween(-peers, -1)),
                      F.collect_list("usual_views").over(along.rowsBetween(1, peers)))
    compared = spread.withColumn("_peers", F.array_sort(around)).where("_stretch = _home")
    count = F.size("_peers")
    middle = [F.get("_peers", F.floor(at / 2).cast("int")) for at in (count - 1, count)]
    lower = F.size(F.filter("_peers", lambda views: views < F.col("usual_views")))
    return compared.select("channelid", "subscribers", "usual_views",
                           F.when(count > 0, (middle[0] + middle[1]) / 2).alias("peer_views"),
                           F.when(count > 0, lower / count).alias("better_than"))


# Jobs over a data folder of landed tables.

def title_term_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_term_views(read_table(spark, data_dir, "landed_videos"))


def views_by_video_age_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return views_by_video_age(read_table(spark, data_dir, "landed_videos"), read_table(spark, data_dir, "channel_stats"), as_of)


def video_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_scorecard(read_table(spark, data_dir, "landed_videos"), read_table(spark, data_dir, "channel_stats"))


def peer_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peer_benchmark(read_table(spark, data_dir, "landed_videos"), read_table(spark, data_dir, "channel_stats"),
                          run_folder(spark, "peer_benchmark"))


# Reference SQL (DuckDB, landed tables as views under their names), for tests.

TITLE_TERM_VIEWS_SQL = r"""
WITH v AS (
  SELECT DISTINCT channelid, videoid, title, publishdate, viewcount FROM landed_videos
  WHERE title IS NOT NULL AND viewcount >= 0
),
g AS (
  SELECT channelid, title, ln(1 + viewcount) - avg(ln(1 + viewcount)) OVER (PARTITION BY channelid) AS gain FROM v
),
t AS (
  SELECT channelid, gain, unnest(list_distinct(list_transform(
    regexp_extract_all(title, '[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*'), lambda w: lower(w)))) AS term
  FROM g
)
SELECT term, count(*) AS videos, count(DISTINCT channelid) AS channels, exp(avg(gain)) AS lift FROM t GROUP BY term
"""

VIEWS_BY_VIDEO_AGE_SQL = """
WITH v AS (
  SELECT DISTINCT channelid, videoid, title, publishdate, viewcount FROM landed_videos
  WHERE publishdate < TIMESTAMP '2024-08-11 00:00:00'
),
a AS (
  SELECT channelid, viewcount, CAST(date_diff('month', publishdate, TIMESTAMP '2024-08-10 00:00:00')
    - CASE WHEN day(publishdate) > 10 THEN 1 ELSE 0 END AS INTEGER) AS age_months
  FROM v
)
SELECT channelid, channelname, age_months, count(*) AS videos, avg(viewcount) AS avg_views
FROM a JOIN (SELECT DISTINCT channelid, channelname FROM channel_stats) USING (channelid)
GROUP BY channelid, channelname, age_months
"""

VIDEO_SCORECARD_SQL = """
WITH v AS (
  SELECT * FROM landed_videos QUALIFY row_number() OVER (PARTITION BY videoid
    ORDER BY viewcount DESC NULLS LAST, publishdate, channelid, title NULLS LAST) = 1
),
b AS (
  SELECT *, coalesce(list(viewcount) OVER (PARTITION BY channelid ORDER BY publishdate, videoid
    ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING), []) AS earlier
  FROM v
)
SELECT channelid, channelname, subscribercount, videoid, title, publishdate, viewcount,
  CASE WHEN viewcount IS NOT NULL
    THEN CAST(1 + len(list_filter(earlier, lambda e: e > viewcount)) AS INTEGER) END AS place,
  CAST(list_median(list_filter(earlier, lambda e: e IS NOT NULL)) AS DOUBLE) AS usual_views,
  CASE WHEN subscribercount > 0 THEN viewcount / subscribercount END AS views_per_subscriber
FROM b JOIN (SELECT DISTINCT channelid, channelname, subscribercount FROM channel_stats) USING (channelid)
"""

PEER_BENCHMARK_SQL = """
WITH v AS (SELECT DISTINCT channelid, videoid, title, publishdate, viewcount FROM landed_videos),
u AS (SELECT channelid, CAST(median(viewcount) AS DOUBLE) AS usual_views FROM v GROUP BY channelid),
s AS (SELECT channelid, max(subscribercount) AS subscribers FROM channel_stats GROUP BY channelid),
r AS (
  SELECT *, row_number() OVER (ORDER BY subscribers, channelid) AS place
  FROM u JOIN s USING (channelid) WHERE subscribers > 0 AND usual_views IS NOT NULL
)
SELECT a.channelid, a.subscribers, a.usual_views, median(b.usual_views) AS peer_views,
  avg(CASE WHEN b.usual_views < a.usual_views THEN 1.0 WHEN b.usual_views IS NOT NULL THEN 0.0 END) AS better_than
FROM r a LEFT JOIN r b ON b.place BETWEEN a.place - 25 AND a.place + 25 AND b.place <> a.place
GROUP BY a.channelid, a.subscribers, a.usual_views
"""
