"""Health of the landed crawl: failure rates per day and view counts that move between retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.json import response_status, with_parsed_body
from vidlake.plans.extract import EXTRACT_CHANNEL_IDS_SQL
from vidlake.plans.responses import (CLASSIFY_RESPONSES_SQL, GOOD_CTE, count_sql, parse_video_stats,
                                     resolve_handles)
from vidlake.schemas import ERROR_BODY
from vidlake.sources.tables import read_table


def crawl_health(responses: DataFrame) -> DataFrame:
    """Responses per fetch day, endpoint and label, with the number of distinct requests.

    A rising share of ``quota`` rows means the keys run out before the crawl
    ends; ``bad_body`` rows are cut-off or non-JSON answers that lose data.
    """
    parsed = with_parsed_body(
        responses.select("fetched_at", "endpoint", "request_key", "http_status", "body"), ERROR_BODY)
    labelled = parsed.select(
        F.to_date("fetched_at").alias("day"), "endpoint", "request_key",
        response_status(F.col("doc"), F.col("http_status")).alias("status"))
    return labelled.groupBy("day", "endpoint", "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("request_key").alias("requests"))


def retry_view_drift(responses: DataFrame) -> DataFrame:
    """Videos whose good single-video stats responses disagree on the view count.

    One row per such video: how many good responses, the first and last
    count by fetch order, and the lowest and highest count seen.
    """
    stats = (parse_video_stats(responses, ["video_stats"]).where(F.col("pos") == 0)
             .select(F.col("request_key").alias("videoid"), "seq", "response_id", "viewcount"))
    per_video = stats.groupBy("videoid").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min(F.struct("seq", "response_id", "viewcount")).getField("viewcount").alias("first_views"),
        F.max(F.struct("seq", "response_id", "viewcount")).getField("viewcount").alias("last_views"),
        F.min("viewcount").alias("min_views"), F.max("viewcount").alias("max_views"))
    return per_video.where(F.col("min_views") < F.col("max_views"))


def handle_variants(handles: DataFrame, responses: DataFrame) -> DataFrame:
    """Listed handles that differ only by padding or letter case, with what each resolved to.

    One row per distinct spelling whose trimmed, lower-cased form is shared
    with another spelling: the shared form, the spelling, its channel id
    (NULL if unresolved) and how many spellings share the form.
    """
    resolved = resolve_handles(handles, responses)
    keyed = resolved.withColumn("normalized", F.lower(F.trim(F.col("handle"))))
    spellings = keyed.groupBy("normalized").agg(F.count(F.lit(1)).alias("spellings"))
    shared = spellings.where(F.col("spellings") > 1)
    return keyed.join(shared, "normalized").select("normalized", "handle", "channelid", "spellings")


def crawl_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_health(read_table(spark, data_dir, "api_responses"))


def handle_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return handle_variants(read_table(spark, data_dir, "channel_handles"),
                           read_table(spark, data_dir, "api_responses"))


def retry_view_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retry_view_drift(read_table(spark, data_dir, "api_responses"))


# Reference SQL (DuckDB, landed tables as views under their names).
CRAWL_HEALTH_SQL = f"""
WITH labels AS ({CLASSIFY_RESPONSES_SQL}),
l AS (
  SELECT CAST(a.fetched_at AS DATE) AS day, b.endpoint, b.request_key, b.status
  FROM api_responses a JOIN labels b ON a.response_id = b.response_id
)
SELECT day, endpoint, status, COUNT(*) AS responses, COUNT(DISTINCT request_key) AS requests
FROM l GROUP BY 1, 2, 3
"""

RETRY_VIEW_DRIFT_SQL = f"""
WITH {GOOD_CTE},
s AS (
  SELECT request_key AS videoid, seq, response_id,
    {count_sql("(json_extract(sb, '$.items[0]')->>'$.statistics.viewCount')")} AS viewcount
  FROM good WHERE endpoint = 'video_stats' AND json_array_length(json_extract(sb, '$.items')) > 0
),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY videoid ORDER BY seq, response_id) AS up,
            ROW_NUMBER() OVER (PARTITION BY videoid ORDER BY seq DESC, response_id DESC) AS down
  FROM s
),
a AS (
  SELECT videoid, COUNT(*) AS responses,
    MAX(CASE WHEN up = 1 THEN viewcount END) AS first_views,
    MAX(CASE WHEN down = 1 THEN viewcount END) AS last_views,
    MIN(viewcount) AS min_views, MAX(viewcount) AS max_views
  FROM o GROUP BY videoid
)
SELECT * FROM a WHERE min_views < max_views
"""

HANDLE_VARIANTS_SQL = f"""
WITH resolved AS ({EXTRACT_CHANNEL_IDS_SQL}),
k AS (SELECT *, lower(trim(handle)) AS normalized FROM resolved),
s AS (SELECT normalized, COUNT(*) AS spellings FROM k GROUP BY 1 HAVING COUNT(*) > 1)
SELECT k.normalized, k.handle, k.channelid, s.spellings FROM k JOIN s ON k.normalized = s.normalized
"""
