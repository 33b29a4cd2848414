"""Flattening landed API responses into typed rows.

The input is a table of landed responses: ``response_id``, ``endpoint``,
``request_key`` (the handle, channel id or video id asked for), ``page_token``,
``seq`` (fetch order), ``http_status`` and ``body``. A response is good when
its status is 200 and its body is one complete JSON object with no error
field. Every job filters on the bare ``endpoint`` and ``http_status``
columns first, so Parquet skips what a job does not read, and bodies are
parsed with minimal per-endpoint schemas.

"First" always means smallest ``(seq, response_id)`` for responses and
smallest ``(seq, pos)`` for items, chosen by aggregation so replays and
retries never change a result that is already there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.functions.dates import parse_iso_utc
from vidlake.functions.json import (error_message, error_reason, good_docs, is_good,
                                    response_status, with_parsed_body)
from vidlake.functions.text import decode_entities, parse_count
from vidlake.operators.dedup import first_by
from vidlake.schemas import (CHANNEL_SEARCH_BODY, CHANNELS_BODY, ERROR_BODY, PAGING_BODY, SEARCH_BODY,
                             STATS_BODY, STATS_DOCUMENT)
from vidlake.sources.files import read_json_documents
from vidlake.sources.tables import read_table


def good_responses(responses: DataFrame, endpoints: Sequence[str],
                   schema: T.StructType) -> DataFrame:
    """Good responses of ``endpoints``, with the parsed body as ``doc``."""
    picked = responses.where(F.col("endpoint").isin(*endpoints) & (F.col("http_status") == 200))
    keep = [c for c in picked.columns if c != "body"]
    return picked.select(*keep, F.explode(good_docs(F.col("body"), schema)).alias("doc"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Label each response ok, quota, api_error, http_error or bad_body, with the API's reason."""
    labelled = with_parsed_body(
        responses.select("response_id", "endpoint", "request_key", "seq", "http_status", "body"),
        ERROR_BODY, "_doc")
    status = response_status(F.col("_doc"), F.col("http_status"))
    is_error = status.isin("quota", "api_error")
    return labelled.select(
        "response_id", "endpoint", "request_key", "seq", status.alias("status"),
        F.when(is_error, error_reason(F.col("_doc"))).alias("reason"),
        F.when(is_error, error_message(F.col("_doc"))).alias("message"))


def parse_channels(responses: DataFrame) -> DataFrame:
    """One statistics row per requested channel, from its first good non-empty response.

    Absent counts are 0 (hidden by the API); counts that are not integer text are NULL.
    """
    good = good_responses(responses, ["channels"], CHANNELS_BODY).where(
        F.size(F.col("doc.items")) > 0)
    item = F.get(F.col("doc.items"), 0)
    rows = good.select(
        "request_key", "seq", "response_id",
        item.getField("id").alias("channelid"),
        item.getField("snippet").getField("title").alias("channelname"),
        parse_count(item.getField("statistics").getField("subscriberCount"), True).alias("subscribercount"),
        parse_count(item.getField("statistics").getField("videoCount"), True).alias("videocount"))
    return first_by(rows, ["request_key"], ["seq", "response_id"],
                    ["channelid", "channelname", "subscribercount", "videocount"])


def search_items(responses: DataFrame,
                 endpoints: Sequence[str] = ("video_search", "popular_search")) -> DataFrame:
    """Every item of every good search page, with fetch order and 0-based position.

    ``channelid`` is the channel the page was requested for; titles stay as
    received, HTML-encoded.
    """
    good = good_responses(responses, endpoints, SEARCH_BODY)
    items = good.select("endpoint", "seq", "response_id", "request_key",
                        F.posexplode(F.col("doc.items")).alias("pos", "_item"))
    return items.select(
        "endpoint", "seq", "response_id", F.col("pos").cast("int").alias("pos"),
        F.col("request_key").alias("channelid"),
        F.col("_item.id.videoId").alias("videoid"),
        F.col("_item.snippet.title").alias("title"),
        F.col("_item.snippet.publishedAt").alias("published"))


def parse_search_pages(responses: DataFrame) -> DataFrame:
    return search_items(responses).select("endpoint", "seq", "pos", "channelid", "videoid",
                                          "title", "published")


def parse_video_stats(responses: DataFrame,
                      endpoints: Sequence[str] = ("video_stats", "popular_stats")) -> DataFrame:
    """One row per item of every good detail response, retries included.

    Single-video responses carry no id in some items; the requested id
    stands in. Batched responses also carry the publish time.
    """
    good = good_responses(responses, endpoints, STATS_BODY)
    items = good.select("request_key", "seq", "response_id", "endpoint",
                        F.posexplode(F.col("doc.items")).alias("pos", "_item"))
    return items.select(
        "request_key", "seq", "response_id", "endpoint", F.col("pos").cast("int").alias("pos"),
        F.coalesce(F.col("_item.id"), F.col("request_key")).alias("videoid"),
        parse_count(F.col("_item.statistics.viewCount"), True).alias("viewcount"),
        F.col("_item.snippet.publishedAt").alias("published_text"),
        parse_iso_utc(F.col("_item.snippet.publishedAt")).alias("published"))


def first_seen(items: DataFrame, values: Sequence[str]) -> DataFrame:
    """Per video id, the ``values`` of the item with the smallest ``(seq, pos)``."""
    return first_by(items, ["videoid"], ["seq", "pos"], values)


def dedup_search_items(responses: DataFrame) -> DataFrame:
    """The first-seen video-search item of each video, so replayed pages change nothing."""
    items = search_items(responses, ["video_search"])
    return first_seen(items, ["channelid", "title", "published", "seq", "pos"]).select(
        "videoid", "channelid", "title", "published", "seq", "pos")


def first_video_stats(responses: DataFrame) -> DataFrame:
    """Per video, the view count of its first good single-video response with items."""
    good = good_responses(responses, ["video_stats"], STATS_BODY).where(
        F.size(F.col("doc.items")) > 0)
    rows = good.select(
        F.col("request_key").alias("videoid"), "seq", "response_id",
        parse_count(F.get(F.col("doc.items"), 0).getField("statistics").getField("viewCount"),
                    True).alias("viewcount"))
    return first_by(rows, ["videoid"], ["seq", "response_id"], ["viewcount"])


def join_video_stats(responses: DataFrame) -> DataFrame:
    """First-seen search items with the view count of their first good stats response.

    Both sides hold one row per video id, so the join is an even shuffle on
    video ids however the videos spread over channels.
    """
    items = first_seen(search_items(responses, ["video_search"]), ["channelid"])
    return items.join(first_video_stats(responses), "videoid").select(
        "videoid", "channelid", "viewcount")


def pending_stats_requests(responses: DataFrame) -> DataFrame:
    """First-seen search videos still lacking a usable view-count response, with attempts so far."""
    items = first_seen(search_items(responses, ["video_search"]), ["channelid"])
    stats = with_parsed_body(
        responses.where(F.col("endpoint") == "video_stats").select("request_key", "http_status", "body"),
        STATS_BODY, "_doc", only_if=F.col("http_status") == 200)
    doc = F.col("_doc")
    served = is_good(doc, F.col("http_status")) & (F.size(doc.getField("items")) > 0)
    tried = stats.groupBy(F.col("request_key").alias("videoid")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.coalesce(served, F.lit(False))).alias("_served"))
    joined = items.join(tried, "videoid", "left")
    return (joined.where(~F.coalesce(F.col("_served"), F.lit(False)))
            .select("videoid", "channelid",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))


def resume_video_crawl(responses: DataFrame) -> DataFrame:
    """Per channel: good pages seen, whether paging finished, and the token to request next.

    Paging is complete once any good page has no next token, even if earlier
    pages were replayed later. Otherwise the next token is one that a good
    page handed out but no good page was fetched with, from the latest such
    page; a quota error on the last requested page therefore yields that page's token.

    One scan and one parse: every search response becomes a row for the
    token it was fetched with and, when good, a row for the token it hands
    out; tokens are settled per (channel, token), then summed up per channel.
    """
    search = with_parsed_body(
        responses.where(F.col("endpoint") == "video_search").select(
            "request_key", "page_token", "seq", "response_id", "http_status", "body"),
        PAGING_BODY, "_doc", only_if=F.col("http_status") == 200)
    doc = F.col("_doc")
    pages = search.select(
        F.col("request_key").alias("channelid"), "page_token", "seq", "response_id",
        is_good(doc, F.col("http_status")).alias("_good"),
        doc.getField("nextPageToken").alias("_next"))
    good = F.coalesce(F.col("_good"), F.lit(False))
    fetched = F.struct(
        F.col("page_token").alias("token"),
        F.when(good, 1).otherwise(0).alias("pages"),
        good.alias("fetched"),
        (good & F.col("_next").isNull()).alias("last_page"),
        F.lit(None).cast("struct<seq:bigint,response_id:bigint,token:string>").alias("offer"))
    offered = F.struct(
        F.col("_next").alias("token"), F.lit(0).alias("pages"), F.lit(False).alias("fetched"),
        F.lit(False).alias("last_page"),
        F.struct("seq", "response_id", F.col("_next").alias("token")).alias("offer"))
    rows = pages.select("channelid", F.explode(F.when(
        good & F.col("_next").isNotNull(), F.array(fetched, offered)).otherwise(F.array(fetched)))
        .alias("_row")).select("channelid", "_row.*")
    tokens = rows.groupBy("channelid", "token").agg(
        F.sum("pages").alias("pages"), F.bool_or("fetched").alias("fetched"),
        F.bool_or("last_page").alias("last_page"), F.max("offer").alias("offer"))
    open_offer = F.when(~F.col("fetched") & F.col("offer").isNotNull(), F.col("offer"))
    per_channel = tokens.groupBy("channelid").agg(
        F.sum("pages").cast("bigint").alias("pages"),
        F.bool_or("last_page").alias("complete"),
        F.max(open_offer).getField("token").alias("_open"))
    return per_channel.select(
        "channelid", "pages",
        F.when(~F.col("complete") & (F.col("pages") > 0), F.col("_open")).alias("next_token"),
        "complete")


def popular_id_batches(responses: DataFrame) -> DataFrame:
    """Per channel, the comma-joined ids of its first good popular search, sent as one batch."""
    good = good_responses(responses, ["popular_search"], SEARCH_BODY).where(
        F.size(F.col("doc.items")) > 0)
    rows = good.select(
        F.col("request_key").alias("channelid"), "seq", "response_id",
        F.array_join(F.transform(F.col("doc.items"), lambda x: x.getField("id").getField("videoId")),
                     ",").alias("ids"),
        F.size(F.col("doc.items")).cast("bigint").alias("n"))
    return first_by(rows, ["channelid"], ["seq", "response_id"], ["ids", "n"])


def decode_titles(responses: DataFrame) -> DataFrame:
    """Video-search titles as received and with HTML character references decoded once."""
    items = search_items(responses, ["video_search"])
    return items.select("seq", "pos", F.col("title").alias("raw"),
                        decode_entities(F.col("title")).alias("title"))


def resolve_handles(handles: DataFrame, responses: DataFrame) -> DataFrame:
    """Each distinct listed handle with the channel id of its first good search, else NULL."""
    good = good_responses(responses, ["channel_search"], CHANNEL_SEARCH_BODY)
    hits = good.select(
        F.col("request_key").alias("handle"), "seq", "response_id",
        F.get(F.col("doc.items"), 0).getField("id").getField("channelId").alias("channelid"))
    first = first_by(hits, ["handle"], ["seq", "response_id"], ["channelid"])
    listed = handles.select("handle").dropDuplicates()
    return listed.join(first, "handle", "left").select("handle", "channelid")


def unseen_search_items(responses: DataFrame, landed_videos: DataFrame) -> DataFrame:
    """First-seen search items whose videos are not yet among the landed video rows."""
    items = first_seen(search_items(responses, ["video_search"]), ["channelid", "seq", "pos"])
    # Repeated copies of a landed video collapse on the map side before the shuffle.
    landed = landed_videos.select("videoid").dropDuplicates()
    return items.join(landed, "videoid", "left_anti").select("videoid", "channelid", "seq", "pos")


def decode_page_entities(pages: DataFrame) -> DataFrame:
    """Raw web pages with HTML character references decoded once."""
    return pages.select("page_id", decode_entities(F.col("html")).alias("html"))


# Jobs over a data folder of landed tables.

def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def classify_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_responses(_responses(spark, data_dir))


def parse_channels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_channels(_responses(spark, data_dir))


def parse_search_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_search_pages(_responses(spark, data_dir))


def parse_video_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_video_stats(_responses(spark, data_dir)).select(
        "request_key", "seq", "videoid", "viewcount", "published")


def dedup_search_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_search_items(_responses(spark, data_dir))


def join_video_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_video_stats(_responses(spark, data_dir))


def pending_stats_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_stats_requests(_responses(spark, data_dir))


def resume_video_crawl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resume_video_crawl(_responses(spark, data_dir))


def popular_id_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_id_batches(_responses(spark, data_dir))


def decode_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_titles(_responses(spark, data_dir))


def unseen_search_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unseen_search_items(_responses(spark, data_dir),
                               read_table(spark, data_dir, "landed_videos"))


def decode_page_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_page_entities(read_table(spark, data_dir, "pages"))


# Reference SQL (DuckDB, landed tables as views under their names) stating
# what each flattening job returns, for tests. ``sb`` is the body when it is
# valid JSON; a good response is a 200 with an object body and no error.

GOOD_CTE = """
r AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS sb FROM api_responses
),
good AS (
  SELECT * FROM r
  WHERE http_status = 200 AND sb IS NOT NULL AND json_type(sb) = 'OBJECT'
    AND json_extract_string(sb, '$.error') IS NULL
)"""

ITEMS_CTE = GOOD_CTE + """,
items AS (
  SELECT endpoint, seq, response_id, request_key,
         unnest(json_extract(sb, '$.items[*]')) AS item,
         unnest(range(len(json_extract(sb, '$.items[*]')))) AS pos
  FROM good
)"""


def count_sql(text: str) -> str:
    return (f"CASE WHEN {text} IS NULL THEN 0 "
            f"WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({text}) AS BIGINT) END")


CLASSIFY_RESPONSES_SQL = """
WITH r AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                 THEN body END AS sb
  FROM api_responses
),
e AS (
  SELECT *, json_extract_string(sb, '$.error') IS NOT NULL
              AND json_type(json_extract(sb, '$.error')) = 'OBJECT' AS has_error,
            json_extract_string(sb, '$.error.errors[0].reason') AS rsn,
            json_extract_string(sb, '$.error.message') AS msg
  FROM r
)
SELECT response_id, endpoint, request_key, seq,
  CASE WHEN has_error AND rsn = 'quotaExceeded' THEN 'quota'
       WHEN has_error THEN 'api_error'
       WHEN http_status <> 200 THEN 'http_error'
       WHEN sb IS NULL THEN 'bad_body'
       ELSE 'ok' END AS status,
  CASE WHEN has_error THEN rsn END AS reason,
  CASE WHEN has_error THEN msg END AS message
FROM e
"""

PARSE_CHANNELS_SQL = f"""
WITH {GOOD_CTE},
c AS (
  SELECT request_key, seq, response_id, json_extract(sb, '$.items[0]') AS item FROM good
  WHERE endpoint = 'channels' AND json_array_length(json_extract(sb, '$.items')) > 0
),
f AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY request_key ORDER BY seq, response_id) AS rn FROM c
)
SELECT request_key, item->>'$.id' AS channelid, item->>'$.snippet.title' AS channelname,
  {count_sql("(item->>'$.statistics.subscriberCount')")} AS subscribercount,
  {count_sql("(item->>'$.statistics.videoCount')")} AS videocount
FROM f WHERE rn = 1
"""

PARSE_SEARCH_PAGES_SQL = f"""
WITH {ITEMS_CTE}
SELECT endpoint, seq, CAST(pos AS INTEGER) AS pos, request_key AS channelid,
  item->>'$.id.videoId' AS videoid, item->>'$.snippet.title' AS title,
  item->>'$.snippet.publishedAt' AS published
FROM items WHERE endpoint IN ('video_search', 'popular_search')
"""

PARSE_VIDEO_STATS_SQL = f"""
WITH {ITEMS_CTE}
SELECT request_key, seq, COALESCE(item->>'$.id', request_key) AS videoid,
  {count_sql("(item->>'$.statistics.viewCount')")} AS viewcount,
  timezone('UTC', TRY_CAST(item->>'$.snippet.publishedAt' AS TIMESTAMPTZ)) AS published
FROM items WHERE endpoint IN ('video_stats', 'popular_stats')
"""

FIRST_SEEN_CTE = ITEMS_CTE + """,
vs AS (
  SELECT seq, CAST(pos AS INTEGER) AS pos, request_key AS channelid, item->>'$.id.videoId' AS videoid,
         item->>'$.snippet.title' AS title, item->>'$.snippet.publishedAt' AS published
  FROM items WHERE endpoint = 'video_search'
),
fs AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY videoid ORDER BY seq, pos) AS rn FROM vs
  ) WHERE rn = 1
)"""

DEDUP_SEARCH_ITEMS_SQL = f"""
WITH {FIRST_SEEN_CTE}
SELECT videoid, channelid, title, published, seq, pos FROM fs
"""

FIRST_STATS_CTE = """,
st AS (
  SELECT request_key AS videoid, seq, response_id,
    {count} AS viewcount
  FROM good
  WHERE endpoint = 'video_stats' AND json_array_length(json_extract(sb, '$.items')) > 0
),
fst AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY videoid ORDER BY seq, response_id) AS rn FROM st
  ) WHERE rn = 1
)""".format(count=count_sql("(json_extract(sb, '$.items[0]')->>'$.statistics.viewCount')"))

JOIN_VIDEO_STATS_SQL = f"""
WITH {FIRST_SEEN_CTE}{FIRST_STATS_CTE}
SELECT fs.videoid, fs.channelid, fst.viewcount FROM fs JOIN fst ON fs.videoid = fst.videoid
"""

PENDING_STATS_REQUESTS_SQL = f"""
WITH {FIRST_SEEN_CTE}{FIRST_STATS_CTE},
att AS (
  SELECT request_key AS videoid, COUNT(*) AS attempts FROM api_responses
  WHERE endpoint = 'video_stats' GROUP BY 1
)
SELECT fs.videoid, fs.channelid, COALESCE(att.attempts, 0) AS attempts
FROM fs LEFT JOIN att ON fs.videoid = att.videoid
WHERE NOT EXISTS (SELECT 1 FROM fst WHERE fst.videoid = fs.videoid)
"""

UNSEEN_SEARCH_ITEMS_SQL = f"""
WITH {FIRST_SEEN_CTE}
SELECT videoid, channelid, seq, pos FROM fs
WHERE NOT EXISTS (SELECT 1 FROM landed_videos l WHERE l.videoid = fs.videoid)
"""

RESUME_VIDEO_CRAWL_SQL = f"""
WITH {GOOD_CTE},
g AS (
  SELECT request_key AS channelid, page_token, seq, response_id,
         json_extract_string(sb, '$.nextPageToken') AS next_token
  FROM good WHERE endpoint = 'video_search'
),
s AS (
  SELECT channelid, COUNT(*) AS pages, bool_or(next_token IS NULL) AS complete FROM g GROUP BY 1
),
o AS (
  SELECT channelid, arg_max(next_token, (seq, response_id)) AS open_token FROM g
  WHERE next_token IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM g g2 WHERE g2.channelid = g.channelid AND g2.page_token = g.next_token)
  GROUP BY 1
),
ch AS (SELECT DISTINCT request_key AS channelid FROM api_responses WHERE endpoint = 'video_search')
SELECT ch.channelid, COALESCE(s.pages, 0) AS pages,
  CASE WHEN COALESCE(s.complete, FALSE) OR COALESCE(s.pages, 0) = 0 THEN NULL ELSE o.open_token END AS next_token,
  COALESCE(s.complete, FALSE) AS complete
FROM ch LEFT JOIN s ON ch.channelid = s.channelid LEFT JOIN o ON ch.channelid = o.channelid
"""

POPULAR_ID_BATCHES_SQL = f"""
WITH {GOOD_CTE},
p AS (
  SELECT request_key AS channelid, seq, response_id,
    array_to_string(list_transform(json_extract(sb, '$.items[*]'), lambda x: x->>'$.id.videoId'), ',') AS ids,
    CAST(json_array_length(json_extract(sb, '$.items')) AS BIGINT) AS n
  FROM good WHERE endpoint = 'popular_search' AND json_array_length(json_extract(sb, '$.items')) > 0
)
SELECT channelid, ids, n FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY channelid ORDER BY seq, response_id) AS rn FROM p
) WHERE rn = 1
"""


def scan_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Items of landed batched detail documents, read with the declared schema.

    Each file under ``path`` holds one JSON document; one row per item, with
    the id, publish time and view count as the text the API sent.
    """
    docs = read_json_documents(spark, path, STATS_DOCUMENT)
    items = docs.select(F.explode(F.col("items")).alias("_item"))
    return items.select(F.col("_item.id").alias("videoid"),
                        F.col("_item.snippet.publishedAt").alias("published"),
                        F.col("_item.statistics.viewCount").alias("views"))
