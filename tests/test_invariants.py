"""Laws the jobs satisfy on the landed tables, whatever the data holds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vidlake.plans import checks, extract, reports, responses
from vidlake.schemas import CHANNEL_DETAILS, RESPONSES
from vidlake.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def resp(spark, sf001):
    return read_table(spark, sf001, "api_responses")


def test_replayed_pages_change_nothing(spark, resp):
    before = {r.videoid: tuple(r) for r in responses.dedup_search_items(resp).collect()}
    top = resp.agg(F.max("seq"), F.max("response_id")).first()
    # Made-up replays for the test: every good search page fetched again later
    # with edited titles.
    replays = (resp.where(F.col("endpoint") == "video_search")
               .withColumn("seq", F.col("seq") + top[0] + 1)
               .withColumn("response_id", F.col("response_id") + top[1] + 1)
               .withColumn("body", F.regexp_replace("body", '"title": "', '"title": "EDITED ')))
    after = {r.videoid: tuple(r) for r in responses.dedup_search_items(resp.unionByName(replays)).collect()}
    assert after == before


def test_pending_and_joined_split_the_first_seen_videos(spark, resp):
    firsts = {r.videoid for r in responses.dedup_search_items(resp).collect()}
    joined = {r.videoid for r in responses.join_video_stats(resp).collect()}
    pending = {r.videoid for r in responses.pending_stats_requests(resp).collect()}
    assert joined | pending == firsts and not joined & pending


def test_search_rows_per_response_equal_its_items(spark, resp):
    per = responses.search_items(resp).groupBy("response_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("pos").alias("top"))
    assert per.where(F.col("n") != F.col("top") + 1).count() == 0


def test_dashboard_cells_add_up_to_pairs(spark, sf001):
    videos = reports.video_table(read_table(spark, sf001, "landed_videos"))
    channels = read_table(spark, sf001, "channel_stats")
    board = reports.monthly_dashboard(videos, channels)
    months = [c for c in board.columns if c != "channelname"]
    total = board.select(sum(F.col(c) for c in months).alias("t")).agg(F.sum("t")).first()[0]
    ts = F.col("publishdate")
    pairs = (videos.where((ts >= F.lit("2023-08-11 00:00:00").cast("timestamp_ntz"))
                          & (ts <= F.lit("2024-08-10 00:00:00").cast("timestamp_ntz")))
             .join(channels, "channelid").count())
    assert total == pairs


def test_month_counts_add_up_to_the_video_table(spark, sf001):
    videos = reports.video_table(read_table(spark, sf001, "landed_videos"))
    counts = reports.channel_month_counts(videos)
    assert counts.agg(F.sum("videocount")).first()[0] == videos.count()


def test_orphans_join_to_nothing(spark, sf001):
    orphans = checks.orphan_videos_job(spark, sf001)
    assert orphans.count() > 0
    assert orphans.join(read_table(spark, sf001, "channel_stats"), "channelid").count() == 0


@pytest.mark.parametrize("parts", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, sf001, resp, parts):
    shuffled = resp.repartition(parts)
    for job in (responses.dedup_search_items, responses.join_video_stats,
                responses.resume_video_crawl, responses.popular_id_batches):
        assert rows(job(shuffled)) == rows(job(resp))
    videos = reports.video_table(read_table(spark, sf001, "landed_videos"))
    top = reports.top_videos_per_channel(videos.repartition(parts))
    assert rows(top) == rows(reports.top_videos_per_channel(videos))


EMPTY_COLUMNS = {
    responses.classify_responses: ["response_id", "endpoint", "request_key", "seq", "status",
                                   "reason", "message"],
    responses.parse_channels: ["request_key", "channelid", "channelname", "subscribercount",
                               "videocount"],
    responses.parse_search_pages: ["endpoint", "seq", "pos", "channelid", "videoid", "title",
                                   "published"],
    responses.dedup_search_items: ["videoid", "channelid", "title", "published", "seq", "pos"],
    responses.join_video_stats: ["videoid", "channelid", "viewcount"],
    responses.pending_stats_requests: ["videoid", "channelid", "attempts"],
    responses.resume_video_crawl: ["channelid", "pages", "next_token", "complete"],
    responses.popular_id_batches: ["channelid", "ids", "n"],
    responses.decode_titles: ["seq", "pos", "raw", "title"],
}


@pytest.mark.parametrize("job", list(EMPTY_COLUMNS), ids=lambda j: j.__name__)
def test_empty_responses_give_empty_results(spark, job):
    empty = spark.createDataFrame([], RESPONSES)
    out = job(empty)
    assert out.columns == EMPTY_COLUMNS[job]
    assert out.count() == 0


def test_empty_inputs_to_extraction(spark):
    empty = spark.createDataFrame([], RESPONSES)
    channels = spark.createDataFrame([], CHANNEL_DETAILS)
    assert extract.extract_videos(channels, empty).count() == 0
    assert extract.extract_popular(channels, empty).count() == 0
