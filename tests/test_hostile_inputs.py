"""Inputs that could lose or change data without notice. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vidlake import cli
from vidlake.functions.dates import parse_iso_utc
from vidlake.operators.joins import salted_join
from vidlake.plans import reports, responses
from vidlake.schemas import CHANNEL_DETAILS, VIDEO_DETAILS
from vidlake.session import run_folder
from vidlake.sources.tables import read_table
from vidlake.streaming.landing import first_seen_stream, read_first_seen


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def landed(spark, *bodies, endpoint="video_search"):
    made = [(i, endpoint, f"key{i}", None, i, dt.datetime(2024, 8, 11), 200, json.dumps(body))
            for i, body in enumerate(bodies)]
    names = ["response_id", "endpoint", "request_key", "page_token", "seq", "fetched_at", "http_status", "body"]
    return spark.createDataFrame(made, "response_id long, endpoint string, request_key string, page_token string, "
                                 "seq long, fetched_at timestamp_ntz, http_status int, body string").select(*names)


def test_good_items_beside_bad_ones(spark):
    item = {"id": {"videoId": "v"}, "snippet": {"title": "t", "publishedAt": "2024-01-01T00:00:00Z"}}
    got = responses.parse_search_pages(landed(spark, {"items": [item, "junk", item, None, 7]}))
    assert [(r.pos, r.videoid) for r in got.orderBy("pos").collect()] == [
        (0, "v"), (1, None), (2, "v"), (3, None), (4, None)]


def test_any_error_makes_a_response_bad(spark):
    item = {"id": {"videoId": "v"}}
    bodies = [{"error": e, "items": [item]} for e in ("boom", ["boom"], {"message": "boom"}, 1)]
    assert responses.parse_search_pages(landed(spark, *bodies)).count() == 0
    assert responses.parse_search_pages(landed(spark, {"error": None, "items": [item]})).count() == 1


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_publish_times(spark, zone):
    texts = {
        "12:30:00": None, "junk": None, "": None, "2023-11-05": dt.datetime(2023, 11, 5),
        "2023-11-05T05:30:00Z": dt.datetime(2023, 11, 5, 5, 30), "2023-11-05T06:30:00Z": dt.datetime(2023, 11, 5, 6, 30),
        "2024-03-10T02:30:00": dt.datetime(2024, 3, 10, 2, 30), "2024-01-01T00:00:00+08:00": dt.datetime(2023, 12, 31, 16),
        "2024-01-01T00:00:00.25Z": dt.datetime(2024, 1, 1, 0, 0, 0, 250000),
    }
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = {r.t: r.u for r in df.select("t", parse_iso_utc(F.col("t")).alias("u")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == texts


def test_null_month_has_no_previous_month(spark):
    videos = [("c", str(i), "t", day, 1) for i, day in enumerate(
        [dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2), None])]
    columns = "channelid string, videoid string, title string, publishdate timestamp_ntz, viewcount long"
    got = reports.monthly_change(spark.createDataFrame(videos, columns),
                                 spark.createDataFrame([("c", "C", 1, 1)], CHANNEL_DETAILS))
    assert [(r.videocount, r.percentchange) for r in got.collect()] == [(1, None), (2, 100.0), (1, None)]


def test_mean_of_very_large_counts(spark):
    most = 2**63 - 1
    videos = spark.createDataFrame([("c", str(i), "t", None, most) for i in range(3)], VIDEO_DETAILS)
    got = reports.avg_views(videos, spark.createDataFrame([("c", "C", 1, 1)], CHANNEL_DETAILS)).first()
    assert got.avg_views_per_video == pytest.approx(most)


def test_dominant_channel_is_spread_by_the_join(spark):
    big = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.concat(F.lit("c"), F.col("id") % 500)).alias("channelid"), "id")
    small = big.select("channelid").distinct()
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = salted_join(big, small, ["channelid"]).where("channelid = 'hot'")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 10_000 and max(sizes) < 4_500 and len(sizes) >= 5


def test_stream_result_does_not_depend_on_arrival(spark, sf0001):
    landed_responses = read_table(spark, sf0001, "api_responses")
    folder = run_folder(spark, "late_responses")
    for part, late in enumerate((F.col("seq") % 5 > 1, F.col("seq") % 5 <= 1)):
        landed_responses.where(late).write.parquet(f"{folder}/landing/part={part}")
        first_seen_stream(spark, f"{folder}/landing", f"{folder}/items", f"{folder}/checkpoint").awaitTermination()
    assert rows(read_first_seen(spark, f"{folder}/items")) == rows(responses.dedup_search_items(landed_responses))


def test_command_line_dates(spark, sf0001):
    out = f"{run_folder(spark, 'dated_run')}/result"
    cli.main(["monthly_change_trailing_year", sf0001, "--as-of", "2024-03-05", "--out", out])
    assert spark.read.parquet(out).agg(F.max("month")).first()[0] == dt.date(2024, 2, 1)
    with pytest.raises(SystemExit):
        cli.main(["avg_views", sf0001, "--start", "2024-01-01"])
