"""Landed CSV parsing, CSV and Parquet round trips, strict JSON bodies and entity decoding."""

from __future__ import annotations

import contextlib
import datetime as dt
import html
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from vidlake.functions.json import parse_body, response_status
from vidlake.functions.dates import parse_iso_utc
from vidlake.functions.text import decode_entities, parse_count
from vidlake.plans import responses, storage
from vidlake.schemas import ERROR_BODY, POPULAR_HEADER, VIDEO_DETAILS
from vidlake.session import run_folder
from vidlake.plans.reports import video_table
from vidlake.sources.files import read_csv, read_parquet_by_day, string_schema, write_single_csv
from vidlake.sources.tables import read_table

# Made-up file contents for the test: quotes, commas, line breaks, padding,
# empty strings, missing fields, CRLF ends, a blank line and non-Latin text.
ODD_FILES = [
    ("a.csv", 'Channel ID,Channel Name,Subscriber Count,Video Count\r\n'
              'c1,"Name, with comma",12,3\r\n'
              'c2,"Say ""hi""",, 7 \r\n'
              '\r\n'
              'c3,"",abc,\r\n'
              'c4,"two\r\nlines",1,2\r\n'),
    ("b.csv", '\ufeffvideo_count,CHANNELID,channel name,SubscriberCount\n'
              '5, c5 ,  padded  ,6\n'
              ',c6,名前 🎬,\n'),
]


def test_csv_writer_and_reader_round_trip(spark):
    cols = ["a", "b", "c"]
    rows = [("x,y", 'q"uote', "line\nbreak"), ("  pad  ", "", None), ("名前", "emoji 🎬", "\r\n")]
    df = spark.createDataFrame(rows, string_schema(cols))
    path = f"{run_folder(spark, 'test_csv')}/out"
    write_single_csv(df, path, cols)
    back = read_csv(spark, path, string_schema(cols))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert back.rdd.getNumPartitions() == 1


def test_csv_round_trip_job_keeps_every_row(spark, sf001):
    got = storage.csv_round_trip_job(spark, sf001)
    want = brute.landed_rows(sf001, "popular_video_details", POPULAR_HEADER)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_day_folders_are_padded_strings(spark):
    df = spark.createDataFrame([("c", "v", "t", dt.datetime(2023, 9, 8, 23, 59, 59), 5)], VIDEO_DETAILS)
    back = storage.day_partition_round_trip(spark, df, f"{run_folder(spark, 'test_days')}/v")
    row = back.collect()[0]
    assert (row.Year, row.Month, row.Day) == ("2023", "09", "08")
    assert row.publishdate == dt.datetime(2023, 9, 8, 23, 59, 59)


# Made-up response bodies for the test.
BODIES = [
    ('{"items": []}', 200, "ok"),
    ('{"a": 1} trailing', 200, "bad_body"),
    ('{"a": 1}{"b": 2}', 200, "bad_body"),
    ('{"a": 1}, {"b": 2}', 200, "bad_body"),
    ('{"etag": "x", "items": [{"id": ', 200, "bad_body"),
    ("<html><body>503</body></html>", 503, "http_error"),
    ("<html><body>oops</body></html>", 200, "bad_body"),
    ("[1, 2]", 200, "bad_body"),
    ("null", 200, "bad_body"),
    ("", 200, "bad_body"),
    ("{'single': 1}", 200, "bad_body"),
    ('{"n": NaN}', 200, "bad_body"),
    ('  {"spaced": true}  ', 200, "ok"),
    ('{"error": {"message": "m", "errors": [{"reason": "quotaExceeded"}]}}', 403, "quota"),
    ('{"error": {"message": "m", "errors": [{"reason": "quotaExceeded"}]}}', 200, "quota"),
    ('{"error": {"message": "gone", "errors": [{"reason": "notFound"}]}}', 404, "api_error"),
    ('{"error": {"message": "no list"}}', 500, "api_error"),
    ('{"fine": 1}', 500, "http_error"),
    ('{"error": "not an object", "items": []}', 200, "ok"),
    ('{"items": 5, "nextPageToken": 12}', 200, "ok"),
]


def test_classification_of_odd_bodies(spark):
    df = spark.createDataFrame([(i, "video_stats", "k", None, i, None, status, body)
                                for i, (body, status, _) in enumerate(BODIES)],
                               "response_id bigint, endpoint string, request_key string, "
                               "page_token string, seq bigint, fetched_at timestamp_ntz, "
                               "http_status int, body string")
    got = {r.response_id: (r.status, r.reason) for r in responses.classify_responses(df).collect()}
    assert [got[i][0] for i in range(len(BODIES))] == [want for _, _, want in BODIES]
    assert got[13] == ("quota", "quotaExceeded") and got[15] == ("api_error", "notFound")
    assert got[16] == ("api_error", None)


def test_strict_bodies_agree_with_python_json(spark, sf001):
    resp = read_table(spark, sf001, "api_responses")
    doc = parse_body(F.col("body"), ERROR_BODY)
    got = {r.response_id: r.ok for r in resp.select("response_id", doc.isNotNull().alias("ok")).collect()}
    want = {int(r.response_id): brute.strict_object(r.body) is not None
            for r in brute.table(sf001, "api_responses").itertuples()}
    assert got == want
    assert not all(got.values())


def test_counts_and_times(spark):
    texts = ["12", " 12 ", "", "abc", "12.7", "-3", "+4", None, "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in df.select(parse_count(F.col("t"), True).alias("c")).collect()]
    assert got == [12, 12, None, None, None, -3, 4, 0, None]
    times = ["2024-08-10T23:00:00+08:00", "junk", "", None, "2024-08-10T23:59:59.250Z"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r.ts for r in df.select(parse_iso_utc(F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2024, 8, 10, 15), None, None, None,
                   dt.datetime(2024, 8, 10, 23, 59, 59, 250000)]


def test_entity_decoding_once(spark):
    texts = ["&amp;lt;", "&#39;", "&copy 1", "&bogus;", None, "plain", "&#x1F3AC; &quot;q&quot;"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(decode_entities(F.col("t")).alias("d")).collect()]
    assert got == ["&lt;", "'", "© 1", "&bogus;", None, "plain", '🎬 "q"']


def test_decode_jobs_match_html_unescape(spark, sf001):
    pages = {r.page_id: r.html for r in responses.decode_page_entities_job(spark, sf001).collect()}
    raw = brute.table(sf001, "pages")
    assert pages == {int(r.page_id): (None if r.html is None else html.unescape(r.html))
                     for r in raw.itertuples()}
    titles = responses.decode_titles_job(spark, sf001).collect()
    assert titles and all(r.title == (None if r.raw is None else html.unescape(r.raw)) for r in titles)


def test_error_body_reason_field(spark):
    body = json.dumps({"error": {"message": "m", "errors": [{"reason": "quotaExceeded"}]}})
    df = spark.createDataFrame([(body, 403)], "body string, http_status int")
    doc = parse_body(F.col("body"), ERROR_BODY)
    assert df.select(response_status(doc, F.col("http_status"))).collect()[0][0] == "quota"


def test_csv_in_many_parts_reads_back_whole(spark):
    cols = ["a", "b"]
    rows = [(f"k{i}", 'x,"y"' if i % 3 else None) for i in range(500)]
    df = spark.createDataFrame(rows, string_schema(cols)).repartition(7)
    path = f"{run_folder(spark, 'test_csv_parts')}/out"
    write_single_csv(df, path, cols, single_file=False)
    assert sorted(map(tuple, read_csv(spark, path, string_schema(cols)).collect())) == sorted(rows)


def test_day_range_read_prunes_folders(spark, sf0001):
    videos = video_table(read_table(spark, sf0001, "landed_videos"))
    root = f"{run_folder(spark, 'test_day_range')}/v"
    storage.day_partition_round_trip(spark, videos, root)
    part = read_parquet_by_day(spark, root, VIDEO_DETAILS, "2023-09-08", "2023-10-02")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        part.explain(mode="formatted")
    assert "PartitionFilters: [" in out.getvalue() and "PartitionFilters: []" not in out.getvalue()
    want = videos.where((F.col("publishdate") >= F.lit("2023-09-08").cast("timestamp_ntz"))
                        & (F.col("publishdate") < F.lit("2023-10-03").cast("timestamp_ntz")))
    got = part.drop("Year", "Month", "Day")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
