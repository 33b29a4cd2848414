"""Results do not depend on the session time zone: times are UTC wall-clock values throughout."""

from __future__ import annotations

import pytest

from vidlake.plans import extract, reports, responses


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", [
    responses.parse_video_stats_job, reports.monthly_dashboard_job,
    reports.monthly_change_trailing_year_job, reports.consistent_channels_job,
])
def test_same_rows_in_another_session_time_zone(spark, sf0001, job):
    in_utc = rows(job(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = rows(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc


def test_extraction_window_in_another_session_time_zone(spark, sf0001):
    channels = spark.read.parquet(f"{sf0001}/channel_stats.parquet")
    resp = spark.read.parquet(f"{sf0001}/api_responses.parquet")
    in_utc = rows(extract.extract_videos(channels, resp))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        elsewhere = rows(extract.extract_videos(channels, resp))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc
