"""Plan shape: pushdown into the scans, no row-at-a-time Python, no cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from vidlake.plans import checks, extract, reports, responses


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [
    (reports, "monthly_change"), (reports, "view_outliers"), (reports, "avg_views"),
    (reports, "monthly_dashboard"), (reports, "consistent_channels"),
    (reports, "channel_view_outliers"), (reports, "top_videos_per_channel"),
    (reports, "latest_videos_per_channel"), (reports, "top_videos"),
    (responses, "classify_responses"), (responses, "join_video_stats"),
    (responses, "pending_stats_requests"), (responses, "resume_video_crawl"),
    (responses, "decode_titles"), (checks, "key_violations"), (checks, "orphan_videos"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_row_python_and_no_cartesian(spark, sf001, module, name):
    text = plan(getattr(module, f"{name}_job")(spark, sf001))
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    if name != "decode_titles":
        assert "ArrowEvalPython" not in text


def test_response_scans_push_the_endpoint_filter(spark, sf001):
    text = plan(responses.join_video_stats_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(endpoint), IsNotNull(http_status), EqualTo(endpoint,video_search)" in text
    assert "fetched_at" not in text and "page_token" not in text


def test_report_scans_read_only_needed_columns(spark, sf001):
    text = plan(reports.consistent_channels_job(spark, sf001))
    assert "ReadSchema: struct<channelid:string,publishdate:timestamp_ntz>" in text
    assert "GreaterThanOrEqual(publishdate,2023-08-01T00:00), LessThan(publishdate,2024-08-01T00:00)" in text
    text = plan(reports.subscriber_counts_job(spark, sf001))
    assert "ReadSchema: struct<channelname:string,subscribercount:bigint>" in text


def test_small_top_n_is_limited_before_the_shuffle(spark, sf001):
    text = plan(reports.top_videos_per_channel_job(spark, sf001))
    assert "WindowGroupLimit" in text


def test_first_seen_is_an_aggregation_not_a_window(spark, sf001):
    text = plan(responses.dedup_search_items_job(spark, sf001))
    assert "Window" not in text and "partial_min" in text


def test_outlier_threshold_is_a_scalar_subquery(spark, sf001):
    text = plan(reports.view_outliers_job(spark, sf001))
    assert "Subquery" in text


def test_extract_videos_decodes_after_the_cap(spark, sf001):
    text = plan(extract.extract_videos(spark.read.parquet(f"{sf001}/channel_stats.parquet"),
                                       spark.read.parquet(f"{sf001}/api_responses.parquet")))
    assert text.index("ArrowEvalPython") < text.index("Window")


def _final_tree_text(df) -> str:
    text = plan(df)
    return text.split("== Physical Plan ==")[-1]


def test_each_csv_record_is_parsed_once(spark, sf001):
    text = _final_tree_text(reports.top_videos_job(spark, sf001))
    # One parse for the header record and one for each data record.
    assert text.count("from_csv(") == 2


def body_parses(text: str) -> int:
    """How often a plan reads response bodies; the items in them are read one by one besides."""
    return text.count("from_json(ArrayType(")


def test_each_body_is_parsed_once(spark, sf001):
    text = _final_tree_text(responses.dedup_search_items_job(spark, sf001))
    assert body_parses(text) == 1 and text.count("from_json(") == 2
    text = _final_tree_text(responses.resume_video_crawl_job(spark, sf001))
    assert text.count("from_json(") == 1


@pytest.mark.parametrize("job", [responses.classify_responses_job, responses.pending_stats_requests_job])
def test_labelling_parses_each_body_once(spark, sf001, job):
    text = _final_tree_text(job(spark, sf001))
    assert body_parses(text) == (2 if job is responses.pending_stats_requests_job else 1)


def test_raw_rows_meet_per_channel_tables_through_salted_joins(spark, sf001):
    for df in (reports.channel_view_outliers_job(spark, sf001), checks.orphan_videos_job(spark, sf001),
               extract.extract_videos(spark.read.parquet(f"{sf001}/channel_stats.parquet"),
                                      spark.read.parquet(f"{sf001}/api_responses.parquet"))):
        assert "_salt" in plan(df)
