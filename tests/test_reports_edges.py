"""Hand-built edge cases of the reports: namesakes, NULLs, gaps, window edges, ties."""

from __future__ import annotations

import datetime as dt

import pytest

from vidlake.plans import reports
from vidlake.schemas import CHANNEL_DETAILS, POPULAR_VIDEO_DETAILS, VIDEO_DETAILS

T = dt.datetime


def videos(spark, rows):
    return spark.createDataFrame(rows, VIDEO_DETAILS)


def channels(spark, rows):
    return spark.createDataFrame(rows, CHANNEL_DETAILS)


def test_top_videos_distinct_rows_and_stable_ties(spark):
    chans = channels(spark, [("c1", "One", 1, 1), ("c2", "Two", 1, 1)])
    same = [("c1", "v1", "t", 5, T(2024, 1, 1)), ("c1", "v2", "t", 5, T(2024, 1, 1))]
    assert reports.top_videos(spark.createDataFrame(same, POPULAR_VIDEO_DETAILS), chans).count() == 1
    eleven = [("c2", f"v{i}", f"title{i:02d}", 7, T(2024, 1, 1)) for i in range(11)]
    pop = spark.createDataFrame(eleven, POPULAR_VIDEO_DETAILS)
    first = [r.title for r in reports.top_videos(pop, chans).collect()]
    again = [r.title for r in reports.top_videos(pop.repartition(5), chans).collect()]
    assert first == again == [f"title{i:02d}" for i in range(10)]


def test_avg_views_merges_namesakes_and_ignores_nulls(spark):
    chans = channels(spark, [("c1", "Same", 1, 1), ("c2", "Same", 1, 1), ("c3", "Idle", 1, 1),
                             ("c4", "Four", 1, 1)])
    vids = videos(spark, [("c1", "a", "t", T(2024, 1, 1), 1), ("c2", "b", "t", T(2024, 1, 1), 2),
                          ("c4", "c", "t", T(2024, 1, 1), 4), ("c4", "d", "t", T(2024, 1, 2), None),
                          ("orphan", "e", "t", T(2024, 1, 1), 100)])
    got = {r.channelname: r.avg_views_per_video for r in reports.avg_views(vids, chans).collect()}
    assert got == {"Same": 1.5, "Four": 4.0}


def test_dashboard_end_day_counts_only_at_midnight(spark):
    chans = channels(spark, [("c1", "One", 1, 1)])
    vids = videos(spark, [("c1", "a", "t", T(2024, 8, 10, 0, 0, 0), 1),
                          ("c1", "b", "t", T(2024, 8, 10, 0, 0, 1), 1),
                          ("c1", "c", "t", T(2023, 8, 11, 0, 0, 0), 1)])
    row = reports.monthly_dashboard(vids, chans).collect()[0].asDict()
    assert row["August_2024"] == 1 and row["August_2023"] == 1
    assert sum(v for k, v in row.items() if k != "channelname") == 2
    assert row["March_2024"] == 0
    assert list(row)[1:3] == ["August_2024", "July_2024"] and list(row)[-1] == "August_2023"


def test_monthly_change_skips_empty_months(spark):
    chans = channels(spark, [("c1", "One", 1, 1)])
    rows = [("c1", f"j{i}", "t", T(2024, 1, 5 + i), 1) for i in range(2)]
    rows += [("c1", f"m{i}", "t", T(2024, 3, 5 + i), 1) for i in range(3)]
    got = [(r.month, r.videocount, r.percentchange)
           for r in reports.monthly_change(videos(spark, rows), chans).collect()]
    assert got == [(dt.date(2024, 1, 1), 2, None), (dt.date(2024, 3, 1), 3, 50.0)]


def test_consistent_channels_needs_all_twelve_months(spark):
    chans = channels(spark, [("c1", "Eleven", 1, 1), ("c2", "Twelve", 1, 1), ("c2", "Twelve", 1, 1)])
    months = [(2023 + (7 + i) // 12, (7 + i) % 12 + 1) for i in range(12)]
    rows = [("c1", f"a{i}", "t", T(y, m, 3), 1) for i, (y, m) in enumerate(months[:11])]
    rows.append(("c1", "now", "t", T(2024, 8, 3), 1))
    rows += [("c2", f"b{i}", "t", T(y, m, 3), 1) for i, (y, m) in enumerate(months)]
    got = [r.channelname for r in reports.consistent_channels(videos(spark, rows), chans, "2024-08-10").collect()]
    assert got == ["Twelve", "Twelve"]


@pytest.mark.parametrize("views,expected", [
    ([0, 0, 0, 0, 0, 600], [600]),
    ([0, 0, 0, 0, 3, 10], []),
    ([5], []),
    ([4, 4, 4], []),
])
def test_view_outliers_use_the_sample_deviation(spark, views, expected):
    chans = channels(spark, [("c1", "One", 1, 1)])
    rows = [("c1", f"v{i}", f"t{i}", T(2024, 1, 1), v) for i, v in enumerate(views)]
    got = [r.viewcount for r in reports.view_outliers(videos(spark, rows), chans).collect()]
    assert got == expected


def test_top_and_latest_per_channel_cut_a_hot_channel_exactly(spark):
    rows = [("hot", f"v{i:04d}", "t", T(2024, 1, 1) + dt.timedelta(minutes=i), i % 97)
            for i in range(3000)]
    rows += [("cold", "only", "t", T(2024, 1, 1), None)]
    vids = videos(spark, rows).repartition(7)
    latest = reports.latest_videos_per_channel(vids, n=40).collect()
    hot = [r for r in latest if r.channelid == "hot"]
    assert [r.rank for r in hot] == list(range(1, 41))
    assert [r.videoid for r in hot] == [f"v{i:04d}" for i in range(2999, 2959, -1)]
    top = reports.top_videos_per_channel(vids, k=5).collect()
    assert [r.viewcount for r in top if r.channelid == "hot"] == [96] * 5
    assert [(r.rank, r.viewcount) for r in top if r.channelid == "cold"] == [(1, None)]


def test_latest_per_channel_above_the_partial_limit_threshold(spark):
    rows = [("hot", f"v{i:05d}", "t", T(2024, 1, 1) + dt.timedelta(seconds=i), i) for i in range(5000)]
    vids = videos(spark, rows).repartition(5)
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        got = reports.latest_videos_per_channel(vids, n=1234).collect()
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert len(got) == 1234
    assert [r.videoid for r in got[:3]] == ["v04999", "v04998", "v04997"]
    assert sorted(r.rank for r in got) == list(range(1, 1235))


def test_channel_lookup_picks_one_id_per_name(spark):
    chans = channels(spark, [("c1", "Same", 1, 1), ("c2", "Same", 1, 1), ("c3", None, 1, 1),
                             ("c4", "same ", 1, 1)])
    got = sorted((r.channelname, r.channelid) for r in reports.channel_lookup(chans).collect())
    assert got == [("Same", "c1"), ("same ", "c4")]


def test_empty_input_gives_empty_result_with_schema(spark):
    empty_v, empty_c = videos(spark, []), channels(spark, [])
    out = reports.monthly_change(empty_v, empty_c)
    assert out.count() == 0
    assert out.columns == ["channelname", "month", "videocount", "percentchange"]
    assert reports.view_outliers(empty_v, empty_c).count() == 0
