"""Title words, ages, scorecards, forecasts and traces of videos on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from vidlake.operators.order import group_medians, numbered
from vidlake.plans import forecast, performance, reports
from vidlake.plans.extract import extract_videos
from vidlake.plans.tracing import trace_videos
from vidlake.schemas import CHANNEL_DETAILS, RESPONSES, VIDEO_DETAILS
from vidlake.session import run_folder
from vidlake.sources.tables import read_table

NOON = dt.datetime(2024, 5, 1, 12)


def video_rows(spark, rows):
    return spark.createDataFrame(rows, VIDEO_DETAILS)


def test_words_of_any_script_count_once_per_title(spark):
    videos = video_rows(spark, [
        ("a", "1", "Über über_ÜBER 3d, हिन्दी", NOON, 99), ("a", "2", "_-_ 😀", NOON, 0),
        ("a", "2", "_-_ 😀", NOON, 0), ("b", "3", "über", NOON, 7), ("b", "4", None, NOON, 10**6),
        ("b", "5", "über lost", NOON, None), ("b", "6", "below", NOON, -1)])
    got = {r.term: (r.videos, r.channels, round(r.lift, 9)) for r in performance.title_term_views(videos).collect()}
    # Channel a's logs are ln 100 and 0, so its first video gains ln 10; channel b has one counted video.
    assert got == {"über": (2, 2, round(math.sqrt(10), 9)), "3d": (1, 1, 10.0), "हिन्दी": (1, 1, 10.0)}


def test_ages_are_whole_months(spark):
    times = ["2024-08-10 23:59:59", "2024-07-11 00:00:00", "2024-07-10 23:00:00", "2023-08-31 00:00:00", "2024-08-11 00:00:00"]
    videos = video_rows(spark, [("a", str(i), "t", dt.datetime.fromisoformat(t), None if i == 3 else i)
                                for i, t in enumerate(times)])
    channels = spark.createDataFrame([("a", None, 1, 1), ("a", None, 2, 1), ("b", "idle", 1, 1)], CHANNEL_DETAILS)
    got = sorted(tuple(r) for r in performance.views_by_video_age(videos, channels, "2024-08-10").collect())
    assert got == [("a", None, 0, 2, 0.5), ("a", None, 1, 1, 2.0), ("a", None, 11, 1, None)]


def test_scorecard_equals_direct_version_across_days(spark):
    pick = random.Random(5)
    rows = [("hot" if i % 3 else f"c{i % 7}", f"v{i:04}", "t", NOON + dt.timedelta(hours=pick.choice([0, 1, 5, 30, 31, 400])
             * pick.randint(0, 9)), pick.choice([None, 0, 5, 5, pick.randint(0, 10**6)])) for i in range(400)]
    again = [(c, v, title, time, views - 1) for c, v, title, time, views in rows[::9] if views]
    channels = spark.createDataFrame([("hot", "H", 0, 1), ("c0", "C", 10, 1), ("c0", "C", 10, 1), ("c3", "D", None, 1)],
                                     CHANNEL_DETAILS)
    subscribers, by_channel, want = {"hot": 0, "c0": 10, "c3": None}, defaultdict(list), {}
    for row in sorted(rows, key=lambda r: (r[3], r[1])):
        by_channel[row[0]].append(row)
    for channel, count in subscribers.items():
        for i, (_, video, _, _, views) in enumerate(by_channel[channel]):
            earlier = [r[4] for r in by_channel[channel][max(0, i - 9):i] if r[4] is not None]
            want[video] = (None if views is None else 1 + sum(e > views for e in earlier),
                           float(statistics.median(earlier)) if earlier else None,
                           views / count if count and views is not None else None)
    got = performance.video_scorecard(video_rows(spark, rows + again + rows[:50]), channels).collect()
    assert len(got) == len(want)
    assert {r.videoid: (r.place, r.usual_views, r.views_per_subscriber) for r in got} == want


def test_medians_of_any_whole_numbers(spark):
    pick = random.Random(8)
    values = {key: [pick.choice([None, 0, 1, -1, 7, pick.randint(-10**4, 10**4), pick.randint(-2**63, 2**63 - 1)])
                    for _ in range(size)] for key, size in enumerate([1, 2, 3, 10, 501, 1000])} | {"none": [None]}
    rows = [(str(key), value) for key, some in values.items() for value in some]
    got = group_medians(spark.createDataFrame(rows, "key string, value long"), "key", "value", "median").collect()
    known = {str(key): [float(v) for v in some if v is not None] for key, some in values.items()}
    assert {r.key: r["median"] for r in got} == {key: statistics.median(some) for key, some in known.items() if some}


def test_numbers_follow_the_order_across_slices(spark):
    rows = [(i % 7, str(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b string").repartition(5)
    got = numbered(df, ["a", "b"], "place", f"{run_folder(spark, 'test')}/numbered").orderBy("place").collect()
    assert [tuple(r) for r in got] == [(*row, i) for i, row in enumerate(sorted(rows))]
    assert numbered(df.limit(0), ["a", "b"], "place", f"{run_folder(spark, 'test')}/numbered").collect() == []


def test_peers_are_the_closest_in_subscribers(spark):
    pick = random.Random(2)
    sizes = {f"c{i:03}": pick.choice([None, 0, 1000, 1000, pick.randint(1, 5000)]) for i in range(300)}
    views = {channel: pick.choice([None, pick.randint(0, 50)]) for channel in sizes}
    channels = [(c, "n", n, 1) for c, n in sizes.items()] + [(c, "n", n - 1, 1) for c, n in sizes.items() if n]
    videos = video_rows(spark, [(c, f"v{c}", "t", NOON, v) for c, v in views.items()] * 2)
    order = sorted((n, c) for c, n in sizes.items() if n and views[c] is not None)
    want = {}
    for i, (n, channel) in enumerate(order):
        near = [views[c] for _, c in order[max(0, i - 2):i] + order[i + 1:i + 3]]
        want[channel] = (n, views[channel], statistics.median(near), sum(v < views[channel] for v in near) / len(near))
    stats = spark.createDataFrame(channels, CHANNEL_DETAILS)
    got = performance.peer_benchmark(videos, stats, f"{run_folder(spark, 'test')}/peers", peers=2).collect()
    assert len(order) > 80 and {r.channelid: tuple(r)[1:] for r in got} == want
    alone = performance.peer_benchmark(videos, stats.where(f"channelid = '{order[0][1]}'"), f"{run_folder(spark, 'test')}/one")
    assert [tuple(r)[3:] for r in alone.collect()] == [(None, None)]


def test_sums_of_views_beyond_a_bigint_are_null(spark):
    videos = video_rows(spark, [("a", str(i), "t", NOON, 2**62) for i in range(3)] + [("b", "4", "t", NOON, 5)])
    channels = spark.createDataFrame([("a", "A", 1, 1), ("b", "B", 1, 1)], CHANNEL_DETAILS)
    board = reports.monthly_dashboard(videos, channels, measure="views").select("channelname", "May_2024", "April_2024")
    assert [tuple(r) for r in board.collect()] == [("A", None, 0), ("B", 5, 0)]
    assert {r.channelid: r.views for r in reports.channel_month_counts(videos).collect()} == {"a": None, "b": 5}


def forecast_error(rows, value):
    return statistics.fmean(abs(math.log1p(value(r)) - math.log1p(r.viewcount)) for r in rows if (r.viewcount or -1) >= 0)


def test_forecast_ignores_new_counts_and_learns_levels_and_titles(spark):
    pick = random.Random(3)

    def video(i, month):
        channel, asks = i % 40, pick.random() < 0.5
        level = 4 + channel % 5 + (1.5 if asks else 0) + pick.gauss(0, 0.5)
        return (f"c{channel}", f"v{month}-{i}", "Why so?" if asks else "Like so.", dt.datetime(2024, month, 1 + i % 28),
                int(math.expm1(level)))

    old, new = [video(i, 5) for i in range(4000)], [video(i, 7) for i in range(400)]
    new.append(("unknown", "v", None, dt.datetime(2024, 7, 31, 23, 59, 59), None))
    changed = [(*row[:4], -5) for row in new]
    first, second = (forecast.predict_video_views(video_rows(spark, old + late + old[:9])).collect() for late in (new, changed))
    assert len(first) == len(new)
    assert {r.videoid: r.predicted for r in first} == {r.videoid: r.predicted for r in second}
    assert all(math.isfinite(r.predicted) and r.predicted >= 0 for r in first)
    median = statistics.median(row[4] for row in old)
    assert forecast_error(first, lambda r: r.predicted) < 0.45 < 1 < forecast_error(first, lambda r: median)


def test_forecast_without_anything_to_learn_from(spark):
    got = forecast.predict_video_views(video_rows(spark, [("a", "1", "t", dt.datetime(2024, 7, 1), 5)])).collect()
    assert [r.predicted for r in got] == [0.0]
    one = [("a", "1", "t", dt.datetime(2024, 7, 1), 5), ("a", "0", "t", dt.datetime(2024, 6, 1), 5)]
    assert 0 < forecast.predict_video_views(video_rows(spark, one)).first().predicted < 10


def test_forecast_beats_the_median_on_landed_videos(spark, data_root):
    videos = read_table(spark, f"{data_root}/sf0.1", "landed_videos")
    got = forecast.predict_video_views(videos).collect()
    old = videos.where("publishdate < TIMESTAMP_NTZ '2024-07-01 00:00:00' AND viewcount >= 0").select(
        "channelid", "videoid", "title", "publishdate", "viewcount").distinct()
    median = old.agg(F.median("viewcount")).first()[0]
    assert forecast_error(got, lambda r: r.predicted) < forecast_error(got, lambda r: median)


def test_every_video_is_traced_to_the_step_that_lost_it(spark):
    def item(video, published="2024-05-01T00:00:00Z"):
        return {"id": {"videoId": video}, "snippet": {"title": "t", "publishedAt": published}}

    pages = [("c1", [item("kept"), item("kept"), item("older", "2024-04-01T00:00:00Z"), item("late", "2025-01-01T00:00:00Z"),
                     item("late", "junk"), item("undated", None), item("failed"), item("never"), item("empty")]),
             ("elsewhere", [item("foreign"), item("late")])]
    counts = [("kept", 200, {"items": [{"statistics": {"viewCount": "5"}}]}), ("kept", 500, {}),
              ("older", 200, {"items": [{"statistics": {}}]}), ("empty", 200, {"items": []}),
              ("failed", 500, {}), ("failed", 403, {"error": {"message": "m", "errors": [{"reason": "quotaExceeded"}]}})]
    answers = [("video_search", key, 200, {"items": items}) for key, items in pages] + [("video_stats", *c) for c in counts]
    responses = spark.createDataFrame([(i, endpoint, key, None, i, NOON, status, json.dumps(body))
                                       for i, (endpoint, key, status, body) in enumerate(answers)], RESPONSES)
    channels = spark.createDataFrame([("c1", "C", 1, 1), ("c1", "C", 2, 1)], CHANNEL_DETAILS)
    loaded = video_rows(spark, [("c1", v, "t", NOON, 1) for v in ("kept", "kept", "gone")])
    got = {r.videoid: tuple(r)[1:] for r in trace_videos(channels, responses, loaded, cap=1).collect()}
    assert got == {
        "kept": ("extracted", None, 2, True), "older": ("over_cap", None, 1, False), "gone": ("unseen", None, 0, True),
        "late": ("out_of_window", None, 3, False), "undated": ("undated", None, 1, False),
        "foreign": ("other_channel", None, 1, False), "failed": ("no_view_count", "quota", 1, False),
        "never": ("no_view_count", None, 1, False), "empty": ("no_view_count", "ok", 1, False)}


def test_traced_as_extracted_are_the_extracted_videos(spark, sf001):
    channels, responses, videos = (read_table(spark, sf001, n) for n in ("channel_stats", "api_responses", "landed_videos"))
    traced = trace_videos(channels, responses, videos).where("outcome = 'extracted'").select("videoid")
    extracted = extract_videos(channels, responses).select("videoid")
    assert sorted(traced.collect()) == sorted(extracted.collect())
