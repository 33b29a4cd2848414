"""Loads, extractions and chains checked against direct Python computations."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tests import brute
from vidlake.plans import chains, checks, extract, reports
from vidlake.plans.storage import day_partition_round_trip
from vidlake.schemas import POPULAR_HEADER, VIDEO_COLUMNS
from vidlake.session import run_folder
from vidlake.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_extract_videos_matches_python(spark, sf001):
    assert rows(extract.extract_videos_job(spark, sf001)) == sorted(brute.extract_videos(sf001),
                                                                     key=repr)


def test_extract_videos_is_rerun_stable(spark, sf0001):
    assert rows(extract.extract_videos_job(spark, sf0001)) == rows(
        extract.extract_videos_job(spark, sf0001))


def test_extract_channels_matches_python(spark, sf001):
    ids = {cid for _, cid in brute.landed_rows(sf001, "channel_ids", ["Handle", "Channel ID"])
           if cid is not None}
    best = {}
    for r in brute.table(sf001, "api_responses").itertuples():
        if r.endpoint != "channels" or r.request_key not in ids:
            continue
        doc = brute.good_doc(r)
        if doc is None or not doc.get("items"):
            continue
        if r.request_key not in best or (r.seq, r.response_id) < best[r.request_key][0]:
            item = doc["items"][0]
            stats = item.get("statistics") or {}
            best[r.request_key] = ((r.seq, r.response_id), (
                r.request_key, (item.get("snippet") or {}).get("title"),
                brute.count(stats.get("subscriberCount")), brute.count(stats.get("videoCount"))))
    assert rows(extract.extract_channels_job(spark, sf001)) == sorted(
        (v for _, v in best.values()), key=repr)


def test_key_violations_cover_all_three_tables(spark, sf001):
    got = rows(checks.key_violations_job(spark, sf001))
    chan = brute.table(sf001, "channel_stats")
    counts = chan.channelid.value_counts()
    want = {("channel_details", k, int(v)) for k, v in counts.items() if v >= 2}
    vids = brute.table(sf001, "landed_videos")[VIDEO_COLUMNS].drop_duplicates()
    want |= {("video_details", k, int(v)) for k, v in vids.videoid.value_counts().items() if v >= 2}
    pop = {(c, v, t, brute.count(n, False), brute.iso_utc(p))
           for c, v, t, n, p in brute.landed_rows(sf001, "popular_video_details", POPULAR_HEADER)}
    per = {}
    for r in pop:
        if r[1] is not None:
            per[r[1]] = per.get(r[1], 0) + 1
    want |= {("popular_video_details", k, v) for k, v in per.items() if v >= 2}
    assert got == sorted(want, key=repr)


def test_responses_to_monthly_change_equals_report_on_extracted_rows(spark, sf001):
    end_to_end = rows(chains.responses_to_monthly_change_job(spark, sf001))
    extracted = extract.extract_videos(read_table(spark, sf001, "channel_stats"),
                                       read_table(spark, sf001, "api_responses"))
    direct = rows(reports.monthly_change(extracted, read_table(spark, sf001, "channel_stats")))
    assert end_to_end == direct and end_to_end


def test_chains_write_every_stage(spark, sf0001):
    stages = {r.stage: r.rows for r in chains.extraction_chain_job(spark, sf0001).collect()}
    assert set(stages) == {"channel_ids", "channel_details", "video_details", "popular_video_details"}
    assert all(n > 0 for n in stages.values())
    loaded = {r.stage: r.rows for r in chains.load_chain_job(spark, sf0001).collect()}
    assert set(loaded) == {"channel_details", "video_details", "popular_video_details"}
    assert all(n > 0 for n in loaded.values())


def test_top_videos_matches_python(spark, sf001):
    names = {}
    for r in brute.table(sf001, "channel_stats").itertuples():
        names.setdefault(r.channelid, []).append(None if r.channelname != r.channelname else r.channelname)
    popular = {(c, t, brute.count(n, False), brute.iso_utc(p))
               for c, _, t, n, p in brute.landed_rows(sf001, "popular_video_details", POPULAR_HEADER)}
    rows_ = {(name, t, n, p) for c, t, n, p in popular for name in names.get(c, [])}

    def key(r):
        name, title, views, published = r
        return ((views is None, -(views or 0)), (name is None, name or ""), (title is None, title or ""),
                (published is None, published or 0))
    want = sorted(rows_, key=key)[:10]
    got = [tuple(r) for r in reports.top_videos_job(spark, sf001).collect()]
    assert got == want


def test_rerun_replaces_the_id_file_with_the_same_content(spark, sf0001):
    df = extract.extract_channel_ids(read_table(spark, sf0001, "channel_handles"),
                                     read_table(spark, sf0001, "api_responses"))
    path = f"{run_folder(spark, 'test_rerun_ids')}/channel_ids"
    first = rows(extract.write_channel_ids(spark, df, path))
    second = rows(extract.write_channel_ids(spark, df, path))
    assert first == second
    local = path.removeprefix("file:")
    assert len(glob.glob(f"{local}/part-*.csv")) == 1
    with open(glob.glob(f"{local}/part-*.csv")[0], encoding="utf-8") as handle:
        assert handle.readline().rstrip("\n") == "Handle,Channel ID"


def test_day_tree_rewrite_replaces_the_whole_dataset(spark, sf0001):
    videos = reports.video_table(read_table(spark, sf0001, "landed_videos"))
    root = f"{run_folder(spark, 'test_rewrite')}/videos"
    day_partition_round_trip(spark, videos, root)
    later = videos.where(F.col("publishdate") >= F.lit("2024-06-01").cast("timestamp_ntz"))
    back = day_partition_round_trip(spark, later, root)
    assert rows(back.drop("Year", "Month", "Day")) == rows(later)
