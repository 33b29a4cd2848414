"""Hand-built crawls: restart lists and resume tokens."""

from __future__ import annotations

import datetime as dt
import json

from vidlake.plans import responses
from vidlake.schemas import RESPONSES, VIDEO_DETAILS

# Made-up API responses for the test.
QUOTA = json.dumps({"error": {"message": "out of quota", "errors": [{"reason": "quotaExceeded"}]}})


def page(ids, next_token=None):
    body = {"items": [{"id": {"videoId": v}, "snippet": {"title": f"T {v}",
                                                         "publishedAt": "2024-01-01T00:00:00Z"}}
                      for v in ids]}
    if next_token:
        body["nextPageToken"] = next_token
    return json.dumps(body)


def table(spark, rows):
    full = [(i, endpoint, key, token, seq, None, status, body)
            for i, (endpoint, key, token, seq, status, body) in enumerate(rows)]
    return spark.createDataFrame(full, RESPONSES)


def test_resume_tokens(spark):
    resp = table(spark, [
        # A: two good pages, then the third page hits the quota.
        ("video_search", "A", None, 1, 200, page(["a1", "a2"], "A2")),
        ("video_search", "A", "A2", 2, 200, page(["a3"], "A3")),
        ("video_search", "A", "A3", 3, 403, QUOTA),
        # B: finished, then its first page replayed later.
        ("video_search", "B", None, 4, 200, page(["b1"], "B2")),
        ("video_search", "B", "B2", 5, 200, page(["b2"])),
        ("video_search", "B", None, 6, 200, page(["b1"], "B2")),
        # C: nothing good yet.
        ("video_search", "C", None, 7, 500, "<html>oops</html>"),
        # D: a cut-off body on its second page.
        ("video_search", "D", None, 8, 200, page(["d1"], "D2")),
        ("video_search", "D", "D2", 9, 200, '{"items": [{"id": '),
    ])
    got = {r.channelid: (r.pages, r.next_token, r.complete)
           for r in responses.resume_video_crawl(resp).collect()}
    assert got == {"A": (2, "A3", False), "B": (3, None, True), "C": (0, None, False),
                   "D": (1, "D2", False)}


def test_unseen_items_skip_landed_videos(spark):
    resp = table(spark, [
        ("video_search", "A", None, 1, 200, page(["a1", "a2", "a3"], "A2")),
        ("video_search", "B", None, 2, 200, page(["a2", "b1"])),
    ])
    landed = spark.createDataFrame(
        [("A", "a1", "t", dt.datetime(2024, 1, 1), 1), ("A", "a1", "t", dt.datetime(2024, 1, 1), 1)],
        VIDEO_DETAILS)
    got = sorted(tuple(r) for r in responses.unseen_search_items(resp, landed).collect())
    assert got == [("a2", "A", 1, 1), ("a3", "A", 1, 2), ("b1", "B", 2, 1)]
