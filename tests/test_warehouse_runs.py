"""Lasting warehouse jobs against direct Python versions of their rules, and after made-up failures."""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import json
import re
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vidlake.plans import history
from vidlake.schemas import  RESPONSES
from vidlake.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def files_table(spark, files):
    return spark.createDataFrame([(i, dataset, f"{i}.csv", content) for i, (dataset, content) in enumerate(files)],
                                 "file_id long, dataset string, path string, content string")


# Made-up files: wrong lengths, missing ids, counts and times that are none, numbers beyond a long, blank lines.
BAD_FILES = [
    ("channel_details", "\r\n\r\nChannelID,ChannelName,SubscriberCount,VideoCount\r\nc1,\"a,\"\"b\"\"\", +5 ,1\r\n\r\n"
                        "c2,x,abc,9223372036854775808\r\n,x,1,1\r\nc3,x,1\r\nc4,x,1,1,\"y,z\"\r\n\"\",\"x\ny\",,\"\"\r\n"),
    ("channel_details", "Video Count,channel_id\n7,c9\nx,c8\n"),
    ("popular_video_details", "ChannelID,VideoID,Title,ViewCount,PublishDate\nc1,v1,t,1,2024-01-02T03:04:05Z\n"
                              "c1,v1,t,1,2024-01-02T03:04:05Z\nc1,,t,1.5,2024-01\nc1,v2,,,\n"),
    ("popular_video_details", ""),
]


def direct_records(content):
    table = [record for record in csv.reader(io.StringIO(content.replace("\r\n", "\n"), newline="")) if record]
    return [re.sub("[ _]", "", name.lower()) for name in table[0]] if table else [], table[1:]


def made_up_responses(spark, values, item_id="u1"):
    """Responses that report one channel's subscribers, fetched a minute apart."""
    day = dt.datetime(2024, 1, 1)
    made = [(i, "channels", "u1", None, i, day + dt.timedelta(minutes=i), 200,
             json.dumps({"items": [{"id": item_id, "statistics": {"subscriberCount": str(value)}}]})) for i, value in values]
    return spark.createDataFrame(made, RESPONSES)


def direct_history(values):
    out, day = [], dt.datetime(2024, 1, 1)
    for value, run in itertools.groupby(sorted(values), key=lambda pair: pair[1]):
        run = list(run)
        out.append([value, day + dt.timedelta(minutes=run[0][0]), None, len(run)])
    for before, after in itertools.pairwise(out):
        before[2] = after[1]
    return [("subscribers", "u1", version, *row) for version, row in enumerate(out, 1)]


def test_history_of_landed_responses_is_unbroken(spark, sf0001):
    got = history.count_history_job(spark, sf0001, f"test_{uuid.uuid4().hex}")
    observations = history.count_observations(read_table(spark, sf0001, "api_responses"))
    assert got.agg(F.sum("observations")).first()[0] == observations.count() > 0
    seen = defaultdict(list)
    for row in observations.collect():
        seen[row.metric, row.id].append((row.fetched_at, row.seq, row.response_id, row.pos, row.value))
    want = [(*key, version, value) for key, all_rows in seen.items() for version, (value, _) in enumerate(
        itertools.groupby(sorted(all_rows), key=lambda row: row[-1]), 1)]
    assert sorted((r.metric, r.id, r.version, r.value) for r in got.collect()) == sorted(want)
