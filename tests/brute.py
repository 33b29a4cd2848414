"""Direct Python computations of what the non-SQL jobs return, for tests.

They read the same Parquet tables with pandas and follow each rule row by
row, with the standard library's csv, json and html modules.
"""

from __future__ import annotations

import csv
import datetime as dt
import html
import io
import json
import re

import pandas as pd

INTEGER = re.compile(r"[+-]?[0-9]+")


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def strict_object(body):
    def reject(_):
        raise ValueError("not JSON")
    try:
        doc = json.loads(body, parse_constant=reject)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) else None


def good_doc(row):
    if row.http_status != 200:
        return None
    doc = strict_object(row.body)
    if doc is None or doc.get("error") is not None:
        return None
    return doc


def count(text, absent_zero=True):
    if text is None:
        return 0 if absent_zero else None
    t = str(text).strip(" ")
    if INTEGER.fullmatch(t):
        v = int(t)
        return v if -2**63 <= v < 2**63 else None
    return None


def iso_utc(text):
    if not text:
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def csv_records(content: str):
    """(header, records) of one RFC 4180 file; missing fields are None, quoted empty ''."""
    rows = []
    reader = csv.reader(io.StringIO(content, newline=""))
    raw_records = split_raw(content)
    for parsed, raw in zip(reader, raw_records):
        rows.append([None if (v == "" and not quoted_empty(raw, i)) else v
                     for i, v in enumerate(parsed)])
    return rows[0], [r for r in rows[1:] if r]


def split_raw(content: str):
    out, cur, quoted = [], [], False
    i = 0
    while i < len(content):
        ch = content[i]
        if ch == '"':
            quoted = not quoted
        if ch == "\n" and not quoted:
            out.append("".join(cur).rstrip("\r"))
            cur = []
        else:
            cur.append(ch)
        i += 1
    if cur:
        out.append("".join(cur).rstrip("\r"))
    return [r for r in out if r != ""]


def quoted_empty(raw: str, index: int) -> bool:
    fields, cur, quoted, i = [], [], False, 0
    while i < len(raw):
        ch = raw[i]
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return index < len(fields) and fields[index] == '""'


def norm(name: str) -> str:
    return name.lower().replace(" ", "").replace("_", "")


def landed_rows(data_dir: str, dataset: str, header: list[str]):
    files = table(data_dir, "landed_csv")
    out = []
    for content in files[files.dataset == dataset].content:
        head, records = csv_records(content)
        index = {norm(h): i for i, h in enumerate(head)}
        for rec in records:
            out.append(tuple(rec[index[norm(h)]] if norm(h) in index and index[norm(h)] < len(rec)
                             else None for h in header))
    return out


def extract_videos(data_dir: str, start=dt.date(2023, 8, 11), end=dt.date(2024, 8, 10), cap=5000):
    resp = table(data_dir, "api_responses")
    watched = set(table(data_dir, "channel_stats").channelid)
    lo = dt.datetime.combine(start, dt.time(0, 0, 0))
    hi = dt.datetime.combine(end, dt.time(23, 59, 59))
    first = {}
    stats = {}
    for row in resp.itertuples():
        doc = good_doc(row)
        if doc is None:
            continue
        if row.endpoint == "video_search" and row.request_key in watched:
            for pos, item in enumerate(doc.get("items") or []):
                published = iso_utc(((item.get("snippet") or {}).get("publishedAt")))
                if published is None or not (lo <= published <= hi):
                    continue
                vid = (item.get("id") or {}).get("videoId")
                key = (row.seq, pos)
                if vid not in first or key < first[vid][0]:
                    title = (item.get("snippet") or {}).get("title")
                    first[vid] = (key, row.request_key, title, published)
        elif row.endpoint == "video_stats" and doc.get("items"):
            key = (row.seq, row.response_id)
            if row.request_key not in stats or key < stats[row.request_key][0]:
                view = ((doc["items"][0].get("statistics") or {}).get("viewCount"))
                stats[row.request_key] = (key, count(view))
    per_channel = {}
    for vid, (_, channel, title, published) in first.items():
        if vid in stats:
            per_channel.setdefault(channel, []).append((published, vid, title, stats[vid][1]))
    out = []
    for channel, rows in per_channel.items():
        rows.sort(key=lambda r: r[1])
        rows.sort(key=lambda r: r[0], reverse=True)
        for published, vid, title, views in rows[:cap]:
            out.append((channel, vid, None if title is None else html.unescape(title), published, views))
    return out
