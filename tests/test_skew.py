"""A channel holding a third of all videos: its rows are spread by salt and results stay whole."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from vidlake.plans import reports
from vidlake.schemas import CHANNEL_DETAILS, VIDEO_DETAILS


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def skewed_tables(spark):
    # Made-up videos for the test: channel "hot" owns a third of all rows.
    base = dt.datetime(2023, 8, 1)
    videos = [("hot", f"h{i:05d}", f"t{i % 50}", base + dt.timedelta(hours=i % 8000), (i * 37) % 1000)
              for i in range(6000)]
    videos += [(f"c{i % 400}", f"v{i:05d}", f"t{i % 50}", base + dt.timedelta(hours=i % 8000),
                (i * 53) % 1000 + (5000 if i % 997 == 0 else 0)) for i in range(12000)]
    channels = [("hot", "Hot", 1, 1)] + [(f"c{i}", f"Name {i % 300}", 1, 1) for i in range(400)]
    return (spark.createDataFrame(videos, VIDEO_DETAILS).repartition(12),
            spark.createDataFrame(channels, CHANNEL_DETAILS))


def test_hot_channel_join_is_salted_and_results_are_unchanged(spark):
    videos, channels = skewed_tables(spark)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in list(settings) + ["spark.sql.adaptive.enabled"]}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        adaptive = reports.channel_view_outliers(videos, channels, as_of="2024-09-10")
        got = rows(adaptive)
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            adaptive.explain(mode="formatted")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plain = rows(reports.channel_view_outliers(videos, channels, as_of="2024-09-10"))
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert got == plain and got
    assert "_salt" in out.getvalue()


def test_salted_joins_equal_plain_joins(spark):
    from vidlake.operators.joins import salted_join

    videos, channels = skewed_tables(spark)
    known = channels.where("channelid != 'c7'").select("channelid")
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert rows(salted_join(videos, known, ["channelid"], how)) == rows(
            videos.join(known, "channelid", how))


def test_salted_join_accepts_map_columns(spark):
    from vidlake.operators.joins import salted_join

    big = spark.createDataFrame([("a", {"k": 1}), ("b", {"k": 2})], "channelid string, props map<string,int>")
    small = spark.createDataFrame([("a",)], "channelid string")
    assert [r.channelid for r in salted_join(big, small, ["channelid"]).collect()] == ["a"]


def test_only_hot_keys_are_copied(spark):
    from vidlake.operators.joins import hot_keys

    big = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.concat(F.lit("c"), F.col("id") % 20_000)).alias("channelid"))
    found = hot_keys(big, "channelid")
    assert "hot" in found and len(found) <= 50
    assert hot_keys(big.limit(0), "channelid") == []
