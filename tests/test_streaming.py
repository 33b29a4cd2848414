"""Incremental runs over a landing folder equal the batch jobs over everything landed."""

from __future__ import annotations

from pyspark.sql import functions as F

from vidlake.plans import responses
from vidlake.session import run_folder
from vidlake.sources.tables import read_table
from vidlake.streaming.landing import classify_stream, first_seen_stream, read_first_seen


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_first_seen_stream_equals_batch_dedup(spark, sf0001):
    resp = read_table(spark, sf0001, "api_responses")
    cut = resp.agg(F.percentile_approx("seq", 0.5)).first()[0]
    folder = run_folder(spark, "test_stream")
    landing, target, checkpoint = f"{folder}/landing", f"{folder}/items", f"{folder}/checkpoint"
    resp.where(F.col("seq") <= cut).write.parquet(f"{landing}/part=1")
    first_seen_stream(spark, landing, target, checkpoint).awaitTermination()
    resp.where(F.col("seq") > cut).write.parquet(f"{landing}/part=2")
    first_seen_stream(spark, landing, target, checkpoint).awaitTermination()
    got = read_first_seen(spark, target).select("videoid", "channelid", "title", "published",
                                                "seq", "pos")
    assert rows(got) == rows(responses.dedup_search_items(resp))


def test_classify_stream_labels_every_response(spark, sf0001):
    resp = read_table(spark, sf0001, "api_responses")
    folder = run_folder(spark, "test_classify_stream")
    resp.write.parquet(f"{folder}/landing/part=1")
    classify_stream(spark, f"{folder}/landing", f"{folder}/labels", f"{folder}/checkpoint").awaitTermination()
    got = spark.read.parquet(f"{folder}/labels")
    assert rows(got) == rows(responses.classify_responses(resp))
