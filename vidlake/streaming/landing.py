"""Incremental processing of a landing folder of API responses.

The collector lands responses as Parquet files in a folder over the day. A
Structured Streaming query picks up new files and runs the same flattening
as the batch jobs:

* ``classify_stream`` appends every new response with its label;
* ``first_seen_stream`` appends each batch's first-seen search item of every
  video. ``read_first_seen`` settles them over all batches and so returns what
  ``dedup_search_items`` returns over everything landed so far, in whatever
  order the responses came.

Each micro-batch of ``first_seen_stream`` writes its own ``batch=<id>``
folder with overwrite and reads no other, so a batch replayed after a failure
rewrites the same rows rather than duplicating them. Both queries are meant to run with ``trigger(availableNow=True)`` from
the daily schedule, or continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vidlake.plans.responses import classify_responses, dedup_search_items, first_seen
from vidlake.schemas import RESPONSES


def landed_responses(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the response files landing under ``folder``."""
    reader = spark.readStream.schema(RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def classify_stream(spark: SparkSession, folder: str, target: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append the label of every newly landed response to Parquet under ``target``."""
    writer = (classify_responses(landed_responses(spark, folder)).writeStream
              .format("parquet").option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)


def first_seen_stream(spark: SparkSession, folder: str, target: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append the first-seen search items of each batch under ``target``."""

    def append_new(batch: DataFrame, batch_id: int) -> None:
        dedup_search_items(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = (landed_responses(spark, folder).writeStream.foreachBatch(append_new)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_first_seen(spark: SparkSession, target: str) -> DataFrame:
    """The first-seen item of each video over all batches of ``first_seen_stream``."""
    items = spark.read.parquet(target).drop("batch")
    values = ["channelid", "title", "published", "seq", "pos"]
    return first_seen(items, values).select("videoid", *values)
