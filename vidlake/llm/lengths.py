"""Exact token-length histogram of a corpus and what every context limit would keep of it."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.running import running_total
from vidlake.llm.shipping import ship_by_value, stored
from vidlake.llm.tokens import Encoder, read_vocabulary, vocabulary_path
from vidlake.sources.tables import read_table

# Lengths summed in one group when totals run over all lengths.
SPAN = 256


def length_histogram(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``(n_tokens, documents)`` for every encoded length that occurs.

    A null or empty text has length 0; repeated rows count each time.
    """
    known = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(known.value)
        for frame in frames:
            counts = frame["text"].map(encoder.count).value_counts()
            yield pd.DataFrame({"n_tokens": counts.index, "documents": counts.to_numpy()})

    texts = docs.select(F.col(text_col).alias("text"))
    return (texts.mapInPandas(count, "n_tokens long, documents long")
            .groupBy("n_tokens").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length means for the corpus.

    Per ``n_tokens``: ``documents`` of that length; ``fitting_documents`` and
    ``fitting_tokens`` no longer than it; ``longer_documents``;
    ``kept_tokens`` when longer documents are truncated to it and
    ``lost_tokens`` then cut off; ``quantile``, the share of documents that
    fit. Between two occurring lengths the row of the lower one holds, with
    ``longer_documents`` more kept tokens for each token of limit.
    """
    rows = stored(histogram, "length_histogram").select(
        "n_tokens", "documents", (F.col("n_tokens") * F.col("documents")).alias("tokens"),
        F.floor(F.col("n_tokens") / SPAN).alias("_span"), F.lit(0).alias("_all"))
    totals = rows.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens")).first()
    for value, total in (("documents", "_documents"), ("tokens", "_tokens")):
        rows = running_total(rows, "_all", "_span", ["n_tokens"], value, total)
    fitting = F.col("_documents") + F.col("documents")
    fitting_tokens = F.col("_tokens") + F.col("tokens")
    longer = F.lit(totals.all_documents) - fitting
    kept = fitting_tokens + longer * F.col("n_tokens")
    return rows.select(
        "n_tokens", "documents", fitting.alias("fitting_documents"), fitting_tokens.alias("fitting_tokens"),
        longer.alias("longer_documents"), kept.alias("kept_tokens"),
        (F.lit(totals.all_tokens) - kept).alias("lost_tokens"),
        (fitting / F.lit(totals.all_documents)).alias("quantile"))


def context_limits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, quantiles and truncated totals of all documents for every context limit."""
    return context_limits(length_histogram(read_table(spark, data_dir, "documents"), vocabulary_path()))


ship_by_value(__name__)
