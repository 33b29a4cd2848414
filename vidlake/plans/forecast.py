"""Expected views of new videos, learnt from earlier ones.

``ln(1 + views)`` is a channel's usual level plus weighted measures of the
title and the publish time. The weights come from differences within channels,
so a large channel's level does not pass for an effect of its titles. A
channel's level is pulled towards the mean of all: the fewer videos it has, the
more. Channels not seen before get the mean.

All sums are over whole numbers, so they do not depend on the order in which
Spark adds them up, and a rerun predicts the same to the last digit. Only one
row of sums reaches the driver, whatever the number of videos and channels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.dates import as_date
from vidlake.operators.dedup import distinct_rows
from vidlake.operators.joins import salted_join
from vidlake.plans.reports import in_range
from vidlake.schemas import VIDEO_COLUMNS
from vidlake.sources.tables import read_table

UNIT = 1000  # measures are whole thousandths
RIDGE = 100.0  # about as many videos must speak for a weight before it counts
HIGHEST = 43.6  # ln of the largest view count that fits a BIGINT

# The month predicted by the ``_job`` form.
PREDICT_FROM = "2024-07-01"
PREDICT_TO = "2024-08-01"


class ViewModel(NamedTuple):
    """Weights of the measures, the mean level, and the number of videos at which a channel's own level counts half."""

    weights: list[float]
    mean: float
    pull: float


def _measures() -> list[Column]:
    """What is known of a video when it comes out, each about 0 to 5, in whole thousandths."""
    title = F.coalesce("title", F.lit(""))
    turn = F.hour("publishdate") * (2 * np.pi / 24)
    known = [
        F.col("title").isNull().cast("int"),
        F.log1p(F.length(title)),
        title.rlike("[0-9]").cast("int"),
        title.rlike("[!?]").cast("int"),
        (title.rlike(r"\p{Lu}") & ~title.rlike(r"\p{Ll}")).cast("int"),
        (F.weekday(F.to_date("publishdate")) >= 5).cast("int"),
        F.sin(turn),
        F.cos(turn),
    ]
    return [F.round(value * UNIT).cast("bigint") for value in known]


def _channel_sums(learning: DataFrame) -> DataFrame:
    """Per channel: ``n``, the sum ``s{i}`` of each measure and ``p{i}_{j}`` of each product; the last measure is the views."""
    measures = [*_measures(), F.round(F.log1p("viewcount") * UNIT).cast("bigint")]
    size = len(measures)
    rows = learning.select("channelid", *[value.alias(f"m{i}") for i, value in enumerate(measures)])
    products = [F.sum((F.col(f"m{i}") * F.col(f"m{j}")).cast("decimal(18,0)")).alias(f"p{i}_{j}")
                for i in range(size) for j in range(i, size)]
    return rows.groupBy("channelid").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f"m{i}").alias(f"s{i}") for i in range(size)], *products)


def fit_views(sums: DataFrame) -> ViewModel:
    """The model that the sums of all channels give; without any videos it expects none."""
    size = len(_measures()) + 1
    pairs = [(i, j) for i in range(size) for j in range(i, size)]

    def around_means(i: int, j: int) -> Column:
        spread = F.col(f"p{i}_{j}").cast("double") - F.col(f"s{i}").cast("double") * F.col(f"s{j}") / F.col("n")
        return F.sum(F.round(spread).cast("decimal(28,0)"))

    total = sums.agg(
        F.count(F.lit(1)).alias("channels"), F.sum("n").alias("n"),
        F.sum(F.col("n").cast("decimal(19,0)") * F.col("n")).alias("squares"),
        *[F.sum(F.col(f"s{i}").cast("decimal(28,0)")).alias(f"s{i}") for i in range(size)],
        *[F.sum(f"p{i}_{j}").alias(f"p{i}_{j}") for i, j in pairs],
        *[around_means(i, j).alias(f"w{i}_{j}") for i, j in pairs]).first()
    if not total.n:
        return ViewModel([0.0] * (size - 1), 0.0, 1.0)
    n, channels = float(total.n), total.channels
    means = np.array([float(total[f"s{i}"]) for i in range(size)]) / UNIT / n
    within, whole = np.zeros((size, size)), np.zeros((size, size))
    for i, j in pairs:
        within[i, j] = within[j, i] = float(total[f"w{i}_{j}"]) / UNIT**2
        whole[i, j] = whole[j, i] = float(total[f"p{i}_{j}"]) / UNIT**2 - n * means[i] * means[j]
    weights = np.linalg.solve(within[:-1, :-1] + RIDGE * np.eye(size - 1), within[:-1, -1])
    rest = np.append(-weights, 1.0)  # what the measures leave of the views
    noise = rest @ within @ rest / max(n - channels, 1.0)
    between = (rest @ whole @ rest - rest @ within @ rest - (channels - 1) * noise) / max(n - float(total.squares) / n, 1.0)
    return ViewModel(weights.tolist(), float(rest @ means), noise / between if between > 0 else float("inf"))


def predict_views(learning: DataFrame, new: DataFrame) -> DataFrame:
    """``new`` with ``predicted``: the views that its channel, title and publish time let expect.

    Learns from the rows of ``learning`` with a view count of 0 or more. The
    view counts of ``new`` are never read. ``predicted`` is a finite number of
    0 or more in every row.
    """
    sums = _channel_sums(learning.where("viewcount >= 0 AND channelid IS NOT NULL"))
    model = fit_views(sums)

    def weighed(values: list[Column]) -> Column:
        return sum((value * weight for value, weight in zip(values, model.weights)), F.lit(0.0)) / UNIT

    views = F.col(f"s{len(model.weights)}") / UNIT
    own = (views - weighed([F.col(f"s{i}") for i in range(len(model.weights))])) / F.col("n")
    trust = F.col("n") / (F.col("n") + F.lit(model.pull))
    levels = sums.select("channelid", (F.lit(model.mean) + trust * (own - model.mean)).alias("_level"))
    expected = F.coalesce("_level", F.lit(model.mean)) + weighed(_measures())
    return salted_join(new, levels, ["channelid"], "left").withColumn(
        "predicted", F.expm1(F.least(F.greatest(expected, F.lit(0.0)), F.lit(HIGHEST)))).drop("_level")


def predict_video_views(videos: DataFrame, start: str = PREDICT_FROM, end: str = PREDICT_TO) -> DataFrame:
    """Distinct videos published in [start, end) with the views that all earlier videos let expect."""
    first = F.lit(f"{as_date(start)} 00:00:00").cast("timestamp_ntz")
    rows = distinct_rows(videos, VIDEO_COLUMNS)
    return predict_views(rows.where(F.col("publishdate") < first), in_range(rows, as_date(start), as_date(end))).select(
        *VIDEO_COLUMNS, "predicted")


def predict_video_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_video_views(read_table(spark, data_dir, "landed_videos"))
