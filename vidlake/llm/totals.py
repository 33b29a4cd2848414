"""Counts at fixed positions, such as document frequencies, over whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.llm.shipping import ship_by_value


def total_counts(rows: DataFrame, count: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``count(frame)``, an array of ``size`` integers, over all frames of ``rows``.

    Each task sums its own frames and Spark adds up the tasks' sums, so the
    driver receives at most ``size`` numbers however many tasks there are.
    """
    def task_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(size, np.int64)
        for frame in frames:
            seen += count(frame)
        places = np.flatnonzero(seen)
        yield pd.DataFrame({"place": places, "n": seen[places]})

    sums = rows.mapInPandas(task_sums, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return totals


ship_by_value(__name__)
