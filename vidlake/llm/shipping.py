"""Shipping task functions to executors and storing shared intermediate tables."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from vidlake.session import run_folder


def ship_by_value(module_name: str) -> None:
    """Send a module's functions inside each task, so executors need no copy of the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared run folder and read it back.

    The files are on storage that every executor shares, so a table that is
    used several times is computed once and survives lost executors.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(sizes, limit: int):
    """Index ranges over ``sizes`` whose sums stay under ``limit``; one larger item stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


ship_by_value(__name__)
