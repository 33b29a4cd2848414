"""Counts at fixed positions over whole tables."""

import numpy as np

from vidlake.llm.totals import total_counts


def test_counts_of_all_partitions_add_up(spark):
    got = total_counts(spark.range(0, 1000, 1, 7), lambda frame: np.bincount(frame["id"] % 5, minlength=8), 8)
    assert got.tolist() == [200] * 5 + [0] * 3


def test_an_empty_table_counts_nothing(spark):
    assert total_counts(spark.range(0), lambda frame: np.bincount(frame["id"], minlength=3), 3).tolist() == [0] * 3
