"""Joins of many rows to a small per-key table when one key may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.operators.hashing import row_hash

HOT_SHARE = 0.02  # a key with more of the rows is spread over several tasks
SALTS = 64


def hot_keys(rows: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Every value that has more than ``share`` of the rows, and perhaps a few others.

    One pass with a frequent-items sketch finds them; there are at most
    ``1 / share``, however many rows and keys there are.
    """
    found = rows.select(F.col(key).alias("key")).where("key IS NOT NULL").stat.freqItems(["key"], share).first()
    return sorted(found[0] or []) if found else []


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                salts: int = SALTS, keys_of: DataFrame | None = None) -> DataFrame:
    """``big.join(small, on, how)`` with the big rows of each hot key spread over ``salts`` tasks.

    The hot values of the first ``on`` column are found first. Their big rows
    get a salt from a hash of their own values (so a retried task computes the
    same salt), and only their small rows are repeated once per salt: a key
    holding a third of all rows lands in many join partitions, and the small
    side grows by a bounded number of keys, so Spark's estimate of its size
    holds when it chooses a broadcast. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``, for which the result equals the plain
    join's. ``keys_of`` may be a cheaper table with the same column and
    similar shares of keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"salted_join supports inner, left, left_semi and left_anti, not {how}")
    hot = hot_keys(big if keys_of is None else keys_of, on[0])
    if not hot:
        return big.join(small, list(on), how)
    is_hot = F.coalesce(F.col(on[0]).isin(hot), F.lit(False))
    salted_big = big.withColumn("_salt", F.when(is_hot, F.pmod(row_hash(big), F.lit(salts))).otherwise(0))
    every = F.sequence(F.lit(0).cast("long"), F.when(is_hot, F.lit(salts - 1)).otherwise(0).cast("long"))
    salted_small = small.withColumn("_salt", F.explode(every))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")
