"""Working through sorted partitions one whole group at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidlake.llm.shipping import ship_by_value, stored

# Items compared exhaustively in one go, and pivots shared by the blocks of a larger group.
BLOCK, PIVOTS = 256, 16


def bring_together(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal ``keys`` side by side in one partition, ready for :func:`whole_groups`."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Groups of two rows or more from frames sorted by ``keys``, also those that span frames."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        cuts = _group_starts(frame, keys)
        if rest and _same(rest[-1], frame, keys):
            if len(cuts) == 1:
                rest.append(frame)
                continue
            rest.append(frame.iloc[:cuts[1]])
            cuts = cuts[1:]
        if rest:
            group = pd.concat(rest, ignore_index=True) if len(rest) > 1 else rest[0]
            if len(group) > 1:
                yield group
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end - start > 1:
                yield frame.iloc[start:end]
        rest = [frame.iloc[cuts[-1]:]]
    if rest:
        group = pd.concat(rest, ignore_index=True) if len(rest) > 1 else rest[0]
        if len(group) > 1:
            yield group


def _group_starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(frame), bool)
    new[0] = True
    for key in keys:
        values = frame[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _same(before: pd.DataFrame, after: pd.DataFrame, keys: list[str]) -> bool:
    return all(before[key].iloc[-1] == after[key].iloc[0] for key in keys)


def star_roots(linked: np.ndarray) -> np.ndarray:
    """The lowest index reachable from each row of a symmetric boolean link matrix."""
    roots = np.full(len(linked), -1)
    for start in range(len(linked)):
        if roots[start] < 0:
            reached = np.zeros(len(linked), bool)
            reached[start] = True
            fresh = reached
            while fresh.any():
                fresh = linked[fresh].any(axis=0) & ~reached
                reached = reached | fresh
            roots[reached] = start
    return roots


def link_within_groups(members: DataFrame, data: DataFrame,
                       compare: Callable[[list], np.ndarray]) -> DataFrame:
    """Links ``(a, b)`` that connect whatever ``compare`` connects within each group.

    ``members`` has ``id`` and ``group``, ``data`` has ``id`` and ``data``;
    ``compare`` gives the symmetric matrix of links between some items' data.
    A group of more than ``BLOCK`` items is cut into blocks that share a few
    pivots. Items that a block ties to the main pivots are connected through
    them; each of the others is then compared with every block of its group,
    for which only the data of such groups is read again.
    Spark takes repeated rows for as small as what they repeat and would send
    them all through the driver, so they are joined by merging.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 0")
    members = stored(members.hint("merge").join(sizes, "group").select(
        "id", "group", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")), "members")

    def compared(rows: DataFrame, data: DataFrame) -> DataFrame:
        keyed = rows.join(data, "id").select("group", "block", "slice", "pivot", "id", "data")
        return bring_together(keyed, "group", "block", "slice").mapInPandas(
            lambda frames: _compare_blocks(frames, compare), "a long, b long, settled boolean")

    whole = members.withColumn("slice", F.lit(0).cast("long")).withColumn("pivot", F.lit(False))
    first_few = Window.partitionBy("group").orderBy(F.xxhash64("id", F.lit(1)), "id")
    pivots = (members.where("blocks > 1").withColumn("place", F.row_number().over(first_few))
              .where(F.col("place") <= PIVOTS).drop("place", "block")
              .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
              .withColumn("slice", F.lit(0).cast("long")).withColumn("pivot", F.lit(True)))
    links = stored(compared(whole.unionByName(pivots), data), "links")
    alone = links.where("NOT settled").select(F.col("b").alias("id")).distinct()
    alone = stored(alone.join(members.where("blocks > 1"), "id"), "unsettled")
    if alone.isEmpty():
        return links.select("a", "b")
    parts = alone.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("slices"))
    open_groups = stored(members.join(parts, "group"), "open_groups")
    against = open_groups.withColumn("slice", F.explode(F.expr("sequence(0L, slices - 1)")))
    asking = (alone.join(parts, "group").drop("block")
              .withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")))
              .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))))
    rest = compared(against.unionByName(asking).withColumn("pivot", F.lit(False)).hint("merge"),
                    data.join(open_groups.select("id"), "id", "left_semi"))
    return links.unionByName(rest).select("a", "b")


def _compare_blocks(frames: Iterator[pd.DataFrame],
                    compare: Callable[[list], np.ndarray]) -> Iterator[pd.DataFrame]:
    """Each item of a block with the first one it is connected to."""
    for block in whole_groups(frames, ["group", "block", "slice"]):
        ids, rows = np.unique(block["id"].to_numpy(), return_index=True)
        linked = compare([block["data"].iloc[i] for i in rows])
        roots = star_roots(linked)
        settled = np.ones(len(ids), bool)
        pivots = np.isin(ids, block["id"].to_numpy()[block["pivot"].to_numpy(bool)])
        if pivots.any():
            among = star_roots(linked[np.ix_(pivots, pivots)])
            settled = roots == roots[np.flatnonzero(pivots)[np.bincount(among).argmax()]]
        yield pd.DataFrame({"a": ids[roots], "b": ids, "settled": settled})


ship_by_value(__name__)
