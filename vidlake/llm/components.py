"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.llm.shipping import stored


def _scrambled(value: Column) -> Column:
    """A shuffled order of ids, so that chains of consecutive ids contract quickly too.

    On a single bigint this hash is a chain of reversible steps: no two ids share a value.
    """
    return F.xxhash64(value)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component_id)`` for every id that a link names; the component is its smallest id.

    ``left`` and ``right`` are bigint columns; links with a null end are
    ignored, self-links only make their id appear. Each round lets every id
    point at the first of its neighbours in a fixed shuffled order and
    replaces the links by links between what their ends point at. Rounds are
    written tables, so Spark knows how small later ones are when it joins
    them. Nothing is gathered on the driver but whether links remain.
    """
    named = stored(links.select(F.col(left).alias("x"), F.col(right).alias("y")).dropna().distinct(), "links")
    edges = named.where("x <> y").select(_scrambled(F.col("x")).alias("a"), _scrambled(F.col("y")).alias("b"))
    ids = named.select(F.explode(F.array("x", "y")).alias("id")).distinct()
    state = ids.select("id", _scrambled(F.col("id")).alias("root"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("first")), "points")
        state = state.join(points, state.root == points.node, "left").select(
            "id", F.coalesce("first", "root").alias("root"))
        ends = points.select(F.col("node").alias("b"), F.col("first").alias("to_b"))
        edges = stored(edges.join(points, edges.a == points.node).select("b", F.col("first").alias("to_a"))
                       .join(ends, "b").select(F.least("to_a", "to_b").alias("a"),
                                               F.greatest("to_a", "to_b").alias("b"))
                       .where("a <> b").distinct(), "links")
    state = stored(state, "roots")
    smallest = state.groupBy("root").agg(F.min("id").alias("component_id"))
    return stored(state.join(smallest, "root").select("id", "component_id"), "components")
