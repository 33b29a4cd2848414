"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned on a sample turns each vector into a binary code with
balanced bits. Similar vectors have codes that differ in few bits, so parts of
their codes are equal and they meet in one of several tables. What meets and
looks alike by its whole code is then compared by the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidlake.llm.components import connected_components
from vidlake.llm.groups import BLOCK, PIVOTS, bring_together, link_within_groups, whole_groups
from vidlake.llm.shipping import ship_by_value, stored
from vidlake.sources.tables import read_table

MISSED = 0.005  # share of pairs at the lowest similarity that no table may bring together
BUCKET = 64  # vectors of a label that share a part of their code by chance


def learn_rotations(sample: np.ndarray, codes: int, rounds: int = 30) -> list[tuple[np.ndarray, np.ndarray]]:
    """``codes`` pairs of a centre and a rotation whose signs are balanced, close binary codes.

    Each starts from the principal directions under another random rotation
    and takes turns between the nearest code and the best rotation onto it.
    """
    centre = sample.mean(axis=0)
    centred = sample - centre
    _, _, directions = np.linalg.svd(centred.T @ centred)
    projected = centred @ directions.T
    found = []
    for seed in range(codes):
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, vt = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
            rotation = (u @ vt).T
        found.append((centre, directions.T @ rotation))
    return found


def vector_links(vectors: DataFrame, similarity: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label", sample: int = 10_000) -> DataFrame:
    """Vectors of equal label whose cosine is ``similarity`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable, its own
    included) and ``kept`` (whether it is that vector). Vectors that are null,
    empty, zero or hold null or non-finite components, and those with a null
    label or id, link with nothing; so do vectors of different length. Rows
    that repeat an id are one vector. Rotations are learned from at most
    ``sample`` vectors of each length, picked by a hash of their id; every
    vector is indexed. Pairs are compared in double precision.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    good = F.size("vector") > 0
    for bad in (lambda x: x.isNull(), lambda x: F.isnan(x) | (F.abs(x) == float("inf"))):
        good = good & ~F.coalesce(F.exists("vector", bad), F.lit(False))
    good = good & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    usable = rows.where(good).dropDuplicates(["id"]).withColumn("place", F.xxhash64("label", F.size("vector")))
    units = stored(usable.mapInPandas(_units, "id long, place long, size int, data binary"), "unit_vectors")
    largest = units.groupBy("place").count().agg(F.max("count").alias("n")).first().n or 0
    groups = _candidates(units, largest, similarity, sample)
    counted = _count_links(groups, units, similarity)
    parts = connected_components(link_within_groups(
        groups, units.select("id", "data"), lambda data: _cosines(data, data) >= similarity), "a", "b")
    return (rows.select("id").join(counted, "id", "left").join(parts, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _units(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        data = []
        for vector in frame["vector"]:
            vector = np.asarray(vector, float)
            vector = vector / np.abs(vector).max()
            data.append((vector / np.sqrt(vector @ vector)).tobytes())
        yield pd.DataFrame({"id": frame["id"], "place": frame["place"], "size": frame["vector"].map(len), "data": data})


def _cosines(a: list[bytes], b: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(a)).reshape(len(a), -1) @ np.frombuffer(b"".join(b)).reshape(len(b), -1).T


def _first_by_hash(units: DataFrame, number: int, sample: int) -> DataFrame:
    """The ``sample`` rows with the lowest hashes of their id, out of ``number`` rows.

    Each task sends its own lowest rows to the driver. Hashes are spread evenly,
    so all but a few more than ``sample`` rows are left out by a bound before that.
    """
    share = (sample + 10 * math.sqrt(sample) + 50) / number
    if share < 1:
        units = units.where(F.xxhash64("id") < int(share * 2.0 ** 64 - 2.0 ** 63))
    return units.orderBy(F.xxhash64("id")).limit(sample)


def _candidates(units: DataFrame, largest: int, similarity: float, sample: int) -> DataFrame:
    """``(id, group)``: vectors that the tables connect by similar codes."""
    flip = math.acos(similarity) / math.pi  # chance that one bit differs at the lowest similarity
    width = max(4, math.ceil(math.log2(max(1, largest / BUCKET))))
    tables = math.ceil(math.log(MISSED) / math.log(1 - (1 - flip) ** width))
    rotations = {}
    for size, number in units.groupBy("size").count().collect():
        picked = _first_by_hash(units.where(F.col("size") == size), number, sample).select("data").collect()
        data = np.frombuffer(b"".join(row["data"] for row in picked)).reshape(-1, size)
        rotations[size] = learn_rotations(data, math.ceil(tables / max(1, size // width)))
    shared = units.sparkSession.sparkContext.broadcast(rotations)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby("size"):
                unit = np.frombuffer(b"".join(part["data"])).reshape(len(part), size)
                codes = [(unit - centre) @ turn >= 0 for centre, turn in shared.value[size]]
                step = min(width, size)
                keys = [np.packbits(code[:, at:at + step], axis=1) for code in codes
                        for at in range(0, size - step + 1, step)][:tables]
                yield pd.DataFrame({"id": part["id"], "place": part["place"],
                                    "data": [row.tobytes() for row in np.packbits(np.hstack(codes), axis=1)],
                                    "keys": [[key[i].tobytes() for key in keys] for i in range(len(part))]})

    codes = stored(units.mapInPandas(encode, "id long, place long, data binary, keys array<binary>"), "codes")
    members = codes.select("id", "place", F.posexplode("keys").alias("part", "key")).select(
        "id", F.xxhash64("place", "part", "key").alias("group"))

    def alike(data: list[bytes]) -> np.ndarray:
        bits = np.unpackbits(np.frombuffer(b"".join(data), np.uint8).reshape(len(data), -1), axis=1).astype(np.float32)
        apart = bits @ (1 - bits).T
        most = bits.shape[1] * flip + 4 * math.sqrt(bits.shape[1] * flip * (1 - flip))
        return apart + apart.T <= most

    found = link_within_groups(members, codes.select("id", "data"), alike).where("a <> b")
    return stored(connected_components(found, "a", "b").select("id", F.col("component_id").alias("group")),
                  "vector_groups")


def _count_links(groups: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """``(id, n_links)`` for the members of each group.

    Vectors within half the largest angle of one pivot are all linked with one
    another and need no comparison. The pivot of a large group is the one of a
    few with most such vectors. Only the others are compared with all members.
    """
    core_cosine = math.cos(math.acos(similarity) / 2) + 1e-9
    members = groups.join(units.select("id", "data"), "id")
    order = Window.partitionBy("group").orderBy(F.xxhash64("id", F.lit(2)), "id")
    pivots = (groups.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIVOTS)
              .join(units.select("id", "data"), "id")
              .groupBy("group").agg(F.array_sort(F.collect_list(F.struct("place", "data"))).alias("pivots")))
    sizes = groups.groupBy("group").agg(F.count("*").alias("n"))
    hubs = pivots.join(sizes.where(F.col("n") > BLOCK), "group").select("group", F.col("pivots")["data"].alias("pivots"))

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inside = [np.flatnonzero(_cosines([data], pivots)[0] >= core_cosine).tolist() if pivots is not None else []
                      for data, pivots in zip(frame["data"], frame["pivots"])]
            yield pd.DataFrame({"id": frame["id"], "group": frame["group"], "inside": inside})

    placed = stored(members.join(hubs, "group", "left").select("id", "group", "data", "pivots").mapInPandas(
        near, "id long, group long, inside array<int>"), "vector_places")
    best = (placed.select("group", F.explode("inside").alias("pivot")).groupBy("group", "pivot").count()
            .groupBy("group").agg(F.max_by("pivot", F.struct("count", -F.col("pivot"))).alias("pivot"),
                                  F.max("count").alias("core")))
    placed = stored(placed.join(best, "group", "left").select(
        "id", "group", F.coalesce(F.array_contains("inside", F.col("pivot")), F.lit(False)).alias("in_core"),
        F.coalesce("core", F.lit(0)).alias("core")), "vector_cores")

    outside = placed.where("NOT in_core")
    parts = outside.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("slices"))
    spread = placed.join(parts, "group").join(sizes, "group").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    against = spread.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn(
        "slice", F.explode(F.expr("sequence(0L, slices - 1)"))).withColumn("asks", F.lit(False))
    asking = spread.where("NOT in_core").withColumn("slice", F.pmod(F.xxhash64("id", F.lit(3)), F.col("slices"))).withColumn(
        "block", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumn("asks", F.lit(True))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_groups(frames, ["group", "block", "slice"]):
            asks, core = block["asks"].to_numpy(bool), block["in_core"].to_numpy(bool)
            ids, data = block["id"].to_numpy(), block["data"].to_numpy()
            linked = (_cosines(data[asks], data[~asks]) >= similarity) & (ids[asks][:, None] != ids[~asks])
            yield pd.DataFrame({"id": np.append(ids[asks], ids[~asks][core[~asks]]),
                                "n": np.append(linked.sum(axis=1), linked[:, core[~asks]].sum(axis=0))})

    # Merged, since Spark underrates rows that were repeated and would send them all through the driver.
    keyed = against.unionByName(asking).hint("merge").join(units.select("id", "data"), "id").select(
        "group", "block", "slice", "asks", "in_core", "id", "data")
    compared = bring_together(keyed, "group", "block", "slice").mapInPandas(count, "id long, n long")
    within = placed.where("in_core").select("id", (F.col("core") - 1).alias("n"))
    return compared.unionByName(within).groupBy("id").agg(F.sum("n").alias("n_links"))


def vector_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all ``embeddings``."""
    return vector_links(read_table(spark, data_dir, "embeddings"))


ship_by_value(__name__)
