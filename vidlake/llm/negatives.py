"""Hard negatives for embedding training, from R-trees packed by sorting and tiling.

A tree keeps vectors in leaves with their bounding boxes. A box gives an
interval for the inner product of an anchor with everything inside it, one
coordinate after the other. The search opens the most promising box first and
leaves out boxes outside all wanted score windows and those strictly below the
last result that is still needed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidlake.llm.shipping import ship_by_value, stored
from vidlake.llm.wholevectors import matrix, whole_vectors
from vidlake.sources.tables import read_table

TREE = 65_536  # vectors of a tree, about; also the most anchors that search a tree in one task
LEAF, BRANCHES = 256, 8
FEWEST = 128  # anchors that are worth a task of their own
BITS = 24  # so that inner products fit a long
LEAVES = "tree int, leaf int, label long, ids binary, data binary"


def tiled(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """``rows`` in leaves: sorted along the widest coordinate, cut, and each part again along its own."""
    if len(rows) <= LEAF:
        yield rows
        return
    part = points[rows]
    axis = (part.max(axis=0) - part.min(axis=0)).argmax()
    leaves = -(-len(rows) // LEAF)
    size = LEAF * -(-leaves // min(BRANCHES, leaves))
    order = rows[np.argsort(part[:, axis], kind="stable")]
    for start in range(0, len(rows), size):
        yield from tiled(points, order[start:start + size])


class BoxTree:
    """An R-tree over leaves in packed order; ``BRANCHES`` neighbours share a parent."""

    def __init__(self, labels: np.ndarray, ids: list[np.ndarray], points: list[np.ndarray]) -> None:
        largest = max(int(np.abs(leaf).max()) for leaf in points)
        kind = np.float64 if points[0].shape[1] * largest ** 2 < 2 ** 53 else np.int64  # both exact
        self.kind, self.ids = kind, ids
        self.points = [leaf.astype(kind) for leaf in points]
        level = [np.array([leaf.min(axis=0) for leaf in self.points]), np.array([leaf.max(axis=0) for leaf in self.points]),
                 labels, labels]
        self.levels = [level]  # lowest and highest corner, lowest and highest label of each box
        while len(level[0]) > 1:
            starts = np.arange(0, len(level[0]), BRANCHES)
            level = [(np.minimum, np.maximum)[i % 2].reduceat(values, starts) for i, values in enumerate(level)]
            self.levels.append(level)

    def best(self, anchor: np.ndarray, number: int, label: int, same: bool, windows: list[tuple[float, float]],
             count: int) -> list[list[tuple[int, int]]]:
        """For each window of scores the ``count`` best vectors of the same label, or of others.

        Results are (-score, id), best first, without the vector ``number``.
        """
        anchor = anchor.astype(self.kind)
        rising, falling = np.maximum(anchor, 0), np.minimum(anchor, 0)
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        needed, top = [low for low, _ in windows], max(high for _, high in windows)
        queue = [(-np.inf, len(self.levels), 0)]
        while queue:
            bound, depth, place = heapq.heappop(queue)
            least = min(needed)
            if -bound < least:
                break
            if depth:
                end = 1 if depth == len(self.levels) else (place + 1) * BRANCHES
                start = 0 if depth == len(self.levels) else place * BRANCHES
                low, high, first, last = (values[start:end] for values in self.levels[depth - 1])
                above, below = high @ rising + low @ falling, low @ rising + high @ falling
                wanted = (first <= label) & (label <= last) if same else (first != label) | (last != label)
                for i in np.flatnonzero(wanted & (above >= least) & (below <= top)).tolist():
                    heapq.heappush(queue, (-above[i], depth - 1, start + i))
                continue
            scores, ids = self.points[place] @ anchor, self.ids[place]
            use = np.flatnonzero((scores >= least) & (scores <= top) & (ids != number))
            scores, ids = scores[use], ids[use]
            for i, (low, high) in enumerate(windows):
                inside = np.flatnonzero((scores >= needed[i]) & (scores <= high))
                if len(inside) > count:
                    inside = inside[np.lexsort((ids[inside], -scores[inside]))[:count]]
                if len(inside):
                    found[i] = sorted([*found[i], *zip((-scores[inside]).astype(np.int64).tolist(), ids[inside].tolist())])[:count]
                    if len(found[i]) == count:
                        needed[i] = max(low, -found[i][-1][0])
        return found


def pack_trees(points: DataFrame, length: int) -> DataFrame:
    """The leaves of all trees, as ``LEAVES`` says, from ``vec_id``, ``label``, ``along`` and ``data``.

    The first sort goes over all rows, by label and the first coordinate, so
    that a leaf has one label and a label of any size is spread over trees.
    """
    trees = max(1, -(-points.count() // TREE))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        tree = TaskContext.get().partitionId()
        for frame in frames:
            waiting.append(frame)
            if sum(map(len, waiting)) >= 2 * TREE:
                yield leaves(tree, pd.concat(waiting))
                waiting, tree = [], tree + trees
        if waiting:
            yield leaves(tree, pd.concat(waiting))

    def leaves(tree: int, rows: pd.DataFrame) -> pd.DataFrame:
        values, labels, ids = matrix(rows["data"], length), rows["label"].to_numpy(), rows["vec_id"].to_numpy()
        cut = [leaf for kind in np.unique(labels) for leaf in tiled(values, np.flatnonzero(labels == kind))]
        return pd.DataFrame({"tree": tree, "leaf": range(len(cut)), "label": [labels[leaf[0]] for leaf in cut],
                             "ids": [ids[leaf].tobytes() for leaf in cut], "data": [values[leaf].tobytes() for leaf in cut]})

    spread = points.repartitionByRange(trees, "label", "along", F.xxhash64("vec_id"))
    packed = stored(spread.select("vec_id", "label", "data").mapInPandas(pack, LEAVES), "box_trees")
    # Partitions can be smaller than asked for; neighbours then share a tree.
    last = packed.agg(F.max("tree").alias("last")).first().last or 0
    return packed.withColumn("tree", F.floor(F.col("tree") * min(trees, last + 1) / (last + 1)).cast("int"))


def search_trees(leaves: DataFrame, length: int, asks: DataFrame, same: bool, count: int,
                 least: int = 0, most: int = 0) -> DataFrame:
    """``(vec_id, place, found_id, score)``: the best of all vectors for each anchor in ``asks``.

    ``asks`` has ``vec_id``, ``label``, ``data`` and ``scores``. Without
    scores any vector of the same label will do. Otherwise each score is a
    ``place`` with its own results: from ``least`` to ``most`` percent of it.
    Every anchor meets every tree; both come in whole blocks.
    """
    asks = stored(asks, "anchors")
    anchors, last_tree = asks.count(), leaves.agg(F.max("tree").alias("last")).first().last or 0
    wanted = -(-2 * asks.sparkSession.sparkContext.defaultParallelism // (last_tree + 1))
    slices = max(1, -(-anchors // TREE), min(-(-anchors // FEWEST), wanted))
    nothing = F.lit(None)
    blocks = leaves.select("tree", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "leaf", "label",
                           "ids", "data", nothing.cast("long").alias("vec_id"), nothing.cast("array<long>").alias("scores"))
    asking = asks.select(
        F.explode(F.sequence(F.lit(0), F.lit(last_tree))).alias("tree"), F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int").alias("slice"),
        F.lit(2 ** 31 - 1).alias("leaf"), "label", nothing.cast("binary").alias("ids"), "data", "vec_id", "scores")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        built: list[tuple] = []
        tree, current = None, None
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                if (row.tree, row.slice) != current:
                    built, tree, current = [], None, (row.tree, row.slice)
                if row.ids is not None:
                    built.append((row.label, np.frombuffer(row.ids, np.int64), matrix([row.data], length)))
                    continue
                if tree is None and not built:
                    continue
                if tree is None:
                    labels, ids, points = zip(*built)
                    tree, built = BoxTree(np.array(labels), list(ids), list(points)), []
                windows = [(-np.inf, np.inf)] if same else [(-(-least * s // 100), most * s // 100) for s in row.scores.tolist()]
                results = tree.best(matrix([row.data], length)[0], int(row.vec_id), row.label, same, windows, count)
                out += [(int(row.vec_id), place, number, -score) for place, best in enumerate(results) for score, number in best]
            yield pd.DataFrame(out, columns=["vec_id", "place", "found_id", "score"])

    together = blocks.unionByName(asking).repartition("tree", "slice").sortWithinPartitions("tree", "slice", "leaf")
    found = together.mapInPandas(search, "vec_id long, place int, found_id long, score long")
    order = Window.partitionBy("vec_id", "place").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Vectors of other labels that are nearly as similar to an anchor as one of its own label.

    Similarity is the inner product of the vectors scaled to whole numbers;
    higher ones come first, ties by smaller id. Each row that ``anchors``, a
    condition on ``vectors``, selects has as positives its first ``positives``
    other rows of the same label. Per positive, the first ``negatives`` rows
    of other labels with ``least`` to ``most`` percent of its score are
    returned: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``. Null ids, null labels and unusable
    vectors (see ``whole_vectors``) take no part. Of rows that repeat an id,
    the one with the smallest label and vector counts.
    """
    rows, length = whole_vectors(vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()), vector_col, BITS,
                                 vec_id=F.col(id_col).cast("long"), label=F.col(label_col).cast("long"),
                                 along=F.get(F.col(vector_col), F.lit(0)), anchor=F.coalesce(anchors, F.lit(False)))
    first = F.min(F.struct("label", "data", "along", "anchor")).alias("row")
    points = stored(rows.groupBy("vec_id").agg(first).select("vec_id", "row.*"), "points")
    leaves = pack_trees(points, length)
    asks = points.where("anchor").select("vec_id", "label", "data")
    pairs = stored(search_trees(leaves, length, asks.withColumn("scores", F.lit(None).cast("array<long>")), True, positives),
                   "positives")
    ranked = pairs.groupBy("vec_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score", "found_id"))).alias("of"))
    scores = asks.join(ranked.select("vec_id", F.col("of")["score"].alias("scores")), "vec_id")
    found = search_trees(leaves, length, scores, False, negatives, least, most)
    mined = found.join(pairs.select("vec_id", (F.col("rank") - 1).alias("place"), F.col("found_id").alias("positive_id"),
                                    F.col("score").alias("positive_score")), ["vec_id", "place"])
    return mined.select(F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))


def hard_negatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives in ``embeddings`` for every fiftieth id; every seventh id first gets the next label."""
    vectors = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)


ship_by_value(__name__)
