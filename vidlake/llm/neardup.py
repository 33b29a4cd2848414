"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. Several independent trees branch every
document by minwise tokens of its set: two documents choose the same token
with a probability equal to their Jaccard similarity, so similar documents
keep meeting in a node while others part. Small nodes are compared
exhaustively on sketches; nodes that stay large branch again. The pairs found
only say which documents to compare: every link is confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.llm.components import connected_components
from vidlake.llm.groups import BLOCK, bring_together, link_within_groups, star_roots, whole_groups
from vidlake.llm.shipping import ship_by_value, stored
from vidlake.llm.textarrays import WordHasher, seeds, shingle_sets
from vidlake.sources.tables import read_table

# At similarity 0.8 two children per node make a pair survive any depth of one
# tree with probability 0.94, so four trees miss about 1 pair in 60,000.
TREES, BRANCHES, LEVELS = 4, 2, 4
TOKENS = TREES * BRANCHES * LEVELS

SKETCH = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("n_shingles", T.LongType()),
    T.StructField("set_key", T.LongType()), T.StructField("tokens", T.ArrayType(T.LongType())),
    T.StructField("bits", T.BinaryType())])
LINKS = "a long, b long"


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (smallest id reachable over links, the row's own
    included) and ``kept`` (whether the row is that document). A null or
    wordless text has no shingles and links with nothing. Rows that repeat an
    id are one document; rows with a null id link with nothing and are kept.
    Other columns are ignored, whatever their names.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(docs.mapInPandas(lambda frames: _sketch(frames, words), SKETCH), "sketches")
    alike = ["n_shingles", "set_key"]
    classes = (sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*alike)
               .agg(F.min("id").alias("rep"), F.first("tokens").alias("tokens"),
                    F.first("bits").alias("bits")))
    classes = stored(classes, "classes")
    candidates = connected_components(_meetings(classes, percent), "a", "b")
    groups = connected_components(_confirmed(docs, candidates, words, percent), "a", "b")
    return (sketches.select("id", *alike)
            .join(classes.select(*alike, "rep"), alike, "left")
            .join(groups.select(F.col("id").alias("rep"), "component_id"), "rep", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.coalesce("component_id", "rep", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _sketch(frames: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    hasher, factors = WordHasher(), seeds(TOKENS, 3)[:, None]
    for frame in frames:
        sizes, keys, tokens, bits = [], [], [], []
        for shingles in shingle_sets(frame["text"].tolist(), words, hasher):
            sizes.append(len(shingles))
            keys.append((shingles * (shingles >> np.uint64(32) | np.uint64(1))).sum(dtype=np.uint64))
            chosen = (shingles * factors).min(axis=1) if len(shingles) else np.zeros(0, np.uint64)
            tokens.append(chosen.astype(np.int64))
            bits.append((chosen >> np.uint64(7)).astype(np.uint8).tobytes())
        yield pd.DataFrame({"id": frame["id"], "n_shingles": sizes, "tokens": tokens, "bits": bits,
                            "set_key": np.array(keys, np.uint64).astype(np.int64)})


def _meetings(classes: DataFrame, percent: int) -> DataFrame:
    """Links between documents that met in a tree and look similar enough to be compared.

    A large node whose members agree on most of their tokens needs no further
    branching: they are all compared on full sets. Only members of the other
    large nodes go on to the next level, and carry their tokens with them.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    parents = classes.select("rep", "tokens", "bits", trees.alias("tree"), F.lit(0).cast("long").alias("path"))
    found = None
    for level in range(LEVELS):
        first = (F.col("tree") * LEVELS + level) * BRANCHES
        nodes = parents.withColumn("token", F.explode(F.slice("tokens", first + 1, BRANCHES))).withColumn(
            "path", F.xxhash64("path", "tree", "token")).drop("token")
        sizes = nodes.groupBy("path").agg(F.count("*").alias("members"), F.min("rep").alias("a"))
        large = stored(sizes.where(F.col("members") > BLOCK).select("path", "a"), "large_nodes")
        small = nodes.join(large, "path", "left_anti").select("path", "rep", "bits")
        links = bring_together(small, "path").mapInPandas(
            lambda frames: _compare_sketches(frames, percent), LINKS)
        found = links if found is None else found.unionByName(links)
        if large.isEmpty():
            return found
        held = nodes.join(large, "path")
        alike = F.lit(True)
        if level < LEVELS - 1:
            agreement = held.groupBy("path").agg(_agreement(F.col("tokens")).alias("agreement"))
            held = held.join(stored(agreement, "agreement"), "path")
            alike = F.col("agreement") > 0.5
        found = found.unionByName(held.where(alike).select("a", F.col("rep").alias("b")))
        parents = held.where(~alike).select("rep", "tokens", "bits", "tree", "path")
        if level < LEVELS - 1:
            parents = stored(parents, "large_members")
            if parents.isEmpty():
                return found
    return found


def _agreement(tokens: Column) -> Column:
    """Mean share of tokens that two members of a group have in common, from one bit of each token.

    Equal tokens have equal bits and others agree half the time.
    """
    ones = [F.avg(F.shiftright(tokens[i], 40).bitwiseAND(1)) for i in range(TOKENS)]
    equal = sum((share * share + (1 - share) * (1 - share) for share in ones), F.lit(0.0))
    return 2 * equal / TOKENS - 1


def _compare_sketches(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    # So far below the count expected at the similarity asked for that the sketches, which all
    # trees share, miss far fewer pairs than the trees do; links are confirmed on full sets.
    share = percent / 100
    needed = TOKENS * share - 5.2 * (TOKENS * share * (1 - share)) ** 0.5
    ends: list[np.ndarray] = []
    for group in whole_groups(frames, ["path"]):
        ids, rows = np.unique(group["rep"].to_numpy(), return_index=True)
        if len(ids) > 1:
            bits = np.frombuffer(b"".join(group["bits"].iloc[rows]), np.uint8).reshape(len(ids), -1)
            roots = star_roots((bits[:, None] == bits).sum(axis=2) >= needed)
            other = roots != np.arange(len(ids))
            ends.append(np.stack([ids[roots[other]], ids[other]]))
        if len(ends) == 10_000:
            yield pd.DataFrame(np.concatenate(ends, axis=1).T, columns=["a", "b"])
            ends = []
    if ends:
        yield pd.DataFrame(np.concatenate(ends, axis=1).T, columns=["a", "b"])


def _confirmed(docs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Links on full sets that connect what is connected within each candidate group.

    Texts take less room than their sets, so texts are what is moved to a group.
    """
    texts = (docs.join(candidates.select("id"), "id", "left_semi")
             .groupBy("id").agg(F.min("text").alias("data")))
    members = candidates.select("id", F.col("component_id").alias("group"))
    hasher = WordHasher()
    return link_within_groups(members, texts, lambda data: _linked(list(shingle_sets(data, words, hasher)), percent))


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets are similar enough, by intersection counts over the values that any two share."""
    sizes = np.array([len(s) for s in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[value]
    row = np.repeat(np.arange(len(sets)), sizes)[column >= 0]
    column = column[column >= 0]
    common = np.zeros((len(sets), len(sets)), np.int64)
    width = 8192
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[row[a:b], column[a:b] - start] = 1
        common += (present @ present.T).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)


ship_by_value(__name__)
