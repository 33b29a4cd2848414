"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; full pieces fill a sequence each.
The rest is packed by large-item matching: pieces above a third of the
capacity fit at most two to a sequence and are paired greedily, the largest
with the largest partner that fits; smaller pieces then go where they leave
the smallest gap. Lengths are whole numbers up to the capacity, so the plan is
made from the count of each length, whatever the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.running import running_total
from vidlake.llm.shipping import ship_by_value, stored
from vidlake.llm.tokens import Encoder, read_vocabulary, vocabulary_path
from vidlake.sources.tables import read_table

PLAN = ("length long, first long, last long, sequence long, at long, per_sequence long")


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit). Of a longer document the first piece
    takes what is left over, so that all others are full. A null or empty text
    is the end id alone; repeated rows are documents of their own.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(known.value)
        for frame in frames:
            out: list[tuple] = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.append(encoder.ids(text), np.uint32(end_id))
                count = len(ids)
                at, stop = 0, count % capacity or capacity
                for piece in range(-(-count // capacity)):
                    out.append((doc_id, piece, at, stop - at, ids[at:stop].tobytes()))
                    at, stop = stop, stop + capacity
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece, by its ``length``, a ``sequence_id`` and the ``offset`` where it starts there.

    ``pieces`` may have any further columns; they are kept. Pieces fill their
    sequence from offset 0 without gaps. The columns are stored once, so leave
    out what the result does not need.
    """
    row = F.monotonically_increasing_id()
    pieces = stored(pieces.withColumn("_row", row), "pieces").withColumn(
        "_part", F.shiftright("_row", 33))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(plan_sequences(counts, capacity), PLAN)
    numbered = running_total(pieces.withColumn("_one", F.lit(1)), "length", "_part", ["_row"],
                             "_one", "_number")
    plan = plan.withColumnRenamed("length", "_length")
    # At most a few thousand rows, set by the capacity and not by the number of pieces.
    placed = numbered.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                           & F.col("_number").between(F.col("first"), F.col("last")))
    nth = F.col("_number") - F.col("first")
    return (placed.withColumn("sequence_id", F.col("sequence") + F.floor(nth / F.col("per_sequence")))
            .withColumn("offset", F.col("at") + nth % F.col("per_sequence") * F.col("length"))
            .drop("_row", "_part", "_one", "_number", *(f.split()[0] for f in PLAN.split(", ")[1:]), "_length"))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Where the pieces of each length go.

    Each entry ``(length, first, last, sequence, at, per_sequence)`` sends the
    pieces numbered ``first`` to ``last`` of a length to sequences from
    ``sequence`` on, ``per_sequence`` to each, starting at offset ``at``.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    plan: list[tuple[int, ...]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs (first sequence, number of sequences)
    sizes: list[int] = []  # the gaps, in order
    opened = 0

    def put(length: int, pieces: int, sequence: int, at: int, each: int) -> None:
        plan.append((length, used[length], used[length] + pieces - 1, sequence, at, each))
        used[length] += pieces
        left[length] -= pieces

    def free(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((sequence, number))

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            fits = [m for m in large if m <= min(length, capacity - length) and left[m]]
            partner = fits[-1] if fits else 0
            if partner == length:
                pairs = left[length] // 2
                if not pairs:
                    fits = [m for m in fits if m < length]
                    partner, pairs = (fits[-1] if fits else 0), 1
                else:
                    put(length, 2 * pairs, opened, 0, 2)
                    free(capacity - 2 * length, opened, pairs)
                    opened += pairs
                    continue
            else:
                pairs = min(left[length], left[partner]) if partner else left[length]
            put(length, pairs, opened, 0, 1)
            if partner:
                put(partner, pairs, opened, length, 1)
            free(capacity - length - partner, opened, pairs)
            opened += pairs

    for length in sorted((m for m in left if 3 * m <= capacity), reverse=True):
        while left[length]:
            i = bisect_left(sizes, length)
            if i < len(sizes):
                gap = sizes[i]
                sequence, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[i]
            else:
                gap, sequence = capacity, opened
                number = -(-left[length] // (capacity // length))
                opened += number
            each = gap // length
            full = min(number, left[length] // each)
            if full:
                put(length, full * each, sequence, capacity - gap, each)
                free(gap - each * length, sequence, full)
            if full < number and left[length]:
                some = left[length]
                put(length, some, sequence + full, capacity - gap, some)
                free(gap - some * length, sequence + full, 1)
                full += 1
            free(gap, sequence + full, number - full)
    return plan


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """The pieces of ``docs`` and their places, with a checksum of each piece's ids for the ids."""
    pieces = token_pieces(docs, vocabulary, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def training_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``(sequence_id, ids)``: the packed sequences themselves, from pieces that still hold ``ids``."""
    packed = pack(pieces, capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())


ship_by_value(__name__)
