"""Similarity digests of texts from their most improbable byte windows.

A window is the rarer the more information its byte pairs carry: the sum of
-log2 of their share among all byte pairs of the corpus, whose mean is the
corpus entropy. Windows that are the rarest of their surroundings are features.
They go into Bloom filters in text order; a full filter starts the next one.
Two digests are as alike as the bits their filters share beyond chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidlake.llm.shipping import ship_by_value, slices
from vidlake.llm.textarrays import mix, seeds
from vidlake.llm.totals import total_counts
from vidlake.sources.tables import read_table

WINDOW = 32  # bytes of a feature
AROUND = 64  # windows among which a feature is the rarest
FILTER_BITS, HASHES, FILTER_FEATURES = 2048, 5, 128
SLICE_BYTES = 400_000
# Documents that one task pairs with their neighbours.
BUCKET_ROWS = 10_000


def byte_pair_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Information in 1/16 bits of each of the 65,536 byte pairs, over all texts of ``docs``."""
    def count(frame: pd.DataFrame) -> np.ndarray:
        seen = np.zeros(1 << 16, np.int64)
        for text in frame["text"]:
            data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            seen += np.bincount(_pairs(data), minlength=1 << 16)
        return seen

    seen = 1 + total_counts(docs.select(F.col(text_col).alias("text")), count, 1 << 16)
    return np.round(-16 * np.log2(seen / seen.sum())).astype(np.int32)


def _pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]


class Fingerprinter:
    """Turns texts into digests under one table of byte-pair rarity."""

    def __init__(self, rarity: np.ndarray) -> None:
        self.rarity = rarity
        self.codes = seeds(256, 4)
        base = 0x9E3779B97F4A7C15
        self.up = np.multiply.accumulate(np.full(WINDOW, base, np.uint64))[::-1].copy()

    def filters(self, texts: list[str]) -> list[np.ndarray]:
        """One matrix of filter bits for each text; without rows for an empty text."""
        encoded = [text.encode("utf-8", "replace") for text in texts]
        return [bits for start, end in slices([len(e) for e in encoded], SLICE_BYTES)
                for bits in self._slice(encoded[start:end])]

    def _slice(self, encoded: list[bytes]) -> Iterator[np.ndarray]:
        gap = bytes(WINDOW)
        data = np.frombuffer(gap.join(encoded) + gap, np.uint8)
        total = np.zeros(len(data), np.int64)
        np.cumsum(self.rarity[_pairs(data)], out=total[1:])
        windows = total[WINDOW - 1:] - total[:len(total) - WINDOW + 1]
        start = 0
        for text in encoded:
            count = len(text) - WINDOW + 1
            if count > 0:
                chosen = start + _peaks(windows[start:start + count])
            else:
                chosen = np.full(min(len(text), 1), start)
            parts = self.codes[data[chosen[:, None] + np.arange(WINDOW)]]
            yield _insert(mix((parts * self.up).sum(axis=1, dtype=np.uint64)))
            start += len(text) + WINDOW


def _peaks(rarity: np.ndarray) -> np.ndarray:
    """Positions whose value is the highest within half of ``AROUND`` to either side."""
    padded = np.full(-(-(len(rarity) + AROUND) // AROUND) * AROUND + AROUND, -1)
    padded[AROUND // 2:AROUND // 2 + len(rarity)] = rarity
    blocks = padded.reshape(-1, AROUND)
    before = np.maximum.accumulate(blocks, axis=1).ravel()
    after = np.maximum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    highest = np.maximum(after[:len(rarity)], before[AROUND:AROUND + len(rarity)])
    return np.flatnonzero(rarity == highest)


def _insert(features: np.ndarray) -> np.ndarray:
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    bits = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
    for i in range(HASHES):
        place = (features >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS
        bits[np.arange(len(features)) // FILTER_FEATURES, place] = True
    return bits


def as_text(bits: np.ndarray) -> str:
    """A digest as base64 text, 344 characters for each filter."""
    return "".join(base64.b64encode(row.tobytes()).decode() for row in np.packbits(bits, axis=1))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 for digests that share bits as by chance, 1 for equal ones.

    Each filter of the digest with fewer filters takes its best partner in the
    other; filters count by their bits. Two empty digests are equal.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    sizes_a, sizes_b = a.sum(axis=1).astype(float), b.sum(axis=1).astype(float)
    common = a.astype(np.float32) @ b.T.astype(np.float32)
    chance = np.outer(sizes_a, sizes_b) / FILTER_BITS
    most = np.maximum.outer(sizes_a, sizes_b)
    best = np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(axis=1)
    return float(min(1.0, (best * sizes_a).sum() / sizes_a.sum()))


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(bucket, guest, doc_id, text)`` sorted so that each document stands before the next lower id.

    Buckets are cut at quantiles of the ids. Every bucket ends with a guest:
    the first document of the bucket after it, or of all for the last one.
    Texts move once. Rows without id are spread over the buckets.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    buckets = max(1, rows.count() // BUCKET_ROWS)
    shares = [i / buckets for i in range(1, buckets)]
    cuts = np.unique(np.array(rows.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * buckets))).first()[0] or []
                              if shares else [], np.int64))

    @F.pandas_udf("long")
    def bucket_of(ids: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, ids.to_numpy(), "left"))

    rows = rows.withColumn("bucket", F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(len(cuts) + 1)))
                           .otherwise(bucket_of(F.coalesce("doc_id", F.lit(0).cast("long")))))
    heads = rows.groupBy("bucket").agg(F.max("doc_id").alias("head")).where("head IS NOT NULL")
    order = Window.orderBy("bucket")
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row for about BUCKET_ROWS documents.
    guests = heads.select(F.coalesce(F.lag("bucket").over(order), F.last("bucket").over(everyone)).alias("host"),
                          "head")
    places = F.array_compact(F.array(F.struct("bucket", F.lit(False).alias("guest")),
                                     F.when(F.col("host").isNotNull(), F.struct(
                                         F.col("host").alias("bucket"), F.lit(True).alias("guest")))))
    rows = rows.join(F.broadcast(guests), F.col("doc_id") == F.col("head"), "left")
    rows = rows.select(F.explode(places).alias("place"), "doc_id", "text").select("place.*", "doc_id", "text")
    return rows.repartitionByRange(buckets, "bucket").sortWithinPartitions(
        "bucket", "guest", F.col("doc_id").desc_nulls_first(), "text")


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame, rarity: np.ndarray, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Digests of every text and of its edited copy, and how alike they find related texts.

    The edited copy ends with the start of the next document by descending id.
    A null text counts as empty. Rows that repeat an id follow each other by
    text; a text on its own, or without id, is followed by itself.
    """
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        maker, held = Fingerprinter(rarity), None
        for frame in _steps(frames):
            rows = [*([held] if held else []), *frame[["bucket", "guest", "doc_id", "text"]].itertuples(index=False)]
            placed = [row for row in rows if row.doc_id is not None]
            pairs = [(a, b) for a, b in zip(placed, placed[1:]) if not a.guest and a.bucket == b.bucket]
            pairs += [(row, row) for row in rows if row.doc_id is None]
            held = placed[-1] if placed else None
            if pairs:
                changed = [edited(a.text, b.text) for a, b in pairs]
                own = maker.filters([row.text for row in rows])
                prints = {id(row): bits for row, bits in zip(rows, own)}
                yield pd.DataFrame([
                    (a.doc_id, len(a.text), hashlib.sha256(text.encode("utf-8", "replace")).hexdigest(),
                     as_text(prints[id(a)]), as_text(bits), likeness(prints[id(a)], bits),
                     likeness(prints[id(a)], prints[id(b)]))
                    for (a, b), text, bits in zip(pairs, changed, maker.filters(changed))])

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    return with_next(docs, id_col, text_col).mapInPandas(compare, schema)


def _steps(frames: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["doc_id"] = frame["doc_id"].astype("Int64").astype(object).where(frame["doc_id"].notna(), None)
        for start in range(0, len(frame), rows):
            yield frame.iloc[start:start + rows]


def fingerprint_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents and of their edited copies."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprint_documents(docs, byte_pair_rarity(docs))


ship_by_value(__name__)
