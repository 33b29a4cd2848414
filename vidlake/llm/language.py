"""Language identification by sparse multinomial logistic regression on character n-grams.

A text becomes a TF-IDF vector of hashed 2- to 4-grams of its lower-cased
letters, with everything else as a word break. One weight vector per language
is trained with follow-the-regularised-leader under an elastic-net penalty,
which leaves most weights at exactly zero; a temperature fitted on documents
kept out of that training turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from vidlake.llm.shipping import ship_by_value, slices, stored
from vidlake.llm.totals import total_counts
from vidlake.sources.tables import read_table

FEATURES = 1 << 14
ORDERS = (2, 3, 4)
UNKNOWN = "und"
SLICE_CHARS = 250_000


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def fit_languages(docs: DataFrame, learn: Column, text_col: str = "text", lang_col: str = "lang",
                  id_col: str = "doc_id", per_language: int = 1000) -> LanguageModel:
    """Train on the rows where ``learn`` holds and text and language are not null.

    Document frequencies count all of those rows; the weights are fitted on at
    most ``per_language`` documents of each language, picked by a hash of their id.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang"), learn.alias("learn"))
    rows = rows.where("learn AND text IS NOT NULL AND lang IS NOT NULL").drop("learn")
    seen = total_counts(rows.select("text"), _document_frequencies, FEATURES + 1)
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    chosen = stored(_first_ids(rows.select("id", "lang"), per_language), "language_examples")
    sample = (rows.join(chosen, "id", "left_semi")
              .mapInPandas(_sparse_counts, "id string, lang string, features binary, counts binary")
              .orderBy(F.xxhash64("id", "lang"), "id", "lang").select("lang", "features", "counts").toArrow())
    languages = sorted(sample["lang"].unique().to_pylist())
    vectors = []
    for lang, features, counts in zip(sample["lang"], sample["features"], sample["counts"]):
        features = np.frombuffer(features.as_py(), np.uint16)
        values = np.frombuffer(counts.as_py(), np.int32) * idf[features]
        norm = np.sqrt(values @ values)
        if norm:
            vectors.append((features, (values / norm).astype(np.float32), languages.index(lang.as_py())))
    del sample
    weights = _follow_the_leader([v for i, v in enumerate(vectors) if i % 5], len(languages))
    temperature = _temperature([v for i, v in enumerate(vectors) if i % 5 == 0], weights)
    return LanguageModel(languages, idf, weights, temperature)


def _first_ids(ids: DataFrame, per_language: int) -> DataFrame:
    """The ids of the first ``per_language`` rows of each language in the order of a hash.

    Counts by slice of the hash tell which slices hold those rows, so only
    these slices of a language are ever sorted together.
    """
    ids = ids.withColumn("order", F.xxhash64("id")).withColumn("slice", F.shiftright("order", 52))
    lower = Window.partitionBy("lang").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices_needed = (ids.groupBy("lang", "slice").agg(F.count("*").alias("n"))
                     .withColumn("before", F.coalesce(F.sum("n").over(lower), F.lit(0)))
                     .where(F.col("before") < per_language).select("lang", "slice"))
    shuffled = Window.partitionBy("lang").orderBy("order", "id")
    return (ids.join(slices_needed, ["lang", "slice"], "left_semi")
            .withColumn("place", F.row_number().over(shuffled))
            .where(F.col("place") <= per_language).select("id").distinct())


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``lang_score`` for every row, from its whole text.

    ``lang_score`` is the probability given to ``lang_pred``. A text that is
    null or holds no letter is ``und`` with score 0, as is every text when the
    model has seen no language. Kept columns of those two names are replaced.
    """
    keep = [c for c in keep if c not in ("lang_pred", "lang_score")]
    text = "_text"
    while text in keep:
        text += "_"
    rows = docs.select(*keep, F.col(text_col).alias(text))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for counts in ngram_counts(batch.column(text).to_pylist()):
                best, score = UNKNOWN, 0.0
                if counts is not None and model.languages:
                    values = counts * model.idf
                    chances = _softmax(model.weights @ values / np.sqrt(values @ values)
                                       / model.temperature)
                    best, score = model.languages[chances.argmax()], float(chances.max())
                found.append(best)
                scores.append(score)
            kept = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*keep, "lang_pred", "lang_score"])

    schema = T.StructType([rows.schema[c] for c in keep])
    return rows.mapInArrow(predict, schema.add("lang_pred", "string").add("lang_score", "double"))


def ngram_counts(texts: list[str | None]) -> Iterator[np.ndarray | None]:
    """Counts of each hashed n-gram for each text; ``None`` where a text has no letter."""
    letter = np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)
    texts = [(text or "").lower() for text in texts]
    for start, end in slices([len(text) for text in texts], SLICE_CHARS):
        gap = "\0" * max(ORDERS)
        joined = gap + gap.join(texts[start:end]) + gap
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        is_letter = letter[codes]
        codes = np.where(is_letter, codes, 0).astype(np.uint32)
        rolling, hashed = codes * np.uint32(0x9E3779B1), []
        for order in range(2, max(ORDERS) + 1):
            rolling = rolling.copy()
            rolling[order - 1:] = rolling[order - 1:] * np.uint32(0x85EBCA77) + codes[:len(codes) - order + 1]
            if order in ORDERS:
                mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
                hashed.append((mixed >> np.uint32(18)).astype(np.int32))
        blank = [h[0] for h in hashed]
        at = len(gap)
        for text in texts[start:end]:
            stop = at + len(text) + 1
            if is_letter[at:stop].any():
                counts = sum(np.bincount(h[at:stop], minlength=FEATURES) for h in hashed)
                counts[blank] = 0
                yield counts if counts.any() else counts + 1
            else:
                yield None
            at += len(text) + len(gap)


def _document_frequencies(frame: pd.DataFrame) -> np.ndarray:
    """In how many texts each feature occurs, and last the number of texts."""
    seen = np.zeros(FEATURES + 1, np.int64)
    for counts in ngram_counts(frame["text"].tolist()):
        if counts is not None:
            seen[:-1] += counts > 0
    seen[-1] = len(frame)
    return seen


def _sparse_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        features, values = [], []
        for counts in ngram_counts(frame["text"].tolist()):
            present = np.flatnonzero(counts) if counts is not None else np.zeros(0, np.int64)
            features.append(present.astype(np.uint16).tobytes())
            values.append(counts[present].astype(np.int32).tobytes() if len(present) else b"")
        yield pd.DataFrame({"id": frame["id"].astype(str), "lang": frame["lang"],
                            "features": features, "counts": values})


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()


def _follow_the_leader(examples: list, classes: int, passes: int = 3, rate: float = 1.0,
                       smooth: float = 0.1, l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights (class x feature) after per-coordinate FTRL-proximal updates."""
    lead, squares = np.zeros((classes, FEATURES)), np.zeros((classes, FEATURES))

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((smooth + np.sqrt(n)) / rate + l2)

    for _ in range(passes):
        for features, values, target in examples:
            z, n = lead[:, features], squares[:, features]
            weights = solve(z, n)
            error = _softmax(weights @ values)
            error[target] -= 1
            slope = error[:, None] * values
            grown = n + slope * slope
            lead[:, features] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * weights
            squares[:, features] = grown
    return solve(lead, squares)


def _temperature(examples: list, weights: np.ndarray) -> float:
    """The divisor of the scores under which the held-back examples are likeliest."""
    if not examples:
        return 1.0
    scores = np.stack([weights[:, features] @ values for features, values, _ in examples])
    targets = np.array([target for _, _, target in examples])

    def loss(temperature: float) -> float:
        scaled = scores / temperature
        top = scaled.max(axis=1)
        total = top + np.log(np.exp(scaled - top[:, None]).sum(axis=1))
        wrong = 1 / (len(targets) + 1)  # one more mistake than seen, or no error at all means certainty
        said = (1 - wrong) * scaled[np.arange(len(targets)), targets] + wrong * scaled.mean(axis=1)
        return float((total - said).mean())

    return float(min(np.geomspace(0.1, 10, 81), key=loss))


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_languages(docs, ~held_out)
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred",
                                                 F.col("lang_score").alias("score"))


ship_by_value(__name__)
