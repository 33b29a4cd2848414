"""Toxicity by the nearest labelled examples under exact cosine of TF-IDF vectors.

Terms are whole words and the first letters of longer ones, so that inflected
and compound forms meet. Every term of a text counts. Terms that are more common
in toxic examples than chance explains weigh more, since a few insults in a long
text would otherwise hardly move its cosines.

The examples' vectors lie in an inverted index: a table for the most common
terms, postings for all others. A posting is only the place of an example:
examples that have a term equally often stand in one run, which keeps their
common value, and lengths are divided out of the sums.

Alike examples stand together in blocks, and for each common term the index
knows the largest value in each block. That bounds what a block can reach, so
only blocks that can hold one of the nearest examples are opened. A term that no
example has adds to the length of a text's vector alone, so it is settled by a
join after the search.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.shipping import ship_by_value, slices, stored
from vidlake.llm.textarrays import SLICE_BYTES, WordHasher, mix
from vidlake.llm.totals import total_counts
from vidlake.sources.tables import read_table

PREFIXES = (4, 5, 6, 7, 8)  # bytes
COMMON = 1024  # terms in the table
NEIGHBOURS = 15
TEXTS = 256  # searched at once
MAIN = 256  # of them, by which examples count as alike
POSTINGS = 65_536  # taken at once
BLOCK = 128  # examples that are opened together
FIRST_BLOCKS = 1  # opened for every text beyond the fewest that can hold its nearest examples
FOUND = ("doc_id long, ids array<long>, toxic array<int>, products array<double>, square double, "
         "others array<long>, counts array<double>")


class TermHasher(WordHasher):
    """Hashes runs of ASCII letters, digits and other scripts, and their first bytes."""

    def __init__(self) -> None:
        super().__init__()
        byte = np.arange(256)
        self.space = ~((byte >= 128) | ((byte >= 48) & (byte <= 57)) | ((byte >= 65) & (byte <= 90))
                       | ((byte >= 97) & (byte <= 122)))

    def terms(self, encoded: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its words' hashes, and those of the prefixes of longer words."""
        data, running, first, last, bounds = self.runs(encoded)
        words = mix((running[last] - running[first]) * self.down[first])
        prefixes = []
        for length in PREFIXES:
            longer = last - first > length
            start = first[longer]
            hashes = mix((running[start + length] - running[start]) * self.down[start] + np.uint64(length))
            prefixes.append((hashes, np.append(0, np.cumsum(longer))[bounds]))
        return [(words[a:b], np.concatenate([h[c[i]:c[i + 1]] for h, c in prefixes]))
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]

    def texts(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        encoded = [(text or "").encode("utf-8", "replace") for text in texts]
        for start, end in slices([len(e) for e in encoded], SLICE_BYTES):
            yield from self.terms(encoded[start:end])


class KnownTerms:
    """Finds hashes in a sorted array, starting from where their first bits lead."""

    def __init__(self, terms: np.ndarray) -> None:
        bits = max(1, len(terms).bit_length())
        self.terms, self.shift = np.append(terms, np.uint64(2 ** 64 - 1)), np.uint64(64 - bits)
        self.first = np.searchsorted(terms, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def places(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``terms`` stand, and which of them do."""
        place = self.first[terms >> self.shift]
        behind = np.flatnonzero(self.terms[place] < terms)
        while len(behind):
            place[behind] += 1
            behind = behind[self.terms[place[behind]] < terms[behind]]
        return place, (self.terms[place] == terms) & (place < len(self.terms) - 1)


@dataclass
class ExampleCounts:
    """Terms of labelled examples in the small form that is sent to executors."""

    ids: np.ndarray
    toxic: np.ndarray
    terms: np.ndarray  # sorted hashes
    weights: np.ndarray  # of each term: IDF times emphasis
    documents: np.ndarray  # of each term, how many examples have it
    places: np.ndarray  # those examples, term by term; best by rising count, which makes the fewest runs
    counts: np.ndarray

    def weighted(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Terms, examples and the values before division by the length, a part at a time to save memory."""
        ends, weights = np.cumsum(self.documents), self.weights.astype(np.float32)
        cuts = np.searchsorted(ends, np.arange(0, len(self.places) + POSTINGS, POSTINGS), "right")
        for first, last in zip(cuts[:-1], cuts[1:]):
            term = np.repeat(np.arange(first, last), self.documents[first:last])
            part = slice(ends[last - 1] - len(term), ends[last - 1])
            yield term, self.places[part], (1 + np.log(self.counts[part], dtype=np.float32)) * weights[term]

    def index(self) -> ExampleIndex:
        common = np.argsort(-self.documents, kind="stable")[:COMMON]
        column = np.full(len(self.terms), -1, np.int32)
        column[common] = np.arange(len(common))
        squares, main = np.zeros(len(self.ids)), np.zeros((min(MAIN, len(common)), len(self.ids)), np.float32)
        for term, places, values in self.weighted():
            squares += np.bincount(places, values ** 2, len(squares))
            inside = (column[term] >= 0) & (column[term] < len(main))
            main[column[term[inside]], places[inside]] = values[inside]
        lengths = np.sqrt(squares).astype(np.float32)
        lengths[lengths == 0] = 1
        order = _alike_together(main / lengths)
        place = np.empty(len(order), self.places.dtype)
        place[order] = np.arange(len(order))
        table = np.zeros((len(common), len(order)), np.float32)
        for term, places, values in self.weighted():
            inside = column[term] >= 0
            table[column[term[inside]], place[places[inside]]] = values[inside] / lengths[places[inside]]
        highest = np.maximum.reduceat(table, np.arange(0, len(order), BLOCK), axis=1) if len(order) else table
        bounds = np.append(0, np.cumsum(self.documents))
        new = np.ones(len(self.counts) + 1, bool)
        new[1:-1] = self.counts[1:] != self.counts[:-1]
        new[bounds] = True
        starts = np.flatnonzero(new)
        return ExampleIndex(self.ids[order], self.toxic[order], KnownTerms(self.terms), self.weights, column, table,
                            highest, lengths[order], np.searchsorted(starts, bounds), starts,
                            1 + np.log(self.counts[starts[:-1]], dtype=np.float32), place[self.places])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    numbers = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    numbers += np.arange(len(numbers))
    return numbers


def _alike_together(table: np.ndarray) -> np.ndarray:
    """The columns of ``table`` in an order that keeps alike ones close: halved again and again along their main direction."""
    parts, done = [np.arange(table.shape[1])], []
    while parts:
        part = parts.pop()
        if len(part) <= BLOCK:
            done.append(part)
            continue
        values = table[:, part]
        values -= values.mean(axis=1, keepdims=True)
        along = values[:, np.einsum("ij,ij->j", values, values).argmax()]
        for _ in range(8):
            along = values @ (along @ values)
            along /= np.linalg.norm(along) or 1
        half = -(-len(part) // (2 * BLOCK)) * BLOCK
        order = part[np.argsort(along @ values, kind="stable")]
        parts += [order[half:], order[:half]]
    return np.concatenate(done) if done else np.zeros(0, np.int64)


@dataclass
class ExampleIndex:
    """Vectors of labelled examples by term."""

    ids: np.ndarray
    toxic: np.ndarray
    terms: KnownTerms
    weights: np.ndarray  # of each term: IDF times emphasis
    column: np.ndarray  # of each term in the table, or -1
    table: np.ndarray  # common term x example
    highest: np.ndarray  # common term x block: the largest value
    lengths: np.ndarray  # of the examples' vectors
    runs: np.ndarray  # of each term, the first
    starts: np.ndarray  # of each run's postings
    damped: np.ndarray  # of each run, how often its examples have the term: 1 + log
    postings: np.ndarray  # places of examples

    def products(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scalar products of vectors, given as term positions and values, with the examples in opened blocks.

        An example elsewhere has -1. It is not among the ``k`` nearest: these
        reach the second result, one number for each text.
        """
        blocks = self.highest.shape[1]
        common = np.zeros((len(texts), len(self.table)), np.float32)
        rare = np.zeros((len(texts), blocks * BLOCK), np.float32)
        for row, sums, (terms, values) in zip(common, rare, texts):
            column = self.column[terms]
            row[column[column >= 0]] = values[column >= 0]
            terms, values = terms[column < 0], values[column < 0]
            runs = self.runs[terms + 1] - self.runs[terms]
            run = _ranges(self.runs[terms], runs)
            values = np.repeat(values * self.weights[terms], runs) * self.damped[run]
            start = self.starts[run]
            sizes = self.starts[run + 1] - start
            cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum() + POSTINGS, POSTINGS), "right")
            total = np.zeros(len(sums))
            for part in map(slice, np.append(0, cuts[1:-1]), cuts[1:]):
                places = self.postings[_ranges(start[part], sizes[part])]
                total += np.bincount(places, np.repeat(values[part], sizes[part]), len(sums))
            sums[:len(self.ids)] = total[:len(self.ids)] / self.lengths
        found = np.full(rare.shape, -1, np.float32)
        if not blocks:
            return found, np.zeros(len(texts))
        reach = (common @ self.highest + rare.reshape(len(texts), blocks, BLOCK).max(axis=2)) * np.float32(1.0001)

        def open_blocks(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)):
                rows, part = np.flatnonzero(wanted[:, block]), slice(block * BLOCK, min((block + 1) * BLOCK, len(self.ids)))
                found[rows, part] = common[rows] @ self.table[:, part] + rare[rows, part]

        best = np.argsort(-reach, axis=1)[:, :FIRST_BLOCKS - (-k // BLOCK)]
        first = np.zeros(reach.shape, bool)
        np.put_along_axis(first, best, True, axis=1)
        open_blocks(first)
        opened = np.take_along_axis(found.reshape(len(texts), blocks, BLOCK), best[:, :, None], axis=1).reshape(len(texts), -1)
        needed = np.maximum(np.partition(opened, -k, axis=1)[:, -k], 0) if opened.shape[1] > k else np.zeros(len(texts))
        open_blocks(~first & (reach >= needed[:, None]))
        return found, needed

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the places of the ``k`` nearest examples that share a term, and their products."""
        for row, needed in zip(*self.products(texts, k)):
            best = np.flatnonzero((row >= needed) & (row > 0))
            best = best[np.lexsort((self.ids[best], -row[best]))][:k]
            yield best, row[best].astype(float)


def _term_counts(hasher: TermHasher, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct terms and how often it has them."""
    for pair in hasher.texts(texts):
        terms, counts = np.unique(np.concatenate(pair), return_counts=True)
        yield terms, counts


def count_examples(docs: DataFrame, labels: DataFrame, emphasis: float) -> ExampleCounts:
    """Every term of the texts in ``labels(doc_id, toxic)``, with IDF over all ``docs``."""
    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = TermHasher()
        for frame in frames:
            made = [(terms.tobytes(), counts.astype(np.int32).tobytes())
                    for terms, counts in _term_counts(hasher, frame["text"].tolist())]
            yield frame[["doc_id", "toxic"]].join(pd.DataFrame(made, frame.index, ["terms", "counts"]))

    rows = (docs.join(F.broadcast(labels), "doc_id").select("doc_id", "toxic", "text")
            .mapInPandas(vectors, "doc_id long, toxic int, terms binary, counts binary").toArrow())
    ids, toxic = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy()
    hashes = [np.frombuffer(terms.as_py(), np.uint64) for terms in rows["terms"]]
    counts = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(c.as_py(), np.int32) for c in rows["counts"])])
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    del rows
    example = np.repeat(np.arange(len(ids), dtype=np.min_scalar_type(len(ids))), [len(h) for h in hashes])
    hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
    known = np.unique(hashes)
    term = np.searchsorted(known, hashes).astype(np.int32)
    del hashes
    shared, size = docs.sparkSession.sparkContext.broadcast(KnownTerms(known)), len(known)

    def count(frame: pd.DataFrame) -> np.ndarray:
        seen, hasher = np.zeros(size, np.int64), TermHasher()
        for start in range(0, len(frame), TEXTS):
            counted = _term_counts(hasher, frame["text"].iloc[start:start + TEXTS].tolist())
            place, found = shared.value.places(np.concatenate([terms for terms, _ in counted]))
            np.add.at(seen, place[found], 1)
        return seen

    weights = np.log((1 + docs.count()) / (1 + total_counts(docs.select("text"), count, len(known)))) + 1
    n, rate = np.bincount(term, minlength=len(known)), toxic.mean() if len(toxic) else 0.0
    surplus = np.bincount(term, toxic[example], len(known)) - n * rate
    weights *= 1 + emphasis * np.maximum(0, surplus / np.sqrt(n * rate * (1 - rate) + 1))
    order = np.lexsort((counts, term))
    return ExampleCounts(ids, toxic, known, weights, n, example[order], counts[order])


def nearest_examples(docs: DataFrame, examples: ExampleCounts) -> DataFrame:
    """For every text the nearest examples, one more than vote, and the terms that no example has."""
    shared = docs.sparkSession.sparkContext.broadcast({"counts": zlib.compress(pickle.dumps(vars(examples)), 1)})

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, hasher = shared.value, TermHasher()
        if "index" not in kept:  # later tasks of this worker process find it there
            kept["index"] = ExampleCounts(**pickle.loads(zlib.decompress(kept.pop("counts")))).index()
        known = kept["index"]
        for frame in frames:
            ids, out = frame["doc_id"].tolist(), []
            for start in range(0, len(frame), TEXTS):
                counted = list(_term_counts(hasher, frame["text"].iloc[start:start + TEXTS].tolist()))
                terms, counts = map(np.concatenate, zip(*counted))
                place, found = known.terms.places(terms)
                ends, texts, others = np.cumsum([len(terms) for terms, _ in counted])[:-1], [], []
                for terms, counts, place, found in zip(*(np.split(a, ends) for a in (terms, 1 + np.log(counts), place, found))):
                    texts.append((place[found], counts[found] * known.weights[place[found]]))
                    others.append((terms[~found].astype(np.int64), counts[~found]))
                for (best, products), (_, values), other in zip(known.nearest(texts, NEIGHBOURS + 1), texts, others):
                    out.append((ids[len(out)], known.ids[best], known.toxic[best], products,
                                float(values @ values), *other))
            yield pd.DataFrame(out, columns=["doc_id", "ids", "toxic", "products", "square", "others", "counts"])

    return docs.select("doc_id", "text").mapInPandas(search, FOUND)


def with_cosines(found: DataFrame, total: int) -> DataFrame:
    """Turn ``products`` into ``cosines`` by the whole length of each text's vector."""
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "toxicity_neighbours")
    others = found.select("row", F.explode(F.arrays_zip("others", "counts")).alias("other")).select(
        "row", F.col("other.others").alias("term"), F.col("other.counts").alias("count"))
    # Stored, so that Spark can split the join at a term that many texts have.
    documents = stored(others.groupBy("term").agg(F.count("*").alias("documents")), "toxicity_other_terms")
    weight = F.col("count") * (F.log((1 + F.lit(total)) / (1 + F.col("documents"))) + 1)
    squares = others.join(documents, "term").groupBy("row").agg(F.sum(weight * weight).alias("other_square"))
    length = F.sqrt(F.col("square") + F.coalesce("other_square", F.lit(0.0)))
    return found.join(squares, "row", "left").select(
        "doc_id", "ids", "toxic", F.transform("products", lambda p: p / length).alias("cosines"))


def _vote(toxic: np.ndarray, cosines: np.ndarray) -> float:
    """Share of toxic neighbours, each counting by the inverse of its distance."""
    if not len(toxic):
        return 0.0
    weights = 1 / (1.05 - np.minimum(cosines, 1))
    return float(weights @ toxic / weights.sum())


def _calibration(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising line from votes to the observed share of toxic examples."""
    groups: list[list[float]] = []
    for part in np.array_split(np.argsort(votes, kind="stable"), max(1, min(50, len(votes) // 20))):
        if len(part):
            groups.append([votes[part].sum(), toxic[part].sum(), len(part)])
        while len(groups) > 1 and groups[-2][1] / groups[-2][2] >= groups[-1][1] / groups[-1][2]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    if not groups:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return np.array([v / n for v, _, n in groups]), np.array([(t + 0.1) / (n + 0.2) for _, t, n in groups])


def detect_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id",
                    text_col: str = "text", examples: int = 10_000, emphasis: float = 0.3) -> DataFrame:
    """Score every row of ``docs`` from its whole text, learning from ``labels(doc_id, toxic)``.

    Only labels where ``learn`` (on ``doc_id``) holds and ``toxic`` is 0 or 1
    are used, and of these at most ``examples``, picked by a hash of the id; an
    id labelled both ways counts as toxic. A term's weight grows by ``emphasis``
    for each standard deviation by which toxic examples have it more often than
    chance; 0 gives plain TF-IDF. Returns ``doc_id``, ``score``, the chance of
    label 1, and ``evidence``, the ids of the nearest examples. A text that
    shares no term with any example scores like one with harmless neighbours.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    picked = stored(labels.where(learn & F.col("toxic").isin(0, 1)).groupBy("doc_id")
                    .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples),
                    "toxicity_examples")
    found = stored(with_cosines(nearest_examples(docs, count_examples(docs, picked, emphasis)), docs.count()),
                   "toxicity_cosines")
    votes, toxic = [], []
    for row in found.join(F.broadcast(picked.withColumnRenamed("toxic", "label")), "doc_id").orderBy("doc_id").collect():
        other = np.array(row.ids, np.int64) != row.doc_id  # each example is judged by the others
        votes.append(_vote(np.array(row.toxic)[other][:NEIGHBOURS], np.array(row.cosines)[other][:NEIGHBOURS]))
        toxic.append(row.label)
    steps = _calibration(np.array(votes), np.array(toxic, float))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            votes = [_vote(t[:NEIGHBOURS], c[:NEIGHBOURS]) for t, c in zip(frame["toxic"], frame["cosines"])]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": np.interp(votes, *steps),
                                "evidence": [ids[:NEIGHBOURS] for ids in frame["ids"]]})

    return found.mapInPandas(score, "doc_id long, score double, evidence array<long>")


def detect_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = detect_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"), "evidence")


ship_by_value(__name__)
