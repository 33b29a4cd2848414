"""Secrets in texts: known formats, and strings that look random to character Markov models.

Two models hold how often one character follows another, in random strings
and in ordinary identifiers. A string whose characters are likelier under the
first by a wide margin is reported. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.shipping import stored
from vidlake.sources.tables import read_table

# Known formats in the order in which spans with the same start are listed.
NAMED = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGNED = NAMED + "([A-Za-z0-9+/_.=-]+)"
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LETTERS, DIGITS = ALPHABET[:52], ALPHABET[52:62]
# What keys are commonly written in: base64 in both forms, letters with digits, and one case only.
KEY_ALPHABETS = (LETTERS + DIGITS + "+/", LETTERS + DIGITS + "-_", LETTERS + DIGITS, LETTERS[:26] + DIGITS,
                 LETTERS[26:] + DIGITS)
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"
MASK = "[SECRET]"


@dataclass
class MarkovModels:
    """Log-likelihood ratio, random over ordinary, of each character pair by position in the table."""

    ratios: list[float]
    threshold: float


def _spans(text: Column, pattern: str, rank: int, group: int = 0, at_least: int = 0) -> Column:
    """Start, end and text of all matches whose ``group`` has ``at_least`` characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("value"),
                           checked.alias("checked"))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        end = start + F.coalesce(F.length(match["value"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                match["value"].alias("value")))
        keep = F.length(match["checked"]) >= at_least
        return F.struct(end.alias("at"),
                        F.when(keep, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.expr(f"CAST(array() AS {SPANS})")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(matches, start, add)["spans"]).otherwise(none)


def find_known(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, base, candidates)``: spans of known formats, and other long strings to be judged.

    A null text counts as empty. Repeated rows are judged one by one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    base = F.concat(_spans(F.col("text"), ASSIGNED, 0, group=1, at_least=12),
                    _spans(F.col("text"), ACCESS_KEY, 1), _spans(F.col("text"), HEX, 2))
    rows = rows.select("doc_id", base.alias("base"), _spans(F.col("text"), CANDIDATE, 3).alias("candidates"))
    apart = F.filter("candidates", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return rows.withColumn("candidates", apart)


def made_keys(spark: SparkSession, number: int) -> DataFrame:
    """``(value, is_random)``: random strings of 16 to 64 characters, dealt evenly over ``KEY_ALPHABETS``."""
    alphabets = F.array(*[F.lit(alphabet) for alphabet in KEY_ALPHABETS])
    keys = spark.range(number).select("id", F.get(alphabets, F.col("id") % len(KEY_ALPHABETS)).alias("alphabet"),
                                      (F.pmod(F.xxhash64("id"), F.lit(49)) + 16).cast("int").alias("length"))
    places = F.transform(F.sequence(F.lit(1), "length"), lambda i: F.pmod(F.xxhash64("id", i), F.length("alphabet")) + 1)
    characters = F.transform(places, lambda place: F.substr("alphabet", place.cast("int"), F.lit(1)))
    return keys.select(F.array_join(characters, "").alias("value"),
                       F.lit(True).alias("is_random"))


def train_models(samples: DataFrame, per_class: int = 20_000) -> MarkovModels:
    """Fit both models on ``samples(value, is_random)`` and as many made keys.

    At most ``per_class`` distinct strings of each class are used, picked by
    hash. A quarter of them is held out to set the threshold: halfway between
    the scores that 999 of 1,000 ordinary strings stay under and 999 of 1,000
    random ones exceed, or the former where the classes overlap.
    """
    picked = made_keys(samples.sparkSession, per_class)
    for is_random in (True, False):
        picked = picked.unionByName(
            samples.where(F.col("is_random") == is_random).select("value", "is_random").distinct()
            .orderBy(F.xxhash64("value"), "value").limit(per_class))
    held_out = F.pmod(F.xxhash64("value", F.lit("held out")), F.lit(4)) == 0
    picked = stored(picked.where("length(value) > 1").withColumn("held_out", held_out), "secret_samples")
    pairs = picked.where("NOT held_out").select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = pairs.groupBy("pair", "is_random").agg(F.count("*").alias("n")).collect()
    size = len(ALPHABET) + 1
    seen = {flag: [[0.1] * size for _ in range(size)] for flag in (True, False)}
    for row in counts:
        seen[row.is_random][row.pair // size][row.pair % size] += row.n
    ratios = [math.log(r / sum(random_row)) - math.log(o / sum(ordinary_row))
              for random_row, ordinary_row in zip(seen[True], seen[False])
              for r, o in zip(random_row, ordinary_row)]
    scores = picked.where("held_out").select("is_random", _ratio(F.col("value"), MarkovModels(ratios, 0.0)).alias("score"))
    ends = scores.agg(F.percentile(F.when(~F.col("is_random"), F.col("score")), 0.999).alias("ordinary"),
                      F.percentile(F.when(F.col("is_random"), F.col("score")), 0.001).alias("random")).first()
    if ends.ordinary is None or ends.random is None:
        return MarkovModels(ratios, 0.0)
    return MarkovModels(ratios, max(ends.ordinary, (ends.ordinary + ends.random) / 2))


def _pairs(value: Column) -> Column:
    """The table position of each pair of neighbouring characters."""
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.zip_with(F.slice(places, 1, F.length(value) - 1), F.slice(places, 2, F.length(value) - 1),
                      lambda a, b: a * (len(ALPHABET) + 1) + b)


def _ratio(value: Column, models: MarkovModels) -> Column:
    """Log-likelihood of ``value`` as a random string less that as an ordinary identifier."""
    table = F.split(F.lit(" ".join(map(str, models.ratios))), " ").cast("array<double>")
    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def judged(known: DataFrame, models: MarkovModels) -> DataFrame:
    """``(doc_id, base, spans)``: all secrets, ordered by start and then kind."""
    random = F.filter("candidates", lambda c: _ratio(c["value"], models) > models.threshold)
    return known.select("doc_id", F.array_sort("base").alias("base"),
                        F.array_sort(F.concat("base", random)).alias("spans"))


def labelled_samples(known: DataFrame) -> DataFrame:
    """Strings labelled by their format: keys and hex runs are random, other long words ordinary.

    Words with digits stay unlabelled: they may be keys in a format not known.
    """
    keys = known.select(F.explode("base").alias("s")).where("s.rank > 0")
    words = known.select(F.explode("candidates").alias("s")).where("NOT s.value RLIKE '[0-9]'")
    return keys.select("s.value", F.lit(True).alias("is_random")).unionByName(
        words.select("s.value", F.lit(False).alias("is_random")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, base, spans)`` for every row of ``docs``, with models trained on its own strings.

    A span has ``start`` and ``end`` (characters, end exclusive), ``rank`` (its
    place in ``KINDS``) and ``value``. The found strings are stored once, the
    texts are not.
    """
    known = stored(find_known(docs, id_col, text_col), "secret_candidates")
    return judged(known, train_models(labelled_samples(known)))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``[SECRET]``; all rows and columns stay.

    Secrets are cut out by their places; those that overlap are masked as one.
    Of a named one the name stays, unless it belongs to a longer random
    string. Null texts stay null.
    """
    known = stored(find_known(docs, id_col, text_col), "secret_candidates")
    models = train_models(labelled_samples(known))
    text = F.col(text_col)
    named = F.transform(_spans(text, ASSIGNED, 0, group=1, at_least=12), lambda s: F.struct(
        (s["end"] - F.length(F.regexp_extract(s["value"], ASSIGNED, 1))).alias("start"), s["end"].alias("end")))
    random = F.filter(_spans(text, CANDIDATE, 3), lambda s: _ratio(s["value"], models) > models.threshold)
    others = F.transform(F.concat(_spans(text, ACCESS_KEY, 1), _spans(text, HEX, 2), random),
                         lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    def cut(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] < state["at"], state["done"]).otherwise(F.concat(state["done"], before, F.lit(MASK))).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    masked = F.aggregate(F.array_sort(F.concat(named, others)), start, cut, lambda state: F.concat(
        state["done"], F.substr(text, state["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, masked)


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per known format, their digest and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    counts = [F.expr(f"CAST(size(filter(base, s -> s.rank = {rank})) AS BIGINT)").alias(f"n_{kind}")
              for rank, kind in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
