"""Document operators against direct versions of their rules, on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vidlake.llm import fingerprints, groups, neardup, toxicity
from vidlake.llm.components import connected_components
from vidlake.llm.language import UNKNOWN, _first_ids, fit_languages, predict_languages
from vidlake.llm.lengths import context_limits, length_histogram
from vidlake.llm.mixing import mix_sources, schedule
from vidlake.llm.packing import pack_documents, plan_sequences, token_pieces, training_sequences
from vidlake.llm.secrets import find_secrets, find_secrets_job, mask_secrets
from vidlake.llm.tokens import vocabulary_path
from vidlake.llm.toxicity import detect_toxicity

DOCS = "doc_id long, text string, lang string, source string, _text string, bucket int, data string"


def documents(spark, texts, **columns):
    """Rows with ids from 0 and extra columns whose names the operators use inside."""
    made = [(i, text, columns.get("lang", lambda i: "en")(i), columns.get("source", lambda i: "s")(i), "x", 1, "y")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(made, DOCS)


ODD = [None, "", " \n\t ", "a<|endoftext|>b", "one", "one", "ONE", "a b", "a  b", "é" * 5000, "word " * 30_000, "\0 \x0b x", "🙂 b c d e"]


def words(text, rng, change=0.0):
    return " ".join(w if rng.random() >= change else f"new{rng.random():.6f}" for w in text.split(" "))


def components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(7, i) for i in range(20, 60)] + [(5, 5), (9, None)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    want = {i: 100 for i in range(100, 181)} | {i: 7 for i in range(20, 60)} | {7: 7, 5: 5}
    assert {r.id: r.component_id for r in got} == want
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize("block", [256, 12])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(groups, "BLOCK", block)
    monkeypatch.setattr(neardup, "BLOCK", block)
    monkeypatch.setattr(groups, "PIVOTS", 3)
    rng = random.Random(1)
    base = " ".join(f"w{i}" for i in range(200))
    texts = ODD + [words(base, rng, 0.012) for _ in range(60)] + [base] * 20
    texts += [" ".join(f"{k}x{rng.randrange(10**6)}" for k in range(60)) + " " + base[:300] for _ in range(30)]

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i:i + 4]) for i in range(len(found) - 3)} or ({tuple(found)} if found else set())

    sets = [shingles(text) for text in texts]
    linked = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
              if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    root = components(range(len(texts)), linked)
    got = neardup.near_duplicates(documents(spark, texts), words=4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (i, len(sets[i]), root[i], root[i] == i) for i in range(len(texts))]


def test_near_duplicates_store_less_than_the_texts(spark, monkeypatch):
    sizes = []

    def stored(df, job):
        kept = real(df, job)
        sizes.extend(os.path.getsize(unquote(urlparse(file).path)) for file in kept.inputFiles())
        return kept

    real = neardup.stored
    monkeypatch.setattr(neardup, "stored", stored)
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(1000)}" for _ in range(3000)) for _ in range(40)]
    got = neardup.near_duplicates(documents(spark, [t for text in texts for t in (text, text + " end")]), words=4)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 for i in range(80)}
    assert 0 < sum(sizes) < sum(map(len, texts))


def test_sketches_that_agree_by_bad_luck_in_few_tokens_are_compared():
    one, other = bytes(32), bytes(14) + bytes([1] * 18)
    frame = pd.DataFrame({"path": [5, 5], "rep": [1, 2], "bits": [one, other]})
    found = pd.concat(neardup._compare_sketches(iter([frame]), 80))
    assert found.to_numpy().tolist() == [[1, 2]]


def test_language_examples_are_the_first_by_hash(spark):
    ids = spark.range(3000).select("id", F.when(F.col("id") % 10 < 8, "aa").otherwise("bb").alias("lang"))
    ordered = [(r.lang, r.id) for r in ids.orderBy(F.xxhash64("id"), "id").collect()]
    expected = {i for lang in ("aa", "bb") for i in [i for k, i in ordered if k == lang][:700]}
    assert {r.id for r in _first_ids(ids, 700).collect()} == expected


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["ba", "do", "ki"], "bb": ["ze", "xu", "po"], "cc": ["ñá", "él", "ün"]}
    langs = [rng.choice(list(parts)) for _ in range(240)]
    texts = [" ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randint(2, 40))) for lang in langs]
    texts += [None, "", "12 34 !!"]
    docs = documents(spark, texts, lang=lambda i: langs[i] if i < 240 else None)
    model = fit_languages(docs, F.col("doc_id") % 4 != 0)
    got = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert all(got[i].lang_pred == langs[i] for i in range(240))
    assert all(got[i].lang_pred == UNKNOWN and got[i].lang_score == 0 for i in range(240, 243))
    assert all(0 <= r.lang_score <= 1 for r in got.values())
    nothing = fit_languages(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in predict_languages(docs.limit(3), nothing).collect()} == {UNKNOWN}


def test_packing_keeps_every_token_in_place(spark):
    texts = ODD + [f"text {i} " * (i % 90) for i in range(150)] + ["<|endoftext|> isn't special   here\n \n."]
    docs = documents(spark, texts)
    got = pack_documents(docs, vocabulary_path(), capacity=128).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 128)))
        assert all(r.length == 128 for r in pieces[1:])
        at = 0
        for r in pieces:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 128 and len(ends) <= 1.03 * sum(ends.values()) / 128 + 1
    whole = training_sequences(token_pieces(docs, vocabulary_path(), 128), 128).collect()
    assert sum(len(r.ids) for r in whole) == 4 * sum(ends.values())
    assert pack_documents(docs.limit(0), vocabulary_path()).count() == 0


def test_packing_plan_serves_each_length_once():
    rng = random.Random(3)
    for _ in range(50):
        counts = {rng.randint(1, 60): rng.randint(1, 40) for _ in range(rng.randint(1, 25))}
        filled, served = {}, dict.fromkeys(counts, 0)
        for length, first, last, sequence, at, each in plan_sequences(counts, 60):
            assert first == served[length]
            served[length] = last + 1
            for n in range(last - first + 1):
                filled.setdefault(sequence + n // each, []).append((at + n % each * length, length))
        assert served == counts
        for items in filled.values():
            ends = list(itertools.accumulate(length for _, length in sorted(items)))
            assert [at for at, _ in sorted(items)] == [0, *ends[:-1]] and ends[-1] <= 60


def test_context_limits_equal_direct_sums(spark):
    texts = ODD + ["a b c"] * 4
    tokenizer = Tokenizer.from_file(vocabulary_path())
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    got = context_limits(length_histogram(documents(spark, texts), vocabulary_path())).collect()
    assert sorted(r.n_tokens for r in got) == sorted(set(lengths))
    for r in got:
        assert r.kept_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.lost_tokens == sum(lengths) - r.kept_tokens
        assert r.longer_documents == sum(n > r.n_tokens for n in lengths)
        assert r.quantile == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))


def test_mix_meets_its_targets(spark):
    sources = ["a", "b", "c", "d", None]
    docs = documents(spark, ["w " * (i % 7 + 1) for i in range(1000)] + [None, ""],
                     source=lambda i: sources[0 if i % 3 == 0 else i % 5])
    got = schedule(docs).collect()
    weights, total = {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}, sum(r.size for r in got)
    sizes = {s: sum(r.size for r in got if r.source == s) for s in sources}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        spent = sum(min(2 * sizes[s], weights[s] * level) for s in sources)
        low, high = (level, high) if spent < 1.5 * total else (low, level)
    for s in sources:
        rows = [r for r in got if r.source == s]
        assert rows[0].target == pytest.approx(min(2 * sizes[s], weights[s] * low), rel=1e-6)
        assert abs(sum(r.copies * r.size for r in rows) - rows[0].target) <= 7
    assert {r.copies for r in got} <= {0, 1, 2} and schedule(docs).collect().sort() == got.sort()
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert schedule(docs.limit(0)).count() == 0 and mix_sources(docs.limit(0)).count() == 0


def test_any_stretch_of_the_mix_has_the_right_proportions(spark):
    # Made-up rows: null ids, repeated rows and repeated ids with other texts.
    rows = [(None if i % 50 == 0 else i - i % 3 if i % 40 == 1 else i, "w " * (i % 5 + 1) + str(i % 9), "abc"[i % 3])
            for i in range(3000)]
    docs = spark.createDataFrame([*rows, *rows[:60]], "doc_id long, text string, source string")
    got, mixed = schedule(docs).collect(), mix_sources(docs).collect()
    assert len(got) == len(rows) + 60 and len(mixed) == sum(r.copies for r in got)
    assert sum(r.doc_id is None for r in mixed) == sum(r.copies for r in got if r.doc_id is None) > 0
    for start in range(0, 2400, 600):  # before the heaviest source has been taken twice
        words = Counter()
        for row in mixed[start:start + 600]:
            words[row.source] += len(row.text.split())
        assert [words[source] / sum(words.values()) for source in "abc"] == pytest.approx([3 / 6, 1 / 6, 2 / 6], abs=0.04)


# Keys made up for the test.
SECRETS = ["token = 'abcDEF123456789'", "x api_key:short token=secret=abcdefghijklmnop", "AKIA" + "Q7" * 8, "AKIA12",
           "é🙂 0123456789abcdef0123 and PassWord: aaaaaaaaaaaaaaaa", "deadbeef " * 3, None, "", "token = x" * 50]


def test_known_secrets_equal_a_direct_search(spark):
    named = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def direct(text):
        found = [(m.start(), 0, m.end()) for m in named.finditer(text) if len(m[2]) >= 12]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])

    got = {r.doc_id: r.base for r in find_secrets(documents(spark, SECRETS)).collect()}
    assert {i: [(s.start, s.rank, s.end) for s in base] for i, base in got.items()} == {
        i: direct(text or "") for i, text in enumerate(SECRETS)}


def test_random_strings_are_found_and_masked(spark):
    rng = random.Random(4)
    plain = "ing tion er the and lyre stand ment ous".split()
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # Made-up credentials: 300 named hex keys to learn from, and one in no known format.
    # The threshold lets 1 of 1,000 ordinary strings pass, so there are more of them than that.
    texts = [f"{' '.join(''.join(rng.choices(plain, k=8)) for _ in range(8))} secret: {rng.randbytes(20).hex()}"
             for _ in range(300)]
    texts += [f"AKIA{''.join(rng.choices(letters[:26] + letters[52:], k=30))}" for _ in range(300)]
    hidden = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=40))
    texts += [f"see ghp_{hidden} there", f"{hidden} {hidden}X9Z token={hidden}, {hidden}{rng.randbytes(9).hex()}! é{hidden}"]
    docs = documents(spark, texts)
    got = {r.doc_id: r.spans for r in find_secrets(docs).collect()}
    assert any(s.rank == 3 and hidden in s.value for s in got[600])
    assert sum(s.rank == 3 for i in range(300) for s in got[i]) <= 3
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    last = {r.doc_id: r.text for r in masked.collect()}
    assert last[601] == "[SECRET] [SECRET] [SECRET], [SECRET]! é[SECRET]"
    assert last[600] == "see [SECRET] there" and last[0].endswith("secret: [SECRET]")


@pytest.mark.parametrize("length, least", [(20, 0.97), (40, 0.99)])
def test_keys_of_common_alphabets_are_found(spark, length, least):
    rng = random.Random(9)
    parts = "ing tion er the and lyre stand ment ous".split()
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    # Made-up keys, none in a known format.
    keys = ["".join(rng.choices(letters, k=length)) for letters in (upper + lower + digits, upper + digits)
            for _ in range(200)]
    texts = [f"see {key} there" for key in keys] + ["".join(rng.choices(parts, k=8)) for _ in range(1500)]
    got = {r.doc_id: r.spans for r in find_secrets(documents(spark, texts)).collect()}
    for first in (0, 200):
        assert sum(bool(got[i]) for i in range(first, first + 200)) >= least * 200
    assert sum(bool(got[i]) for i in range(400, 1900)) <= 3


def test_fingerprints_of_equal_edited_and_next_texts(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_ROWS", 7)
    rng = random.Random(5)
    texts = ODD + [" ".join(str(rng.random()) for _ in range(60)) for _ in range(40)]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs, fingerprints.byte_pair_rarity(docs)).collect()}
    clean = [text or "" for text in texts]
    assert len(got) == len(texts)
    for i, text in enumerate(clean):
        half = len(text) // 2
        changed = text[:len(text) - half] + clean[i - 1][:half]
        assert got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest() and got[i].n_chars == len(text)
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert clean[4] == clean[5] and got[4].fingerprint == got[5].fingerprint
    assert min(got[i].near_edited for i in range(13, 52)) > 0.2 > max(got[i].near_next for i in range(13, 52))
    assert fingerprints.fingerprint_documents(docs.limit(0), np.ones(1 << 16, np.int32)).count() == 0


def test_fingerprints_of_far_repeated_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_ROWS", 100)
    ids = [9 * 10 ** 18, -9 * 10 ** 18, None, None, None, 5, 5, *range(1000, 3000)]
    docs = spark.createDataFrame([(number, f"text {i} of {number}") for i, number in enumerate(ids)], "doc_id long, text string")
    sizes = fingerprints.with_next(docs, "doc_id", "text").groupBy("bucket").count().collect()
    assert len(sizes) >= 15 and max(row["count"] for row in sizes) < 300
    got = fingerprints.fingerprint_documents(docs, np.ones(1 << 16, np.int32)).collect()
    assert Counter(r.doc_id for r in got) == Counter(ids)
    texts = {number: f"text {i} of {number}" for i, number in enumerate(ids)}
    half = len(texts[2000]) // 2
    changed = texts[2000][:len(texts[2000]) - half] + texts[1999][:half]
    assert next(r for r in got if r.doc_id == 2000).edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()


@pytest.mark.parametrize("common, block", [(5, 128), (40, 4), (1024, 1)])
def test_nearest_examples_equal_direct_cosines(spark, monkeypatch, common, block):
    monkeypatch.setattr(toxicity, "COMMON", common)
    monkeypatch.setattr(toxicity, "BLOCK", block)
    rng = random.Random(6)
    texts = [" ".join(f"{rng.choice('abc')}{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randint(1, 30)))
             for _ in range(150)] + [None, "zz zz unseen"]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 150, 3)], "doc_id long, toxic int")
    counts = [Counter((text or "").split()) for text in texts]
    seen = Counter(term for count in counts for term in count)
    vectors = [{t: (1 + np.log(n)) * (np.log((1 + len(texts)) / (1 + seen[t])) + 1) for t, n in c.items()} for c in counts]
    lengths = [np.sqrt(sum(v * v for v in vector.values())) for vector in vectors]
    examples = toxicity.count_examples(docs, labels, emphasis=0)
    for r in toxicity.with_cosines(toxicity.nearest_examples(docs, examples), len(texts)).collect():
        found = [sum(v * vectors[i].get(t, 0) for t, v in vectors[r.doc_id].items()) / lengths[i] / lengths[r.doc_id]
                 for i in range(0, 150, 3)] if lengths[r.doc_id] else []
        assert r.cosines == pytest.approx(sorted((c for c in found if c > 0), reverse=True)[:16], abs=1e-5)


def test_example_index_is_built_in_little_memory(monkeypatch):
    rng = np.random.default_rng(4)
    places = np.concatenate([rng.choice(500, 100, replace=False) for _ in range(12_000)]).astype(np.uint16)
    examples = toxicity.ExampleCounts(
        np.arange(500), np.zeros(500, np.int32), np.unique(rng.integers(0, 2 ** 63, 12_000)).astype(np.uint64),
        rng.random(12_000) + 1, np.full(12_000, 100), places, rng.integers(1, 9, len(places)).astype(np.uint8))
    tracemalloc.start()
    whole = examples.index()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(places)
    terms = np.sort(rng.choice(12_000, 300, replace=False))
    found, _ = whole.products([(terms, np.ones(300))], 16)
    monkeypatch.setattr(toxicity, "POSTINGS", 130)
    again, _ = examples.index().products([(terms, np.ones(300))], 16)
    assert again == pytest.approx(found, abs=1e-5)


@pytest.mark.parametrize("common", [0, 7, 1024])
def test_postings_of_examples_are_places_alone(monkeypatch, common):
    monkeypatch.setattr(toxicity, "COMMON", common)
    rng = np.random.default_rng(5)
    counts = rng.integers(1, 4, (60, 300)) * (rng.random((60, 300)) < 0.2)  # term x example
    counts[:, 0] = 0  # an example without terms
    terms, places = np.nonzero(counts)
    weights = rng.random(60) + 1
    index = toxicity.ExampleCounts(np.arange(300), np.zeros(300, np.int32), np.arange(60, dtype=np.uint64), weights,
                                   np.bincount(terms, minlength=60), places.astype(np.uint16), counts[terms, places]).index()
    assert index.postings.nbytes == 2 * len(places)
    vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * weights[:, None]
    lengths = np.linalg.norm(vectors, axis=0)
    values = rng.random(60)
    found, needed = index.products([(np.arange(60), values)], 16)
    right = (values @ vectors / np.where(lengths > 0, lengths, 1))[index.ids]
    assert np.where(found[0, :300] < 0, right, found[0, :300]) == pytest.approx(right, abs=1e-5)
    assert (right[found[0, :300] < 0] <= needed[0] + 1e-5).all()


def test_toxic_copy_without_telling_terms_is_found(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(30)) for _ in range(100)]
    texts[1] = texts[0]
    marks = spark.createDataFrame([(i, int(i in (0, 50))) for i in range(100) if i != 1], "doc_id long, toxic int")
    got = {r.doc_id: r.evidence for r in detect_toxicity(documents(spark, texts), marks, F.lit(True)).collect()}
    assert got[1][0] == 0 and all(got.values())


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(7)
    rude = ["glorbish", "snarfing", "blegh"]  # made-up insults
    labels = [int(rng.random() < 0.3) for _ in range(400)]
    texts = [" ".join(rng.choice(rude) if toxic and rng.random() < 0.1 or toxic and k == 0 else f"w{rng.randrange(500)}"
                      for k in range(40)) for toxic in labels] + [None, ""]
    marks = spark.createDataFrame([*enumerate(labels), (9999, 1), (0, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in detect_toxicity(documents(spark, texts), marks, F.col("doc_id") % 3 != 0).collect()}
    right = [(got[i] >= 0.7) == bool(labels[i]) for i in range(0, 400, 3)]
    assert sum(right) >= 0.95 * len(right)
    assert got[400] == got[401] < 0.1
    assert len(detect_toxicity(documents(spark, texts), marks.limit(0), F.lit(True)).collect()) == 402


def test_secret_digest_of_texts_without_secrets(spark, tmp_path):
    documents(spark, ["nothing here"]).write.parquet(f"{tmp_path}/documents.parquet")
    row = find_secrets_job(spark, str(tmp_path)).first()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (0, 0, 0, "")
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest()


def test_secrets_are_counted_by_format(spark, tmp_path):
    # Keys made up for the test.
    texts = ["0123456789abcdef then 0123456789abcdef0 then password=notAHexString", "AKIA" + "Q7" * 8, *SECRETS]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in find_secrets_job(spark, str(tmp_path)).collect()}
    assert (got[0].n_assign, got[0].n_access, got[0].n_hex) == (1, 0, 2)
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex) == (0, 1, 0)
    for row in got.values():
        kinds = Counter(span.split(":")[0] for span in row.spans.split(","))
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
