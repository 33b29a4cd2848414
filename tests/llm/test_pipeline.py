"""The corpus pipeline from documents to packed sequences, on made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = {"en": "the house and water under green tree with people from small town".split(),
         "de": "das haus und wasser unter grüner baum mit leuten aus kleiner stadt".split()}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "e", "er"]) for _ in range(60)), lang, "abc"[i % 3], 1))
    secret = rng.randbytes(20).hex()  # made up
    rows[7] = (7, rows[7][1] + f" password: {secret}", "de", "b", 1)
    rows += [(500 + i, rows[i][1], rows[i][2], "a", 1) for i in range(0, 40, 4)]  # copies
    rows += [(None, rows[9][1] + " and no id at all", "de", None, 1), (600, None, None, "a", None), (601, "12 34", "en", "a", 1)]
    return spark.createDataFrame(rows, COLUMNS), secret


def test_each_stage_takes_effect(spark, tmp_path):
    docs, secret = made_up_documents(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = docs.collect()
    languages = {row.doc_id: row.lang for row in seen["language"]}
    assert not {600, 601} & set(languages) and None in languages and languages[8] == "en"
    kept = [row.doc_id for row in seen["near_duplicates"]]
    assert len(set(kept) & set(range(400))) == 400 and not set(range(500, 540)) & set(kept) and None in kept
    assert not any(secret in row.text for row in seen["secrets"])
    assert all(row.n_chars == len(row.text) for row in seen["secrets"])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() >= len(seen["mixing"]) > 400 and packed.where("offset + length > 1024").count() == 0


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
