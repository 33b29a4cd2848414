"""Hard negatives and whitened embeddings against direct computations over all pairs and all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlake.llm import negatives
from vidlake.llm.negatives import hard_negatives
from vidlake.llm.whitening import principal_directions, whiten

COLUMNS = "vec_id long, embedding array<double>, label int, data int, tree string, component int"
NOT_VECTORS = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0]]


def vectors(spark, values, labels):
    made = [(i, [float(x) for x in v], label, 1, "x", 2) for i, (v, label) in enumerate(zip(values, labels))]
    odd = [(10_000 + i, v, 1, 1, "x", 2) for i, v in enumerate(NOT_VECTORS)]
    return spark.createDataFrame([*made, *odd], COLUMNS)


def directly_mined(values, labels, every):
    x, ids, found = np.floor(256 * values).astype(int), np.arange(len(values)), set()
    for i in ids[::every]:
        scores = x @ x[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            found |= {(i, p, rank, j, scores[p], scores[j]) for rank, j in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("tree", [65_536, 150])
def test_hard_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, tree):
    for name, value in (("TREE", tree), ("LEAF", 16), ("BRANCHES", 3), ("FEWEST", 10)):
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(4)
    values = rng.normal(size=(6, 12))[rng.integers(0, 6, 700)] + rng.normal(size=(700, 12)) * 0.4
    values[300:500] = values[300]  # copies: ties by id
    labels = np.where(rng.random(700) < 0.5, 0, rng.integers(0, 4, 700))
    df = vectors(spark, values, labels.tolist())
    repeated = df.unionByName(df.where("vec_id < 50")).unionByName(df.where("vec_id = 9").withColumn("label", F.lit(None)))
    got = hard_negatives(repeated, F.col("vec_id") % 7 == 0).collect()
    want = directly_mined(values, labels, 7)
    assert len(got) == len(want) > 500
    assert {tuple(row) for row in got} == want


def test_hard_negatives_of_too_few_rows(spark):
    df = vectors(spark, np.eye(12)[:2], [1, 2])
    assert hard_negatives(df, F.lit(True)).count() == 0
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_whitened_components_equal_the_eigenvectors(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(400, 12)) * np.linspace(3, 1, 12) @ rng.normal(size=(12, 12))
    df = vectors(spark, np.vstack([values, values[:100]]), [None] * 500)
    rows = whiten(df).toPandas()
    x = np.floor(256 * values).astype(int)
    centred = x - x.sum(axis=0) / len(x)
    shares, turn = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(rows) == 4 * 500 and set(rows["n"]) == {400} and rows["identity_error"].max() < 1e-10
    for component, part in rows.groupby("component"):
        part = part.set_index("vec_id").sort_index()
        want = centred @ turn[:, -component] / np.sqrt(shares[-component])
        got = part["whitened"].to_numpy()
        assert np.allclose(got[:400] * np.sign(got[0] * want[0]), want, atol=1e-9)
        assert (got[400:] == got[:100]).all()
        assert np.allclose(part["explained"], shares[-component] / shares.sum(), rtol=1e-10)
        assert part["deviation"].tolist()[:400] == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance(spark):
    df = vectors(spark, np.ones((5, 12)), [1] * 5)
    assert whiten(df).count() == 0
    assert whiten(df.limit(0)).count() == 0
    line = vectors(spark, np.outer(np.arange(6), np.ones(12)), [1] * 6)
    assert {(r.component, r.n) for r in whiten(line).collect()} == {(1, 6)}


@pytest.mark.parametrize("values", [
    np.ones(9), np.repeat([5.0, 3.0, 1.0], 3), np.array([4.0, 3, 3 - 1e-9, 3 - 1e-12, 1, 1e-5, 1e-7, 0, 0]), np.arange(9.0)])
def test_directions_of_equal_close_and_missing_values(values):
    rng = np.random.default_rng(6)
    left, right = (np.linalg.qr(rng.normal(size=(9, 9)))[0] for _ in range(2))
    found, directions = principal_directions(left * values @ right.T, 9)
    assert np.allclose(found, np.sort(values ** 2)[::-1], rtol=1e-12, atol=1e-14)
    assert np.allclose(directions.T @ directions, np.eye(directions.shape[1]), atol=1e-10)
    gram = right * values ** 2 @ right.T
    assert np.allclose(gram @ directions, directions * found[:directions.shape[1]], atol=1e-12)
