"""Whitening embeddings by the singular values of their centred rows.

Blocks of centred rows shrink by QR to one small triangle with the same
singular values. Householder reflections make it bidiagonal. The quotient
difference algorithm with shifts (dqds) finds the squared singular values to
high relative accuracy, and twisted factorisations give their directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.shipping import ship_by_value, stored
from vidlake.llm.totals import total_counts
from vidlake.llm.wholevectors import matrix, whole_vectors
from vidlake.sources.tables import read_table

FACTORS_AT_ONCE = 32  # triangles that one task stacks and reduces to one
EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U.T @ matrix @ V``, and ``V``, by Householder reflections."""
    a, size = matrix.copy(), len(matrix)
    turn = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < size - 1:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            turn[:, k + 1:] -= 2 * np.outer(turn[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turn


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, falling, by dqds.

    The shift of each step is 1 / trace((B B.T)^-1), which never exceeds the
    least squared singular value, so that all quantities stay positive.
    """
    blocks, found = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)], []
    while blocks:
        q, e, moved = blocks.pop()
        if len(q) == 1:
            found.append(moved + q[0])
            continue
        cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS ** 2 * (moved + q[i])), None)
        if cut is not None:
            blocks += [(q[:cut + 1], e[:cut], moved), (q[cut + 1:], e[cut + 1:], moved)]
            continue
        d, inverse = q[0], 0.0
        for i, off in enumerate(e):
            inverse += 1 / d if d else np.inf
            d *= q[i + 1] / (d + off)
        shift = (1 - 4 * len(q) * EPS) / (inverse + (1 / d if d else np.inf))
        d = q[0] - shift
        for i in range(len(e)):
            q[i] = d + e[i]
            ratio = q[i + 1] / q[i]
            e[i] *= ratio
            d = max(0.0, d * ratio - shift)
        q[-1] = d
        blocks.append((q, e, moved + shift))
    return np.sort(found)[::-1]


def twisted_direction(diagonal: np.ndarray, above: np.ndarray, value: float, close: list[np.ndarray]) -> np.ndarray:
    """The right singular direction of one squared singular value, by twisted factorisation.

    The factorisations of ``B.T B - value`` from the top and from the bottom
    meet in the row where they leave least. The result is kept orthogonal to
    ``close``, the directions of nearly equal values; where nothing is left of
    it, the next best row is taken.
    """
    size, tiny = len(diagonal), np.finfo(float).tiny ** 0.5
    squares, products = diagonal ** 2, diagonal[:-1] * above
    from_top, top_pivot = np.full(size, -value), np.zeros(size)
    for i in range(size - 1):
        top_pivot[i] = (from_top[i] + squares[i]) or tiny
        from_top[i + 1] = above[i] ** 2 * (from_top[i] / top_pivot[i]) - value
    left, low_pivot, below = from_top + squares, np.zeros(size), squares[-1] - value
    for i in range(size - 2, -1, -1):
        low_pivot[i + 1] = (above[i] ** 2 + below) or tiny
        left[i] = from_top[i] + squares[i] * (below / low_pivot[i + 1])
        below = squares[i] * (below / low_pivot[i + 1]) - value
    best, most = np.zeros(size), 0.0
    for row in np.argsort(np.abs(left), kind="stable"):
        z = np.zeros(size)
        z[row] = 1.0
        for i in range(row - 1, -1, -1):
            z[i] = -products[i] / top_pivot[i] * z[i + 1]
        for i in range(row, size - 1):
            z[i + 1] = -products[i] / low_pivot[i + 1] * z[i]
        z /= np.linalg.norm(z)
        for other in close + close:
            z = z - other * (other @ z)
        if np.linalg.norm(z) > most:
            best, most = z, np.linalg.norm(z)
        if most > 0.1:
            break
    return best / most


@dataclass
class Whitening:
    """What :func:`fit_whitening` learned: ``project`` turns centred rows into whitened components."""

    rows: int
    sums: np.ndarray
    project: np.ndarray  # dimension x component
    explained: np.ndarray
    identity_error: float


def principal_directions(factor: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, falling, and the right directions of the first ones."""
    diagonal, above, turn = bidiagonal(factor)
    values = squared_singular_values(diagonal, above)
    found: list[np.ndarray] = []
    for value in values[:components]:
        if value <= len(values) * EPS * values[0]:
            break
        close = [z for z, other in zip(found, values) if other - value < 1e-3 * value]
        found.append(twisted_direction(diagonal, above, value, close))
    directions = turn @ np.array(found).reshape(-1, len(values)).T
    return values, directions * np.where(directions[np.abs(directions).argmax(axis=0), range(len(found))] < 0, -1, 1)


def fit_whitening(rows: DataFrame, length: int, components: int) -> Whitening:
    """Learn from the distinct vectors of ``rows``, as :func:`whole_vectors` gives them.

    Vectors without variance in some directions have fewer components.
    """
    fit = stored(rows.select("data").distinct(), "distinct_vectors")
    totals = total_counts(fit, lambda frame: np.append(matrix(frame["data"], length).sum(axis=0, dtype=np.int64), len(frame)),
                          length + 1)
    sums, count = totals[:-1], int(totals[-1])
    if not count:
        return Whitening(0, sums, np.zeros((length, 0)), np.zeros(0), 0.0)
    centre = sums / count

    def factor(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        triangle = np.zeros((0, length))
        for frame in frames:
            triangle = np.linalg.qr(np.vstack([triangle, matrix(frame["data"], length) - centre]), mode="r")
        yield pd.DataFrame({"triangle": [triangle.tobytes()]})

    def stack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        triangles = [np.frombuffer(data).reshape(-1, length) for frame in frames for data in frame["triangle"]]
        if triangles:
            yield pd.DataFrame({"triangle": [np.linalg.qr(np.vstack(triangles), mode="r").tobytes()]})

    factors = stored(fit.mapInPandas(factor, "triangle binary"), "triangles")
    parts = factors.count()
    while parts > FACTORS_AT_ONCE:
        parts = -(-parts // FACTORS_AT_ONCE)
        factors = stored(factors.repartition(parts, F.xxhash64("triangle")).mapInPandas(stack, "triangle binary"), "triangles")
    last = [np.frombuffer(row.triangle).reshape(-1, length) for row in factors.orderBy("triangle").collect()]
    triangle = np.linalg.qr(np.vstack([*last, np.zeros((length, length))]), mode="r")
    values, directions = principal_directions(triangle, components)
    project = directions / np.sqrt(values[:directions.shape[1]] / count)
    whitened = triangle @ project
    error = np.abs(whitened.T @ whitened / count - np.eye(project.shape[1])).max(initial=0)
    return Whitening(count, sums, project, values[:directions.shape[1]] / (values.sum() or 1), float(error))


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's first whitened components, uncorrelated and of variance 1 over the distinct vectors.

    Components of the vectors are scaled to whole numbers first. Returns per
    row and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (n^2 times the squared
    distance from the mean, exact; null if a long cannot hold it),
    ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).
    Unusable vectors (see :func:`whole_vectors`) give no row; repeated rows
    and null ids stay. If all vectors are equal nothing has variance and the
    result is empty.
    """
    rows, length = whole_vectors(vectors, vector_col, vec_id=F.col(id_col))
    rows = stored(rows, "whole_vectors")
    fitted = fit_whitening(rows, length, components)
    count, sums, project = fitted.rows, fitted.sums, fitted.project
    largest_sum = int(np.abs(sums).max(initial=0))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("data").to_pylist(), length).astype(np.int64)
            values = (x - sums / count) @ project
            largest = int(np.abs(x).max(initial=0))
            exact = x if length * largest * max(largest, largest_sum) < 2 ** 63 else x.astype(object)
            squares, products, rest = (exact * exact).sum(axis=1).tolist(), (exact @ sums).tolist(), sum(s * s for s in sums.tolist())
            deviations = [count * count * a - 2 * count * b + rest for a, b in zip(squares, products)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([d if d < 2 ** 63 else None for d in deviations], pa.int64()),
                 pa.array(list(values), pa.list_(pa.float64()))], ["vec_id", "deviation", "values"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    placed = rows.mapInArrow(apply, f"vec_id {id_type}, deviation long, values array<double>")
    explained = F.array(*[F.lit(float(share)) for share in fitted.explained]).cast("array<double>")
    return placed.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def whiten_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of all ``embeddings``."""
    return whiten(read_table(spark, data_dir, "embeddings"))


ship_by_value(__name__)
