"""Embeddings with whole-number components, whose sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.llm.shipping import ship_by_value

SCALE = 256  # a component x becomes floor(SCALE * x)


def whole_vectors(vectors: DataFrame, vector_col: str, bits: int = 31, **kept: Column) -> tuple[DataFrame, int]:
    """The ``kept`` columns and ``data``, each usable vector's scaled components, with their number.

    ``data`` holds little-endian signed 32-bit integers. Left out are vectors
    that are null, empty or hold a component that is null, not finite or, once
    scaled, of more than ``bits`` bits; so are those whose length is not the
    most frequent one (of equally frequent ones, the shortest).
    """
    rows = vectors.select(*[column.alias(name) for name, column in kept.items()],
                          F.col(vector_col).cast("array<double>").alias("vector"))
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x) < 2.0 ** bits / SCALE, F.lit(False)))
    rows = rows.where((F.size("vector") > 0) & fits)
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common.length if common else 0

    def scale(batches):
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
            data = [row.tobytes() for row in np.floor(values * SCALE).astype("<i4")]
            yield batch.drop_columns(["vector"]).append_column("data", pa.array(data, pa.binary()))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "vector"]
    return rows.where(F.size("vector") == length).mapInArrow(scale, ", ".join([*fields, "data binary"])), length


def matrix(data, length: int) -> np.ndarray:
    """The rows of ``data`` as a matrix of 32-bit integers."""
    return np.frombuffer(b"".join(data), "<i4").reshape(-1, length)


ship_by_value(__name__)
