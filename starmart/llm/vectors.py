"""Which embedding vectors can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _usable() -> Column:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that take part in comparisons: those with an id whose vector
    is finite, not all zero and as long as most others (of equally common lengths, the shortest)."""
    found = vectors.where(F.col("vec_id").isNotNull() & _usable()).select("vec_id", "embedding")
    lengths = found.groupBy(F.size("embedding").alias("n")).count()
    usual = lengths.orderBy(F.desc("count"), "n").first()
    return found.where(F.size("embedding") == (usual["n"] if usual else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows whose vector is there and holds finite numbers only; vectors
    may be zero and differ in length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.where(F.coalesce(finite, F.lit(False))).select("vec_id", "embedding")
