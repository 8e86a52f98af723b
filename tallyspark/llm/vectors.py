"""Vectors as integers, so that sums and products over them are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_steps(vector: Column, steps: int, shift: int = 0) -> Column:
    """Each entry as its number of whole steps of 1/``steps``, plus ``shift``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + shift)


def complete(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector holds finite numbers only and has the length that most such vectors have."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    finite = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~bad)
    usual = finite.groupBy(F.size(column).alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "length").first()
    return finite.where(F.size(column) == (usual["length"] if usual else 0))


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A column of ``rows`` lists of equal length as a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(rows, -1) if rows else values.reshape(0, 0)
