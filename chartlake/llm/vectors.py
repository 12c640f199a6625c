"""What the vector operators share: usable vectors and columns of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_sample(vectors: DataFrame, vec_id: str, vector: str, most: int) -> np.ndarray:
    """At most `most` vectors of the commonest length among them, chosen by a hash of their ids."""
    rows = vectors.orderBy(F.xxhash64(vec_id, F.lit(11)), vec_id).limit(most).select(vector).collect()
    found = [np.array(r[0], dtype=float) for r in rows]
    lengths = [len(v) for v in found]
    return np.array([v for v in found if len(v) == max(set(lengths), key=lengths.count)]) if found else np.empty((0, 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
