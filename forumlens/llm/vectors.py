"""Vectors as whole numbers, so that distances, sums and ties are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1 << 27  # squared distances of thousands of components still fit in 64 bits


def is_finite(vector: str | Column) -> Column:
    """Whether the vector is there and none of its components is null, infinite or no number."""
    known = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(known, F.lit(False))


def scaled(vector: str | Column, scale: int) -> Column:
    """Every component x as ``floor(scale * x)``, held within plus and minus ``LARGEST``."""
    value = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))
    return F.transform(vector, lambda x: value(x).cast("int"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A column of equally long vectors as rows of 64-bit integers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def squared_distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row from ``point``."""
    apart = rows - point
    return np.einsum("ij,ij->i", apart, apart)
