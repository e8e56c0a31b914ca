"""Rows of a vector column that can be compared, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(rows: DataFrame) -> DataFrame:
    """Rows with an id whose ``embedding`` is neither null, empty nor zero and holds finite numbers only."""
    return (rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                        *(["label"] if "label" in rows.columns else []))
            .where("vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
                   "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
