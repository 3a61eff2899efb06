"""Represent embeddings as integer vectors so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, size, transform
from pyspark.sql.types import IntegralType


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Multiply each element of `embedding` by `scale` and floor it to a long. Other columns are unchanged.

    Rows are dropped if the vector is null or contains a null, NaN or infinite element.
    """
    vector = col("embedding").cast("array<double>")
    finite_df = embeddings.filter(forall(vector, lambda x: F.abs(x) < float("inf")))
    return finite_df.withColumn(
        "embedding", transform(vector, lambda x: floor(x * scale))
    )


def select_integer_vectors(df: DataFrame, *required_cols: str) -> DataFrame:
    """Select `vec_id, embedding, dimensions` and `required_cols`, dropping rows with a null in any of them."""
    if not isinstance(df.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError("the embeddings must be integers; see `quantised`")
    vector = col("embedding").cast("array<long>")
    valid_df = df.dropna(subset=["vec_id", *required_cols]).filter(
        forall(vector, lambda x: x.isNotNull())
    )
    return valid_df.select(
        col("vec_id").cast("long"),
        vector,
        size(vector).alias("dimensions"),
        *required_cols,
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), width)
