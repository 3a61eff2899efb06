"""PCA whitening for embeddings, using a covariance matrix that is exact until the final division.

Each task shifts every dimension to a minimum of 0 and splits it into bit planes, packing 64 rows per word. The dot
product of two dimensions is then the sum of the popcounts of their pairwise ANDed planes, weighted by the two bits'
place values. Spark sums these integers, and centring also uses integer arithmetic. A large mean therefore causes no
loss of precision, and the covariance is bitwise identical regardless of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, mode

from featureloom.llm.vectors import as_matrix, select_integer_vectors
from featureloom.sources.workspace import stage

WORD_BITS = 64


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on `n` distinct vectors.

    `sums` holds the exact per-dimension sums, and `axes` the unit principal axes in descending order of `variances`.
    `identity_error` is the maximum absolute difference between the measured covariance of the whitened training
    vectors and the identity matrix.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Centre the vectors, project them onto the principal axes and scale to unit variance.

        Uses `einsum` so that identical vectors produce identical results.
        """
        offsets, remainders = self._from_whole_mean(vectors)
        return np.einsum(
            "ij,kj->ik", offsets - remainders / self.n, self.axes
        ) / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's exact squared distance from the mean times `n` squared, or null on int64 overflow."""
        offsets, remainders = self._from_whole_mean(vectors)
        approximate = np.square(offsets * float(self.n) - remainders).sum(axis=1)
        exact = np.square(offsets * self.n - remainders).sum(axis=1)
        return pa.array(exact, mask=(approximate > 1.5 * 2**63) | (exact < 0))

    def _from_whole_mean(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        floor_mean, remainders = (
            np.array([divmod(total, self.n) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )
        return vectors - floor_mean, remainders


def fit_whitening(vectors: DataFrame, n_components: int = 16) -> Whitening:
    """Fit a whitening model on the integer `embedding` values of rows with a `vec_id`.

    Embeddings are deduplicated so that duplicates do not bias the axes. Vectors that are null or contain a null are
    excluded, as are those whose length differs from the most common one (ties go to the shorter length).

    Zero-variance directions cannot be whitened, so the model may have fewer than `n_components` components, and has
    none for an empty table or a single distinct vector. Where variances are equal, any orthogonal axes may be chosen.
    Sums of products must fit in 38 digits. Only one value per pair of dimensions is collected to the driver.
    """
    if n_components < 1:
        raise ValueError(f"n_components must be positive, got {n_components}")
    distinct_df = stage(
        select_integer_vectors(vectors).select("embedding", "dimensions").distinct(),
        "distinct-vectors",
    )
    width = distinct_df.agg(mode("dimensions", deterministic=True)).first()[0]
    if width is None:
        return Whitening(0, (), np.zeros((0, 0)), np.zeros(0), 0.0)
    training_df = distinct_df.filter(col("dimensions") == width).select("embedding")

    partial_sums_df = training_df.mapInArrow(
        partial(_exact_moments, width=width), "cell int, total decimal(38, 0)"
    )
    n, sums, covariance = _covariance_from_moments(
        np.frompyfunc(int, 1, 1)(_collect_symmetric_matrix(partial_sums_df, width + 1))
    )
    variances, axes = np.linalg.eigh(covariance)
    total_variance = float(np.trace(covariance))
    top_indices = np.flatnonzero(
        variances > total_variance * width * np.finfo(float).eps
    )[::-1][:n_components]
    # Eigenvector signs are arbitrary. Make the largest-magnitude entry positive so they are consistent across runs.
    axes = np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in axes.T[top_indices]]
    ).reshape(len(top_indices), width)
    model = Whitening(n, tuple(sums), axes, variances[top_indices], total_variance)

    partial_sums_df = training_df.mapInArrow(
        partial(_whitened_moments, model=model), "cell int, total double"
    )
    whitened_cov = _covariance_from_moments(
        _collect_symmetric_matrix(partial_sums_df, len(top_indices) + 1)
    )[2]
    return replace(
        model,
        identity_error=float(
            np.abs(whitened_cov - np.eye(len(top_indices))).max(initial=0)
        ),
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Return `vec_id, whitened, deviation` for each row, including duplicates, without a shuffle; see `Whitening`.

    Rows with a null id, a null in their vector, or a vector length different from the model's are dropped. All rows
    are dropped if the model was fitted on no data. Other columns are ignored, and empty input gives empty output.
    """
    width = len(model.sums)

    @arrow_udf("whitened array<double>, deviation long")
    def whiten_batch(embeddings: pa.Array) -> pa.Array:
        matrix = as_matrix(embeddings, width)
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(model.axes)
        whitened = pa.ListArray.from_arrays(offsets, model.coordinates(matrix).ravel())
        return pa.StructArray.from_arrays(
            [whitened, model.deviations(matrix)], ["whitened", "deviation"]
        )

    valid_df = select_integer_vectors(vectors).filter(
        (col("dimensions") == width) & lit(model.n > 0)
    )
    return valid_df.select("vec_id", whiten_batch("embedding").alias("result")).select(
        "vec_id", "result.*"
    )


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack unsigned rows into words indexed by bit and dimension. Each word holds one bit from each of 64 rows."""
    columns = np.pad(
        np.ascontiguousarray(values.T), ((0, 0), (0, -len(values) % WORD_BITS))
    )
    bits = np.arange(max(int(values.max()).bit_length(), 1), dtype=np.uint64)
    return np.stack(
        [
            np.packbits((columns >> bit).astype(np.uint8) & 1, axis=1).view(np.uint64)
            for bit in bits
        ]
    )


def scatter(vectors: np.ndarray) -> np.ndarray:
    """Compute the uncentred scatter matrix `vectors.T @ vectors` as arbitrary-precision integers."""
    column_mins = vectors.min(axis=0)
    planes = bit_planes((vectors - column_mins).view(np.uint64))
    n_bits, width, _ = planes.shape
    counts_by_power = np.zeros((2 * n_bits - 1, width, width), np.int64)
    for bit, column in np.ndindex(n_bits, width):
        popcounts = np.bitwise_count(planes[bit, column] & planes[:, column:])
        counts_by_power[bit : bit + n_bits, column, column:] += popcounts.sum(
            axis=2, dtype=np.int64
        )

    upper = _sum_weighted_bit_counts(counts_by_power)
    sums = _sum_weighted_bit_counts(np.bitwise_count(planes).sum(axis=2))
    shift = column_mins.astype(object)
    return (
        upper
        + np.triu(upper, 1).T
        + np.outer(shift, sums)
        + np.outer(sums + len(vectors) * shift, shift)
    )


def _sum_weighted_bit_counts(counts: np.ndarray) -> np.ndarray:
    return sum(
        bit_counts.astype(object) << power for power, bit_counts in enumerate(counts)
    )


def _prepend_ones_column(matrix: np.ndarray) -> np.ndarray:
    """Prepend a column of ones so that the sums of products also include the row count and column sums."""
    return np.insert(matrix, 0, 1, axis=1)


def _exact_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    matrices = (
        _prepend_ones_column(as_matrix(batch["embedding"], width))
        for batch in batches
        if len(batch)
    )
    return _sum_upper_triangles(map(scatter, matrices), pa.decimal128(38, 0))


def _whitened_moments(
    batches: Iterator[pa.RecordBatch], model: Whitening
) -> Iterator[pa.RecordBatch]:
    matrices = (
        _prepend_ones_column(
            model.coordinates(as_matrix(batch["embedding"], len(model.sums)))
        )
        for batch in batches
    )
    return _sum_upper_triangles(
        (matrix.T @ matrix for matrix in matrices), pa.float64()
    )


def _sum_upper_triangles(
    matrices: Iterator[np.ndarray], data_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Sum a task's symmetric matrices, if any, and yield the upper triangle as `cell, total` rows."""
    if (first := next(matrices, None)) is not None:
        totals = sum(matrices, first)[np.triu_indices(len(first))]
        yield pa.record_batch(
            {
                "cell": np.arange(len(totals), dtype=np.int32),
                "total": pa.array(totals, data_type),
            }
        )


def _collect_symmetric_matrix(partial_sums_df: DataFrame, size: int) -> np.ndarray:
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_pylist()
    )
    matrix = np.empty((size, size), object)
    matrix[np.triu_indices(size)] = matrix.T[np.triu_indices(size)] = totals
    return matrix


def _covariance_from_moments(moments: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, sums and covariance. Integer inputs stay exact until the final division."""
    n = moments[0, 0]
    sums = moments[0, 1:]
    products = moments[1:, 1:]
    return n, sums, ((n * products - np.outer(sums, sums)) / n**2).astype(float)
