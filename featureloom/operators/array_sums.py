"""Element-wise array sums over groups of any size, where a row may belong to multiple groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lead, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

from featureloom.functions.columns import cols
from featureloom.operators.custom import register_library_pickle_by_value

# Number of cells that a task sums at once. Each chunk emits one partial sum array per group.
CELLS_PER_CHUNK = 4_000_000

# Partial sums are serialised for the shuffle using the narrowest of these types that is lossless.
_DTYPES_BY_ITEMSIZE = {1: np.int8, 2: np.int16, 4: np.float32, 8: np.float64}


def reduce_sums(
    df: DataFrame,
    groups: Column,
    cells: Column,
    reducer: Callable[[np.ndarray], tuple],
    schema: str,
    n_tasks: int,
) -> DataFrame:
    """Sum `cells` element-wise per group, apply `reducer`, and return the group keys and the columns of `schema`.

    `groups` is an array with one struct for each group that the row belongs to. All `cells` arrays must have the same
    length, and null elements count as 0. Partial sums are shuffled once, into `n_tasks` partitions.
    """
    register_library_pickle_by_value()
    input_df = df.select(
        groups.alias("groups"), cells.cast("array<double>").alias("cells")
    )
    key_schema = input_df.schema["groups"].dataType.elementType
    result_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]

    def merge_and_reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0.0
        for batch in batches:
            reduced = []
            for encoded, is_last in zip(
                batch["_sums"].to_pylist(), batch["_is_last"].to_pylist(), strict=True
            ):
                sums = sums + _decode_sums(encoded)
                if is_last:
                    reduced.append(reducer(sums))
                    sums = 0.0
            values = [
                pa.array([row[i] for row in reduced], arrow_type)
                for i, arrow_type in enumerate(arrow_types)
            ]
            group_keys = batch.select(key_schema.names).filter(batch["_is_last"])
            yield pa.record_batch(
                [*group_keys.columns, *values],
                names=[*key_schema.names, *result_schema.names],
            )

    partials = input_df.mapInArrow(
        _partial_sums, StructType([*key_schema, StructField("_sums", BinaryType())])
    )
    partitioned = partials.repartition(n_tasks, *cols(key_schema.names))
    group_window = Window.partitionBy(
        xxhash64(*cols(key_schema.names)), *cols(key_schema.names)
    ).orderBy("_sums")
    flagged = partitioned.withColumn(
        "_is_last", lead("_sums").over(group_window).isNull()
    )
    return flagged.mapInArrow(
        merge_and_reduce, StructType([*key_schema, *result_schema])
    )


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        length = len(batch["cells"][0])
        rows_per_chunk = max(CELLS_PER_CHUNK // max(length, 1), 1)
        for chunk in (
            batch.slice(start, rows_per_chunk)
            for start in range(0, len(batch), rows_per_chunk)
        ):
            cells = (
                chunk["cells"]
                .flatten()
                .fill_null(0.0)
                .to_numpy()
                .reshape(len(chunk), length)
            )
            keys = pa.Table.from_struct_array(chunk["groups"].flatten())
            row_indices = np.repeat(
                np.arange(len(chunk)), pc.list_value_length(chunk["groups"]).to_numpy()
            )
            grouped = keys.append_column("_row", pa.array(row_indices)).group_by(
                keys.column_names, use_threads=False
            )
            groups = grouped.aggregate([("_row", "list")])
            sums = pa.array(
                [
                    _encode_sums(cells[idx].sum(axis=0))
                    for idx in groups["_row_list"].to_pylist()
                ],
                pa.binary(),
            )
            yield from groups.select(keys.column_names).append_column(
                "_sums", sums
            ).to_batches()


def _encode_sums(sums: np.ndarray) -> bytes:
    with np.errstate(invalid="ignore", over="ignore"):
        downcast = next(
            (
                cast
                for cast in map(sums.astype, _DTYPES_BY_ITEMSIZE.values())
                if (cast == sums).all()
            ),
            sums,
        )
    return downcast.tobytes() + bytes([downcast.itemsize])


def _decode_sums(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded[:-1], _DTYPES_BY_ITEMSIZE[encoded[-1]]).astype(
        np.float64
    )
