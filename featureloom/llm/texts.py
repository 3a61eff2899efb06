"""Helpers for passing whole texts to Python in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

CHUNK_BYTES = 2 << 20


def drop_null_doc_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`, keeping all columns."""
    return documents.filter(col("doc_id").isNotNull())


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with null ids and replacing null texts with empty strings."""
    return drop_null_doc_ids(documents).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total size of at most `limit` plus the size of one item."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)], strict=False)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with about `limit` bytes of a text or binary column. Values are never split."""
    for batch in batches:
        for start, stop in chunk_bounds(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to chunks of the `text` column in an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        return pa.concat_arrays(
            [func(chunk["text"]) for chunk in chunk_batches([batch], "text")]
        )

    return arrow_udf(apply_in_chunks, return_type)(text_or_empty())


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `0, 1, ..., size - 1` for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
