"""Pack document pieces into as few training sequences as possible, using best-two-fit bin packing.

Each sequence is filled greedily, longest piece first. Its smallest piece is then swapped for the two unpacked
pieces that best fill the available space, if that leaves less unused capacity (Friesen and Langston, 1991).

Pieces are hash-partitioned into groups of bounded size, which are packed in parallel. Each group is a
representative sample of the lengths, so partitioning costs about one extra sequence per group. Only keys and
lengths are sent to the packing UDF.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from featureloom.operators.lookup import Lookup
from featureloom.sources.workspace import stage


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = 50_000
) -> DataFrame:
    """Add or overwrite the `sequence_id` and `offset` columns on rows with `doc_id, piece, length`.

    Every row is packed, including duplicates. Raises `ValueError` if a length is null or outside [1, `capacity`].
    Ties in length are broken by `doc_id` and `piece`, so input partitioning does not affect the result.
    """
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    # Materialise the generated row IDs so they stay stable across task retries.
    rows = stage(rows.withColumn("number", monotonically_increasing_id()), "pieces")
    sizes = rows.select("number", "row.doc_id", "row.piece", "row.length")
    n_pieces, n_valid = sizes.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_groups = max(ceil(n_pieces / pieces_per_group), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = group["length"].to_pylist()
        sequence_ids, offsets = np.empty((2, len(group)), np.int64)
        for sequence_id, indices in enumerate(best_two_fit(lengths, capacity)):
            offset = 0
            for index in indices:
                sequence_ids[index], offsets[index] = sequence_id, offset
                offset += lengths[index]
        sequence_ids = sequence_ids * n_groups + group["group"][0].as_py()
        return pa.table(
            {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    groups = sizes.withColumn(
        "group", pmod(xxhash64("doc_id", "piece"), lit(n_groups))
    ).groupBy("group")
    assignments = groups.applyInArrow(
        pack_group, "number long, sequence_id long, offset long"
    )
    return (
        Lookup.of(assignments, "number", row_level=True)
        .attach(rows)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into training rows of `sequence_id, ids, doc_ids, offsets`."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            expr("pieces.doc_id AS doc_ids"),
            expr("pieces.offset AS offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each packed sequence as a list of indices into `lengths`."""
    unpacked = _LengthIndex(lengths)
    while unpacked.lengths:
        indices, remaining = [], capacity
        while length := unpacked.longest_within(remaining):
            indices.append(unpacked.take(length))
            remaining -= length
        min_length = lengths[indices[-1]]
        # Never swap out a sequence's only piece: it would just start the next sequence with the same unused capacity.
        if (
            remaining
            and len(indices) > 1
            and (pair := unpacked.best_pair(min_length, min_length + remaining))
        ):
            replacements = [unpacked.take(length) for length in pair]
            unpacked.put_back(indices.pop(), min_length)
            indices += replacements
        yield indices


class _LengthIndex:
    """Positions of unpacked pieces indexed by length, with their distinct lengths in ascending order."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self.positions: dict[int, list[int]] = defaultdict(list)
        for position in reversed(range(len(lengths))):
            self.positions[lengths[position]].append(position)
        self.lengths = sorted(self.positions)

    def longest_within(self, capacity: int) -> int | None:
        n_fitting = bisect_right(self.lengths, capacity)
        return self.lengths[n_fitting - 1] if n_fitting else None

    def best_pair(self, lower_bound: int, capacity: int) -> tuple[int, int] | None:
        """Return the lengths of the two pieces with the largest sum in (`lower_bound`, `capacity`], or None."""
        best = None
        low = 0
        high = bisect_right(self.lengths, capacity) - 1
        while low <= high and lower_bound < capacity:
            short = self.lengths[low]
            long = self.lengths[high]
            if short + long > capacity:
                high -= 1
                continue
            if short + long > lower_bound and (
                low < high or len(self.positions[short]) > 1
            ):
                best, lower_bound = (long, short), short + long
            low += 1
        return best

    def take(self, length: int) -> int:
        if len(self.positions[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self.positions[length].pop()

    def put_back(self, position: int, length: int) -> None:
        if not self.positions[length]:
            insort(self.lengths, length)
        self.positions[length].append(position)
