"""Features for a long table that is bucketed by line.

The table is written by the tasks that explode its lines. Features use the same bucketing and are stored as one array
per line with one element per day, so neither building the table nor joining features shuffles the long rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    explode,
    get,
    lit,
    sequence,
    size,
)

from featureloom.functions.columns import col, cols, distinct_names, quote
from featureloom.operators.features import Feature, RollingAverage
from featureloom.operators.history import RANK
from featureloom.operators.lookup import Lookup
from featureloom.operators.packed import ARRAY_INDEX, PackedLookup, pack_into_arrays
from featureloom.sources.tables import BucketSpec

VALUE_BYTES = 8


@dataclass(frozen=True)
class LineTable:
    """A stored long table, bucketed by line, whose bucket spec includes a grid layout."""

    rows: DataFrame
    buckets: BucketSpec

    def can_average(self, feature: Feature) -> bool:
        """Return whether `averaged` supports this feature, assuming its ordering matches the grid's."""
        if type(feature) is not RollingAverage:
            return False
        return feature.fits_lines(
            self.rows.schema[feature.value].dataType, self.buckets.grid.n_days
        )

    def averaged(self, features: Sequence[RollingAverage]) -> DataFrame:
        """Compute rolling averages over the whole table in grid order, returned as per-line arrays."""
        line_column = self.buckets.column
        grid = self.buckets.grid
        values = {f"_cells_{feature.value}": col(feature.value) for feature in features}
        cells_df = self._placed(self.rows).select(
            line_column,
            RANK,
            ARRAY_INDEX,
            *(expr.alias(name) for name, expr in values.items()),
        )
        lines = pack_into_arrays(cells_df, (line_column, RANK), grid.n_days)
        for feature in features:
            lines = feature.add_to_lines(
                lines, f"_cells_{feature.value}", RANK, grid.n_lines, grid.n_days
            )
        return lines.drop(*values)

    def of_rows(self, df: DataFrame) -> DataFrame:
        """Pack a table keyed by grid position into per-line arrays."""
        cells_df = (
            self._placed(df)
            .drop(self.buckets.row_key)
            .repartition(self.buckets.count, RANK)
        )
        packed_df = pack_into_arrays(cells_df, RANK, self.buckets.grid.n_days)
        return self._for_lines(
            Lookup(
                packed_df, (RANK,), self._size_of(packed_df), True, self.buckets.count
            )
        )

    def laid_out(self, lookup: Lookup) -> DataFrame:
        """Pack any lookup into per-line arrays. No long rows are shuffled if its keys are line columns, plus optionally date."""
        grid = self.buckets.grid
        value_columns = [
            name for name in lookup.table.columns if name not in lookup.keys
        ]
        line_keys = tuple(key for key in lookup.keys if key in grid.line_columns)
        if line_keys == lookup.keys:
            packed_df = lookup.table.withColumns(
                {name: array(col(name)) for name in value_columns}
            )
        elif line_keys and set(lookup.keys) == {*line_keys, grid.date}:
            date_index_df = (
                self._placed(self.rows)
                .filter(F.col(RANK) == 0)
                .select(grid.date, ARRAY_INDEX)
            )
            cells_df = lookup.table.join(broadcast(date_index_df), grid.date).drop(
                grid.date
            )
            packed_df = pack_into_arrays(
                cells_df.repartition(self.buckets.count, *cols(line_keys)),
                line_keys,
                grid.n_days,
            )
        else:
            joined_df = lookup.attach(
                self.rows.select(cols(distinct_names(grid.position, *lookup.keys)))
            )
            return self.of_rows(joined_df.select(cols((grid.position, *value_columns))))
        # Each group's arrays fan out to all its lines, so the join needs more tasks than its input size suggests.
        return self._for_lines(
            Lookup(
                packed_df, line_keys, lookup.size_bytes, n_buckets=self.buckets.count
            )
        )

    def lookup(self, packed_df: DataFrame, keys: tuple[str, ...]) -> Lookup:
        """Build a lookup that joins per-line arrays, packed from a table with these `keys`, without shuffling the rows."""
        array_index = (
            lit(0) if set(keys) <= set(self.buckets.grid.line_columns) else self._day
        )
        return PackedLookup(
            packed_df.drop(RANK),
            (self.buckets.column,),
            self._size_of(packed_df),
            place=array_index,
        )

    @property
    def _day(self) -> Column:
        return F.expr(
            f"int({quote(self.buckets.row_key)} div {max(self.buckets.grid.n_lines, 1)})"
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                RANK: col(self.buckets.row_key) % max(self.buckets.grid.n_lines, 1),
                ARRAY_INDEX: self._day,
            }
        )

    def _for_lines(self, lookup: Lookup) -> DataFrame:
        id_columns = (self.buckets.column, RANK)
        first_day_df = self._placed(
            self.rows.filter(col(self.buckets.row_key) < self.buckets.grid.n_lines)
        )
        lines = first_day_df.select(cols(distinct_names(*id_columns, *lookup.keys)))
        return lookup.attach(lines).drop(*set(lookup.keys) - set(id_columns))

    def _size_of(self, packed_df: DataFrame) -> int:
        n_value_columns = len(set(packed_df.columns) - {self.buckets.column, RANK})
        return (
            self.buckets.grid.n_lines
            * self.buckets.grid.n_days
            * n_value_columns
            * VALUE_BYTES
        )


def explode_by_position(packed_df: DataFrame, buckets: BucketSpec) -> DataFrame:
    """Explode per-line arrays to one row per grid position. This is the inverse of `LineTable.of_rows`."""
    grid = buckets.grid
    value_columns = [
        name for name in packed_df.columns if name not in (buckets.column, RANK)
    ]
    exploded_df = packed_df.withColumn(
        ARRAY_INDEX, explode(sequence(lit(0), lit(grid.n_days - 1)))
    )
    position = F.col(ARRAY_INDEX).cast("long") * grid.n_lines + F.col(RANK)
    elements = (
        get(col(name), F.col(ARRAY_INDEX) % size(col(name))).alias(name)
        for name in value_columns
    )
    return exploded_df.select(position.alias(grid.position), *elements)


def exploded_size(packed_df: DataFrame, buckets: BucketSpec) -> Column:
    """Return an aggregate for the uncompressed size in bytes of `explode_by_position` output, assuming numeric arrays."""
    return count("*") * (buckets.grid.n_days * len(packed_df.columns) * VALUE_BYTES)
