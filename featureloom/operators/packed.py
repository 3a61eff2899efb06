"""Pack values into one array per key, so that joins shuffle one row per key instead of many."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_sort,
    collect_list,
    concat,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from featureloom.functions.columns import ColumnNames, col, cols, names
from featureloom.operators.lookup import Lookup, left_join

ARRAY_INDEX = "_place"


def pack_into_arrays(
    df: DataFrame, group_by: ColumnNames, array_length: int
) -> DataFrame:
    """Collect each value column into one array per group. Expects at most one row per group and `ARRAY_INDEX`.

    Indices are integers in [0, `array_length`). Missing indices are filled with null.
    """
    value_fields = [
        f for f in df.schema if f.name not in (*names(group_by), ARRAY_INDEX)
    ]
    entries_agg = collect_list(
        struct(ARRAY_INDEX, *(col(f.name) for f in value_fields))
    )
    entries = F.col("_listed")
    nulls = [lit(None).cast(f.dataType).alias(f.name) for f in value_fields]
    missing_indices = array_except(
        sequence(lit(0), lit(array_length - 1)), entries[ARRAY_INDEX]
    )
    padded_entries = concat(
        entries,
        transform(
            missing_indices, lambda index: struct(index.alias(ARRAY_INDEX), *nulls)
        ),
    )
    dense_entries = when(size(entries) == array_length, entries).otherwise(
        padded_entries
    )
    grouped_df = df.groupBy(cols(group_by)).agg(entries_agg.alias("_listed"))
    sorted_df = grouped_df.withColumn(
        "_listed",
        array_sort(
            dense_entries, lambda left, right: left[ARRAY_INDEX] - right[ARRAY_INDEX]
        ),
    )
    return sorted_df.select(
        *cols(group_by), *(entries[f.name].alias(f.name) for f in value_fields)
    )


@dataclass(frozen=True)
class PackedLookup(Lookup):
    """A lookup table of arrays, from which each joined row gets the elements at index `place`.

    Intended for input that is bucketed by the join key and so needs no shuffle.
    """

    place: Column = field(kw_only=True)

    def attach(
        self,
        rows: DataFrame,
        keys_like: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        value_columns = [name for name in self.table.columns if name not in self.keys]
        joined_df = left_join(
            rows.drop(*value_columns),
            self.table,
            self.keys,
            "shuffle_hash",
            where=where,
        )
        return joined_df.withColumns(
            {name: get(col(name), self.place) for name in value_columns}
        )


@dataclass(frozen=True)
class DatedLookup(Lookup):
    """A lookup keyed by group and date, packed into arrays and joined on the group alone. The calendar limits array size.

    Input bucketed by the group needs no shuffle. Other input is shuffled in runs of one group, which compress well.
    """

    def attach(
        self,
        rows: DataFrame,
        keys_like: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        group_col, date_col = self.keys
        value_columns = [name for name in self.table.columns if name not in self.keys]
        grouped_df = self.table.groupBy(col(group_col)).agg(
            collect_list(struct(*cols((date_col, *value_columns)))).alias("_listed")
        )
        arrays = (F.col("_listed")[name].alias(name) for name in value_columns)
        packed_df = grouped_df.select(
            col(group_col), F.col("_listed")[date_col].alias("_dates"), *arrays
        )
        lookup = Lookup(
            packed_df,
            (group_col,),
            self.size_bytes,
            self.n_buckets is not None,
            self.n_buckets,
        )
        joined_df = lookup.attach(rows, keys_like, where)
        date_index = (array_position("_dates", col(date_col)) - 1).cast("int")
        return joined_df.withColumns(
            {name: get(col(name), date_index) for name in value_columns}
        ).drop("_dates")
