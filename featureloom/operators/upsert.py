"""Upsert changes into versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from featureloom.functions.columns import ColumnNames, cols, names
from featureloom.operators.keys import repartition_by_key
from featureloom.sources.versioned import VersionedTable
from featureloom.sources.workspace import checkpoint

ACTION_COLUMN = "action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

_CHANGE_VERSION_COLUMN = "changed_in_version"


def load(table: VersionedTable, df: DataFrame) -> None:
    """Overwrite the table with `df`, which must have one row per key, and add the tracking columns for `upsert`."""
    table.replace(
        df.withColumns(
            {ACTION_COLUMN: lit(KEPT), _CHANGE_VERSION_COLUMN: lit(table.version + 1)}
        )
    )


def upsert(table: VersionedTable, changes: DataFrame, key: ColumnNames) -> DataFrame:
    """Upsert `changes`, which must have one row per non-null key, and return the updated table.

    `action` records what this merge did to each row, unless `changes` supplies that column. Only
    the partitions affected by the changes are read and rewritten.
    """
    key = names(key)
    version = table.version + 1

    def merge_changes(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        target_df = repartition_by_key(target_df, key, source_df.count())
        # `repartition_by_key` has sized the partitions, so the changes fit in a hash table and neither side is sorted.
        old_df = _pack_non_key_columns(target_df, key, "_old")
        new_df = _pack_non_key_columns(source_df, key, "_new").hint("shuffle_hash")
        in_source = col("_new").isNotNull()
        in_target = col("_old").isNotNull()
        values = {
            name: when(in_source, col("_new")[name]).otherwise(col("_old")[name])
            for name in source_df.columns
            if name not in key
        }
        values[ACTION_COLUMN] = coalesce(
            values[ACTION_COLUMN], when(in_target, UPDATED).otherwise(INSERTED)
        )
        return old_df.join(new_df, list(key), "full").select(
            *cols(key), *(value.alias(name) for name, value in values.items())
        )

    if ACTION_COLUMN not in changes.columns:
        changes = changes.withColumn(ACTION_COLUMN, lit(None).cast("string"))
    table.merge(
        checkpoint(changes.withColumn(_CHANGE_VERSION_COLUMN, lit(version))),
        merge_changes,
    )
    action = when(col(_CHANGE_VERSION_COLUMN) == version, col(ACTION_COLUMN)).otherwise(
        KEPT
    )
    return table.read().withColumn(ACTION_COLUMN, action).drop(_CHANGE_VERSION_COLUMN)


def _pack_non_key_columns(
    df: DataFrame, key: tuple[str, ...], struct_name: str
) -> DataFrame:
    return df.select(
        *cols(key),
        struct(*cols(name for name in df.columns if name not in key)).alias(
            struct_name
        ),
    )
