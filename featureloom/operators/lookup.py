"""Left joins from a large table to a lookup table with one row per key.

The join strategy is chosen from the lookup table's measured size, never from an estimate. Small
tables are broadcast to avoid shuffling the large side. Larger ones use a shuffle join in which hot
keys and null keys are salted to mitigate skew.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from featureloom.functions.columns import (
    ColumnNames,
    all_not_null,
    col,
    cols,
    names,
    total,
)
from featureloom.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    estimate_task_count,
)
from featureloom.sources.workspace import checkpoint_with_metrics

HOT_KEY_SAMPLE = 0.01
# A join's hash table cannot spill to disk and takes about three times the size of its rows.
HASH_TABLE_BYTES_PER_TASK = 16 << 20

# Types whose values are bit-for-bit reproducible on task retry, as a deterministic salt requires.
_EXACT_TYPES = (IntegralType, StringType, DateType, TimestampType, TimestampNTZType)


def size_in_memory(table: DataFrame) -> Column:
    """Return an aggregate for the table's uncompressed size in bytes."""
    return total(
        sum(
            (_value_bytes(col(f.name), f.dataType) for f in table.schema),
            lit(8).cast("long"),
        )
    )


def _value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(kind, MapType) and all(
        isinstance(t, NumericType) for t in (kind.keyType, kind.valueType)
    ):
        payload_bytes = size(value) * 16
    elif isinstance(kind, (ArrayType, MapType, StructType)):
        payload_bytes = octet_length(to_json(value)) * 4
    else:
        return lit(8)
    return coalesce(payload_bytes, lit(0)) + 8


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one or a few rows per key, and its in-memory size. Null keys never match.

    `row_level` means the join keys are also unique in the large table, so there are no hot keys.
    A table already bucketed by its key into `n_buckets` is joined on those buckets and is not shuffled.
    """

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    row_level: bool = False
    n_buckets: int | None = None

    @classmethod
    def of(cls, table: DataFrame, keys: ColumnNames, row_level: bool = False) -> Lookup:
        """Build a lookup by checkpointing the table and measuring its size in the same pass."""
        checkpointed_df, metrics = checkpoint_with_metrics(
            table, size=size_in_memory(table)
        )
        return cls(checkpointed_df, names(keys), metrics["size"], row_level)

    def attach(
        self,
        rows: DataFrame,
        keys_like: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Left-join the lookup's non-key columns onto `rows`, replacing any columns with the same name.

        `keys_like` is a cheaper DataFrame with the same join keys as `rows`, used to detect hot keys.
        `where` is an additional join condition.
        """
        spark = rows.sparkSession
        rows = rows.drop(
            *(name for name in self.table.columns if name not in self.keys)
        )
        if self.size_bytes <= get_broadcast_threshold(spark):
            return left_join(rows, self.table, self.keys, "broadcast", where=where)

        n_tasks = self.n_buckets or estimate_task_count(
            spark, self.size_bytes, HASH_TABLE_BYTES_PER_TASK
        )
        strategy = (
            "shuffle_hash"
            if self.size_bytes <= n_tasks * HASH_TABLE_BYTES_PER_TASK
            else "merge"
        )
        if self.row_level:
            return left_join(
                rows,
                self.table,
                self.keys,
                strategy,
                None if self.n_buckets else n_tasks,
                where,
            )

        hot_keys_df = _find_hot_keys(
            rows if keys_like is None else keys_like, self.keys, n_tasks
        )
        salted_df = _add_salt(
            left_join(rows, hot_keys_df, self.keys, "broadcast"), self.keys, n_tasks
        )
        replicated_df = _replicate_per_salt(
            left_join(self.table, hot_keys_df, self.keys, "broadcast")
        )
        return left_join(
            salted_df, replicated_df, (*self.keys, "_lane"), strategy, n_tasks, where
        ).drop("_lane")


@dataclass(frozen=True)
class BucketLookup(Lookup):
    """A lookup table bucketed like the large table on `column`, a join key that is nearly unique in the large table."""

    column: str = field(kw_only=True)

    def attach(
        self,
        rows: DataFrame,
        keys_like: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        aliases = {
            key: f"_other_{position}"
            for position, key in enumerate(self.keys)
            if key != self.column
        }
        join_condition = lit(True) if where is None else where
        for key, alias in aliases.items():
            # Use `between` because `==` on an additional key would make Spark shuffle both sides.
            join_condition &= col(key).between(col(alias), col(alias))
        rows = rows.drop(
            *(name for name in self.table.columns if name not in self.keys)
        )
        table = self.table.withColumnsRenamed(aliases)
        return left_join(
            rows, table, self.column, "shuffle_hash", where=join_condition
        ).drop(*aliases.values())


def left_join(
    rows: DataFrame,
    table: DataFrame,
    keys: ColumnNames,
    strategy: str,
    n_tasks: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Left-join on `keys` with `strategy` as the join hint, preserving the column order of `rows`.

    `n_tasks` can raise the shuffle partition count above the session setting. `where` is an additional join condition.
    """
    aliases = {key: f"_key_{position}" for position, key in enumerate(names(keys))}
    join_conditions = [col(key) == col(alias) for key, alias in aliases.items()] + (
        [] if where is None else [where]
    )
    table = table.withColumnsRenamed(aliases)
    if n_tasks and n_tasks > get_shuffle_partitions(rows.sparkSession):
        table = table.repartition(n_tasks, *aliases.values())
    return rows.join(table.hint(strategy), join_conditions, "left").drop(
        *aliases.values()
    )


def lookup_join(rows: DataFrame, table: DataFrame, keys: ColumnNames) -> DataFrame:
    """Left-join a lookup table of any size with one row per key, handling key skew in `rows`."""
    return Lookup.of(table, keys).attach(rows)


def rows_with_keys(rows: DataFrame, table: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return the rows whose key exists in `table` (a semi-join), using the same strategies as `lookup_join`."""
    distinct_keys_df = table.select(*cols(keys), lit(True).alias("_wanted")).distinct()
    return lookup_join(rows, distinct_keys_df, keys).filter("_wanted").drop("_wanted")


def _find_hot_keys(rows: DataFrame, keys: tuple[str, ...], n_tasks: int) -> DataFrame:
    """Find keys that exceed half of one task's share of the sampled rows. Returns fewer than `2 * n_tasks` keys.

    Sampling affects only how rows are partitioned, never the join result.
    """
    sample_df = rows.select(cols(keys)).sample(HOT_KEY_SAMPLE, seed=0)
    counts_df = sample_df.groupBy(cols(keys)).agg(count("*").alias("_n"))
    counts_df, metrics = checkpoint_with_metrics(counts_df, rows=total("_n"))
    n_salts = ceil(F.col("_n") * (2 * n_tasks) / max(metrics["rows"], 1))
    return counts_df.select(*cols(keys), n_salts.alias("_lanes")).filter("_lanes > 1")


def _add_salt(rows: DataFrame, keys: tuple[str, ...], n_tasks: int) -> DataFrame:
    deterministic_columns = [
        f.name for f in rows.schema if isinstance(f.dataType, _EXACT_TYPES)
    ]
    salt = xxhash64(spark_partition_id(), *cols(deterministic_columns))
    n_salts = when(all_not_null(keys), F.col("_lanes")).otherwise(n_tasks)
    return rows.withColumn(
        "_lane", when(n_salts > 1, pmod(salt, n_salts)).otherwise(0)
    ).drop("_lanes")


def _replicate_per_salt(table: DataFrame) -> DataFrame:
    max_salt = coalesce(F.col("_lanes") - 1, lit(0))
    return table.withColumn("_lane", explode(sequence(lit(0), max_salt))).drop("_lanes")
