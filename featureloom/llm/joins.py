"""Selective joins, where most rows on the large side have no match and so do not need to be shuffled."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from featureloom.functions.columns import ColumnNames, names
from featureloom.operators.lookup import Lookup, left_join, size_in_memory
from featureloom.session import get_broadcast_threshold
from featureloom.sources.workspace import checkpoint_with_metrics

BYTES_PER_TASK = 4 << 20
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 5
# Cap the filter's row count (two longs per row) because it is broadcast.
MAX_BLOCKS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter stored as a DataFrame, with no false negatives and few false positives.

    Beyond about ten million keys the false positive rate grows, which affects performance but not correctness.
    """

    blocks: DataFrame
    keys: tuple[str, ...]
    n_blocks: int

    @classmethod
    def of(cls, table: DataFrame, keys: ColumnNames, n_keys: int) -> BloomFilter:
        """Build a filter over the table's keys, sized for about `n_keys` keys."""
        n_blocks = min(n_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        block, bitmask = _block_and_bits(names(keys), n_blocks)
        return cls(
            table.groupBy(block.alias("_block")).agg(bit_or(bitmask).alias("_bits")),
            names(keys),
            n_blocks,
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key may be in the table and those whose key definitely is not."""
        block, bitmask = _block_and_bits(self.keys, self.n_blocks)
        joined = left_join(
            rows.withColumn("_block", block), self.blocks, "_block", "broadcast"
        )
        might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined.filter(might_match).drop("_block", "_bits"), joined.filter(
            ~might_match
        ).drop("_block", "_bits")

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the table."""
        return self.split(rows)[0]


def _block_and_bits(keys: tuple[str, ...], n_blocks: int) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return shiftrightunsigned(key_hash, 32) % n_blocks, reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )


def build_bloom_filter(lookup: Lookup) -> BloomFilter:
    """Build a Bloom filter over a lookup's keys. Each row takes at least 16 bytes, which bounds the key count."""
    return BloomFilter.of(lookup.table, lookup.keys, lookup.size_bytes // 16)


def stored(table: DataFrame) -> tuple[DataFrame, int, int]:
    """Checkpoint a table and coalesce it based on its size. Return it with its row count and size in bytes."""
    table, metrics = checkpoint_with_metrics(
        table, n=count("*"), size=size_in_memory(table)
    )
    return (
        table.coalesce(metrics["size"] // BYTES_PER_TASK + 1),
        metrics["n"],
        metrics["size"],
    )


def matches(rows: DataFrame, table: DataFrame, keys: ColumnNames) -> DataFrame:
    """Inner-join `rows` to `table`, checkpointing the table first so that Spark can split skewed keys at runtime."""
    table, n_rows, size_bytes = stored(table)
    if size_bytes <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(table), list(names(keys)))
    return (
        BloomFilter.of(table, keys, n_rows)
        .passing(rows)
        .join(table.hint("merge"), list(names(keys)))
    )


def join_sparse_findings(
    documents: DataFrame, findings: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Left-join findings (one row per key) to documents. Most documents without a finding skip the shuffle."""
    lookup = Lookup.of(findings, keys, row_level=True)
    if lookup.size_bytes <= get_broadcast_threshold(documents.sparkSession):
        return lookup.attach(documents)
    candidates, unmatched = build_bloom_filter(lookup).split(documents)
    return lookup.attach(candidates).unionByName(unmatched, allowMissingColumns=True)
