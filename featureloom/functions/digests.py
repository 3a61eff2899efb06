"""Table content digests that are independent of row order and partitioning."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import expr, md5

from featureloom.functions.columns import col, quote


def value_hash(column: str) -> Column:
    """Compute a 64-bit hash of each value, including a null flag because `xxhash64` skips nulls."""
    return expr(f"xxhash64({quote(column)}, {quote(column)} IS NULL)")


def digest(hash_column: str) -> Column:
    """Aggregate a column of 64-bit hashes into a hex digest of the multiset of hashed values.

    Hashes are summed in 16-bit chunks: integer sums are order-independent, and sums of
    16-bit values cannot overflow below 2^47 rows.
    """
    sums = ", ".join(
        f"sum(shiftright({quote(hash_column)}, {shift}) & 65535)"
        for shift in (0, 16, 32, 48)
    )
    return expr(f"md5(concat_ws(',', {sums}))")


def feature_key(identifier: str) -> str:
    """Return the registry key for an identifier: the lowercase hex MD5 of its UTF-8 bytes."""
    return hashlib.md5(identifier.encode(), usedforsecurity=False).hexdigest()


def feature_key_column(identifier: str | Column = "identifier") -> Column:
    """Compute `feature_key` for a column of identifiers."""
    return md5(col(identifier)).alias("feature_key")
