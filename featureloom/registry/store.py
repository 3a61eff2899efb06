"""Save and look up feature tables by identifier."""

from __future__ import annotations

import json
import secrets
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, split, struct
from pyspark.sql.types import StructType

from featureloom.functions.columns import names
from featureloom.functions.digests import feature_key, feature_key_column
from featureloom.operators.keys import last_per_key
from featureloom.operators.line_table import explode_by_position, exploded_size
from featureloom.operators.lookup import size_in_memory
from featureloom.registry.log import LOG_SCHEMA, SaveLog
from featureloom.sources import filesystem
from featureloom.sources.tables import (
    BucketSpec,
    read_bucket_spec,
    read_saved_table,
    create_small_dataframe,
    write_table,
)

# How a run obtained a feature, as recorded in the `method` column of run logs.
CALCULATED, LOADED = "calculated", "loaded"

# When an identifier has multiple saves, the last one in this sort order is current.
SAVE_ORDER = ("creation_timestamp", "save_id")


class UnreadableFeatureError(OSError):
    """Raised when a registered feature's data is missing or has changed since it was saved."""


@dataclass(frozen=True)
class RegistryEntry:
    """Metadata for a saved copy of a feature. Entries imported from another log may lack the last three fields."""

    creation_timestamp: datetime
    filename: str
    table_schema: str | None
    bytes_on_disk: int | None
    bytes_in_memory: int | None


class FeatureRegistry:
    """A folder containing an append-only Parquet log of saves, the feature tables it references, and source digests.

    A folder without a log is an empty registry. Data is written before it is logged, and every write
    uses a unique path. As a result, an interrupted save leaves no entry, concurrent runs need no
    locking, and a refresh never affects readers of the older copy.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feature_folder: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.log = SaveLog(spark, f"{folder}/log")
        self.digest_folder = f"{folder}/digests"
        self.feature_folder = feature_folder or f"{folder}/features"

    @property
    def layouts(self) -> FeatureRegistry:
        """A nested registry of join-optimized copies of saved tables. These are not entries of this registry."""
        return FeatureRegistry(
            self.spark,
            f"{self.folder}/layouts",
            f"{self.feature_folder}/_layouts/features",
        )

    def saves(self) -> DataFrame:
        """Return the full save log."""
        return self.log.read()

    def entries(self) -> DataFrame:
        """Return the current `filename` and `creation_timestamp`, plus `n_saves`, for each `feature_key`."""
        saves = self.saves().select("feature_key", *SAVE_ORDER, "filename").distinct()
        latest_save = F.max(struct(*SAVE_ORDER, "filename")).alias("newest")
        aggregated = saves.groupBy("feature_key").agg(
            latest_save, count("*").alias("n_saves")
        )
        return aggregated.select(
            "feature_key", "newest.filename", "newest.creation_timestamp", "n_saves"
        )

    def register(self, saves: DataFrame) -> None:
        """Append saves with the columns `identifier`, `save_id`, `creation_timestamp` and `filename` to the log.

        Registration is idempotent and order-independent.
        """
        self.log.append(saves.withColumn("feature_key", feature_key_column()))

    def save(
        self,
        identifiers: str | Iterable[str],
        table: DataFrame,
        buckets: BucketSpec | None = None,
    ) -> RegistryEntry:
        """Write a table to a new path and register it as the current copy for one or more identifiers.

        If the bucket spec has a grid, the table must be in `LineTable` format, with one array per line.
        """
        filename = f"{uuid.uuid4()}.parquet"
        path = f"{self.feature_folder}/{filename}"
        observation = Observation()
        size = (
            exploded_size(table, buckets)
            if buckets and buckets.grid
            else size_in_memory(table)
        )
        write_table(table.observe(observation, size.alias("size")), path, buckets)
        now = datetime.now(UTC).replace(tzinfo=None)
        metadata = (
            now,
            filename,
            table.schema.json(),
            filesystem.get_size_on_disk(self.spark, path),
            observation.get["size"],
        )
        rows = [
            (None, identifier, secrets.randbits(63), *metadata)
            for identifier in names(identifiers)
        ]
        self.register(create_small_dataframe(self.spark, rows, LOG_SCHEMA).coalesce(1))
        return RegistryEntry(*metadata)

    def find(self, identifiers: Iterable[str]) -> dict[str, RegistryEntry]:
        """Look up the current entry for each identifier in a single query, omitting unregistered identifiers."""
        identifiers_by_key = {
            feature_key(identifier): identifier for identifier in identifiers
        }
        matching_saves = self.log.read(identifiers_by_key).drop("identifier")
        latest_saves = last_per_key(matching_saves, "feature_key", SAVE_ORDER).drop(
            "save_id"
        )
        return {
            identifiers_by_key[key]: RegistryEntry(*metadata)
            for key, *metadata in latest_saves.collect()
        }

    def __contains__(self, identifier: str) -> bool:
        return bool(self.find([identifier]))

    def location(self, identifier: str) -> str:
        """Return the path of an identifier's current copy. Raises KeyError if it is not registered."""
        return self.path_of(self.find([identifier])[identifier])

    def load(self, identifier: str) -> DataFrame:
        """Load the current table for an identifier. Raises KeyError if it is not registered."""
        return self.read(self.find([identifier])[identifier])

    def path_of(self, entry: RegistryEntry) -> str:
        """Return the path to an entry's data. Entries store relative paths so the registry can be moved."""
        return f"{self.feature_folder}/{entry.filename}"

    def read(self, entry: RegistryEntry) -> DataFrame:
        """Read an entry's table. Raises UnreadableFeatureError if its files are missing or have changed size."""
        table, buckets = self.read_stored(entry)
        return (
            explode_by_position(table, buckets) if buckets and buckets.grid else table
        )

    def read_stored(self, entry: RegistryEntry) -> tuple[DataFrame, BucketSpec | None]:
        """Like `read`, but return the table in its storage format (possibly one array per line) with its bucket spec."""
        path = self.path_of(entry)
        if not filesystem.exists(self.spark, path):
            raise UnreadableFeatureError(f"the registered feature at {path} is gone")
        if entry.bytes_on_disk not in (
            None,
            filesystem.get_size_on_disk(self.spark, path),
        ):
            raise UnreadableFeatureError(
                f"the registered feature at {path} is not as it was saved"
            )
        schema = (
            StructType.fromJson(json.loads(entry.table_schema))
            if entry.table_schema
            else None
        )
        return read_saved_table(self.spark, path, schema), read_bucket_spec(
            self.spark, path
        )

    def files(self) -> DataFrame:
        """List the feature folder as `filename`, `size_bytes` and `modified_at`, for the audit and usage reports."""
        if not filesystem.exists(self.spark, self.feature_folder):
            return create_small_dataframe(
                self.spark,
                [],
                "filename string, size_bytes bigint, modified_at timestamp",
            )
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.feature_folder)
        )
        depth = filesystem.glob(self.spark, self.feature_folder)[0].count("/") + 1
        return listing.groupBy(split("path", "/")[depth].alias("filename")).agg(
            F.sum("length").alias("size_bytes"),
            F.max("modificationTime").alias("modified_at"),
        )
