"""A Parquet table that supports atomic updates without a table format on the classpath."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, trunc, unix_date
from pyspark.sql.types import StructType

from featureloom.sources import filesystem

_PARTITION_COLUMN = "table_part"
MAX_WRITES_PER_PART = 16


def partition_by_period(date: str | Column, period: str) -> Column:
    """Return a partition expression for the `year`, `quarter`, `month` or `week` of a date or timestamp column."""
    return unix_date(trunc(date, period))


class VersionedTable:
    """A table of immutable Parquet directories, with a small manifest listing those in each version.

    The table is partitioned by the non-null integer expression `part`. An update writes new directories for
    the affected partitions and then publishes the next manifest, so commits are atomic and
    an interrupted update is safe to retry. Only one writer is supported at a time.

    Streaming sinks pass their `batch_id` so that an already committed batch is skipped. Such a
    table must therefore be used with a single checkpoint.
    """

    def __init__(
        self, spark: SparkSession, folder: str, part: Column | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._divided = part is not None
        self._part = part.cast("long") if self._divided else lit(0)
        latest_version = self._newest_version()
        empty_manifest = {"version": 0, "batch_id": -1, "schema": None, "parts": {}}
        self._state = (
            json.loads(filesystem.read_text(spark, self._list_of(latest_version)))
            if latest_version
            else empty_manifest
        )

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._state["version"]

    @property
    def batch_id(self) -> int:
        """The ID of the last committed streaming batch, or -1 if there is none."""
        return self._state["batch_id"]

    @property
    def parts(self) -> list[str]:
        """The non-empty partitions."""
        return list(self._state["parts"])

    @property
    def paths(self) -> list[str]:
        """This version's data directories. Others under `data` can be deleted once older versions have no readers."""
        return self._paths(self._state["parts"])

    def holds(self, batch_id: int | None) -> bool:
        """Return whether the batch is already committed. Spark only retries the last batch, so an older ID is an error."""
        if batch_id is not None and batch_id < self._state["batch_id"]:
            raise ValueError(
                f"{self.folder} is already past batch {batch_id}; it was written from another checkpoint"
            )
        return batch_id == self._state["batch_id"]

    def read(
        self, parts: Collection[str] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the whole table or the given partitions. An unwritten table reads as empty, with the schema of `like`."""
        if self._state["schema"] is None and like is None:
            raise FileNotFoundError(f"no table has been written at {self.folder}")
        schema = (
            StructType.fromJson(self._state["schema"])
            if self._state["schema"]
            else like.schema
        )
        paths = self.paths if parts is None else self._paths(parts)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self._empty(schema)
        )

    def stored_parts_for(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that `rows` would be written to."""
        existing_parts = list(self._state["parts"])
        if not existing_parts or not self._divided:
            return existing_parts
        affected_parts = {
            str(part) for (part,) in rows.select(self._part).distinct().collect()
        }
        return [part for part in existing_parts if part in affected_parts]

    def replace(
        self,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `rows`."""
        kept = (
            {}
            if parts is None
            else {
                part: write_ids
                for part, write_ids in self._state["parts"].items()
                if part not in parts
            }
        )
        self._commit(kept, rows, batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to the table."""
        self._commit(self._state["parts"], rows, batch_id)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing rows, changes_df)`. Other partitions are not read."""
        if not self.holds(batch_id):
            affected_parts = self.stored_parts_for(changes_df)
            self.replace(
                merge_fn(self.read(affected_parts, like=changes_df), changes_df),
                affected_parts,
                batch_id,
            )

    def compact(
        self, reduce_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Rewrite partitions with over `MAX_WRITES_PER_PART` appends as `reduce_fn(rows)` to keep the manifest small."""
        if fragmented_parts := [
            part
            for part, write_ids in self._state["parts"].items()
            if len(write_ids) > MAX_WRITES_PER_PART
        ]:
            self.replace(reduce_fn(self.read(fragmented_parts)), fragmented_parts)

    def _list_of(self, version: int) -> str:
        return f"{self.folder}/versions/{version:012}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._list_of(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _commit(
        self, kept: dict[str, list[str]], rows: DataFrame, batch_id: int | None
    ) -> None:
        if self.holds(batch_id):
            return
        write_id = uuid.uuid4().hex
        write_path = f"{self.folder}/data/{write_id}"
        rows.withColumn(_PARTITION_COLUMN, self._part).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(write_path)
        parts = dict(kept)
        for path in filesystem.glob(self.spark, f"{write_path}/{_PARTITION_COLUMN}=*"):
            part = path.rpartition("=")[2]
            parts[part] = [*parts.get(part, ()), write_id]
        manifest = {
            "version": self.version + 1,
            "batch_id": self._state["batch_id"] if batch_id is None else batch_id,
            "schema": rows.schema.jsonValue(),
            "parts": parts,
        }
        filesystem.publish_text(
            self.spark, self._list_of(manifest["version"]), json.dumps(manifest)
        )
        self._state = manifest

    def _paths(self, parts: Collection[str]) -> list[str]:
        write_ids_by_part = self._state["parts"]
        return [
            f"{self.folder}/data/{write_id}/{_PARTITION_COLUMN}={part}"
            for part in parts
            for write_id in write_ids_by_part.get(part, ())
        ]

    def _empty(self, schema: StructType) -> DataFrame:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(1).select(null_columns).limit(0)
