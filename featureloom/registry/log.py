"""The registry's append-only Parquet log, partitioned by key prefix so lookups read only the relevant partitions."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring
from pyspark.sql.types import StructType

from featureloom.session import run_concurrently
from featureloom.sources import filesystem
from featureloom.sources.tables import create_small_dataframe

LOG_SCHEMA = (
    "feature_key string, identifier string, save_id bigint, creation_timestamp timestamp_ntz, filename string,"
    " table_schema string, bytes_on_disk bigint, bytes_in_memory bigint"
)
KEY_PREFIXES = "0123456789abcdef"


class SaveLog:
    """A log partitioned by the key's first hex digit. An append commits one folder atomically per affected partition.

    Compaction merges a partition's folders into one, sorted by key, then publishes a manifest of the folders it
    replaces. Readers skip those from then on. Concurrent appends are not in the manifest and remain visible.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def append(self, saves: DataFrame) -> None:
        """Append rows with some or all columns of `LOG_SCHEMA`."""
        name = f"saves-{uuid.uuid4().hex}"
        staging_path = f"{self.folder}/drafts/{name}"
        df = saves.to(StructType.fromDDL(LOG_SCHEMA)).withColumn(
            "prefix", substring("feature_key", 1, 1)
        )
        df.write.partitionBy("prefix").parquet(staging_path)
        for path in filesystem.glob(self.spark, f"{staging_path}/prefix=?"):
            filesystem.move(self.spark, path, f"{self.folder}/{path[-1]}/{name}")

    def read(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Read all saves, or only those for the given keys."""
        if keys is None:
            return self._rows(
                [path for prefix in KEY_PREFIXES for path in self._folders(prefix)[0]]
            )
        keys = list(keys)
        paths = [
            path
            for prefix in {key[0] for key in keys}
            for path in self._folders(prefix)[0]
        ]
        return self._rows(paths).filter(col("feature_key").isin(keys))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads each append once, as it is committed."""
        return self.spark.readStream.schema(LOG_SCHEMA).parquet(
            f"{self.folder}/?/saves-*"
        )

    def compact(self) -> list[str]:
        """Compact each partition into one folder and return the replaced folders, which the caller may delete."""
        run_concurrently(
            self.spark, [partial(self._compact, prefix) for prefix in KEY_PREFIXES]
        )
        return [path for prefix in KEY_PREFIXES for path in self._folders(prefix)[1]]

    def _compact(self, prefix: str) -> None:
        active, replaced = self._folders(prefix)
        if len(active) > 1:
            name = f"merged-{uuid.uuid4().hex}"
            self._rows(active).distinct().orderBy("feature_key").write.parquet(
                f"{self.folder}/{prefix}/{name}"
            )
            manifest = {
                "merged": name,
                "replaces": [_basename(path) for path in active + replaced],
            }
            filesystem.publish_text(
                self.spark,
                f"{self.folder}/{prefix}/{time.time_ns():020}.json",
                json.dumps(manifest),
            )

    def _folders(self, prefix: str) -> tuple[list[str], list[str]]:
        """Return a partition's active folders and those replaced by its latest compaction."""
        paths = filesystem.glob(self.spark, f"{self.folder}/{prefix}/*")
        manifest_paths = [path for path in paths if path.endswith(".json")]
        manifest = (
            json.loads(filesystem.read_text(self.spark, manifest_paths[-1]))
            if manifest_paths
            else {}
        )
        replaced = set(manifest.get("replaces", ()))
        committed = [
            path
            for path in paths
            if _basename(path).startswith("saves-")
            or _basename(path) == manifest.get("merged")
        ]
        return [path for path in committed if _basename(path) not in replaced], [
            p for p in paths if _basename(p) in replaced
        ]

    def _rows(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(LOG_SCHEMA).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], LOG_SCHEMA)
        )


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
