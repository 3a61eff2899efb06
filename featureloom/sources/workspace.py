"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir`.

Nothing lives only on an executor, so losing one costs no more than the tasks it was running.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from featureloom.functions.columns import ColumnNames
from featureloom.sources.tables import BucketSpec, StoredTable, write_table


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If unset, fall back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="featureloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/featureloom/{label}-{uuid.uuid4().hex}"


def stage(
    rows: DataFrame, label: str = "staged", buckets: BucketSpec | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet. Use for large results whose columns are read several times."""
    return store(rows, label, buckets).rows


def store(
    rows: DataFrame,
    label: str = "stored",
    buckets: BucketSpec | None = None,
    sort_by: ColumnNames = (),
) -> StoredTable:
    """Like `stage`, but return a `StoredTable` so that subsequent feature runs can share its fingerprints."""
    path = make_unique_path(rows.sparkSession, label)
    return StoredTable(write_table(rows, path, buckets, sort_by), path, buckets=buckets)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return checkpoint(observed_df), observation.get
