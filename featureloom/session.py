"""SparkSession setup and helpers for reading the session config."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each column expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A feature run has many small plans; a larger cache avoids evicting their generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Cap on automatic scaling of shuffle partitions. Beyond this, shuffle blocks become too small.
MAX_CHOSEN_TASKS = 32768


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("featureloom").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return the smallest multiple of the shuffle partition count that covers the workload, up to the scaling cap."""
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * max(
        min(ceil(amount / (per_task * n_partitions)), MAX_CHOSEN_TASKS // n_partitions),
        1,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, or a negative value if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    size, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(size) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], at_once: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    if at_once == 1 or len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
