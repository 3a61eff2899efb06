"""Track registry hits and misses for a stream of feature requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from featureloom.functions.digests import feature_key_column
from featureloom.operators.lookup import Lookup
from featureloom.registry.reports import is_forced
from featureloom.sources.versioned import VersionedTable
from featureloom.streaming.batches import add_to_totals


def maintain_registered_keys(saves: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the distinct `feature_key` values from a stream of saves such as `FeatureRegistry.log.stream()`.

    Each identifier is read and hashed only once, on arrival.
    """
    keys_table = VersionedTable(saves.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys_table.append(batch_df.subtract(keys_table.read(like=batch_df)), batch_id)
        keys_table.compact()

    return saves.select(feature_key_column()).writeStream.foreachBatch(process_batch)


def maintain_daily_hits(
    requests: DataFrame, keys_folder: str, folder: str
) -> DataStreamWriter:
    """Count forced requests, hits and misses per `request_day`.

    The `maintain_registered_keys` table is reopened for every batch to pick up newly saved features.
    Each batch is aggregated to counts and joined to those keys, which are shuffled only if the batch is large.
    """
    counts_table = VersionedTable(requests.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = count_if("forced").alias("n_forced"), count_if(
            ~col("forced")
        ).alias("n_asked")
        request_counts = Lookup.of(
            batch_df.groupBy("feature_key", "request_day").agg(*count_exprs),
            "feature_key",
            row_level=True,
        )
        keys_df = VersionedTable(batch_df.sparkSession, keys_folder).read(
            like=batch_df.select("feature_key")
        )
        hits_df = (
            request_counts.attach(keys_df)
            .filter("n_asked > 0")
            .selectExpr("request_day", "0L", "n_asked", "-n_asked")
        )
        deltas_df = request_counts.table.selectExpr(
            "request_day", "n_forced", "0L AS n_hits", "n_asked AS n_misses"
        ).union(hits_df)
        counts_table.replace(
            add_to_totals(counts_table.read(like=deltas_df), deltas_df, "request_day"),
            batch_id=batch_id,
        )

    day = col("requested_at").cast("date").alias("request_day")
    return requests.select(
        day, feature_key_column(), is_forced().alias("forced")
    ).writeStream.foreachBatch(process_batch)
