"""Approximate nearest neighbour search by inner product, using forests of random-projection trees.

The top levels of the trees are fitted on a sample and partition the table into regions. One forest is built per
region, or several if the region exceeds the shard size, as happens with heavily duplicated vectors. A priority
queue determines which regions a query probes and, within each, which leaf to scan next across all trees.
Candidates from the scanned leaves are ranked exactly, and the top results from each shard are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from io import BytesIO
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    exists,
    explode,
    explode_outer,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from featureloom.llm.projection_trees import Forest, ForestSettings, Router
from featureloom.llm.vectors import as_matrix
from featureloom.operators.lookup import Lookup
from featureloom.session import get_shuffle_partitions
from featureloom.sources.workspace import checkpoint, checkpoint_with_metrics, stage

QUERIES_PER_BLOCK = (64, 16_384)
DEFAULT_SETTINGS = ForestSettings()

_REGION = ("dimensions", "region")


@dataclass(frozen=True)
class ForestIndex:
    """A sharded index with `dimensions, region, shard, forest` per shard, and `n_rows` and `n_shards` per region.

    Each vector dimensionality with more rows than fit in one shard has a router. The others use a single region.
    """

    forests: DataFrame
    regions: Lookup
    routers: dict[int, Router]
    n_shards: int
    k: int

    def visits(self, queries: DataFrame) -> DataFrame:
        """Return one row for each distinct valid query and each `region` it probes."""
        routers = self.routers
        k = self.k
        sizes = {dim: {} for dim in self.routers}
        for row in self.regions.table.filter(
            col("dimensions").isin(list(routers))
        ).collect():
            sizes[row.dimensions][row.region] = row.n_rows

        @arrow_udf("array<long>")
        def route(embeddings: pa.Array) -> pa.Array:
            vectors = embeddings.to_numpy(zero_copy_only=False)
            regions = [
                (
                    routers[d].visits(vec, sizes[d], k)
                    if (d := len(vec)) in routers
                    else [0]
                )
                for vec in vectors
            ]
            return pa.array(regions, pa.list_(pa.int64()))

        return (
            filter_valid_vectors(queries)
            .distinct()
            .withColumn("region", explode_outer(route("embedding")))
        )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id, embedding, dimensions`, dropping null IDs and null, all-zero or non-finite vectors."""
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    df = df.filter(col("vec_id").isNotNull() & is_valid)
    return df.select(
        col("vec_id").cast("long"),
        vector.alias("embedding"),
        F.size(vector).alias("dimensions"),
    )


def build_index(
    embeddings: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> ForestIndex:
    """Index every valid `vec_id, embedding` row. Other columns are ignored, and duplicate rows are indexed once."""
    routers = _fit_routers(vectors := filter_valid_vectors(embeddings), settings)

    @arrow_udf("long")
    def assign_region(batch: pa.Array) -> pa.Array:
        regions = np.zeros(len(batch), np.int64)
        dims = batch.value_lengths().to_numpy()
        for dim, router in routers.items():
            regions[dims == dim] = router.regions(
                as_matrix(batch.filter(dims == dim), dim)
            )
        return pa.array(regions)

    def build_forest(shard: pa.Table) -> pa.Table:
        forest = Forest.grow(*_ids_and_vectors(shard), settings)
        return (
            shard.select([*_REGION, "shard"])
            .slice(0, 1)
            .append_column("forest", _serialise_arrays(**vars(forest)))
        )

    assigned = stage(
        vectors.withColumn("region", assign_region("embedding")), "regions"
    )
    n_shards = (
        greatest(F.round(count("*") / settings.shard_rows), lit(1))
        .cast("long")
        .alias("n_shards")
    )
    regions = Lookup.of(
        assigned.groupBy(*_REGION).agg(count("*").alias("n_rows"), n_shards), _REGION
    )
    shards = (
        regions.attach(assigned)
        .withColumn("shard", _hash_partition_id("n_shards"))
        .groupBy(*_REGION, "shard")
    )
    forests = shards.applyInArrow(
        build_forest, "dimensions int, region long, shard long, forest binary"
    )
    forests, metrics = checkpoint_with_metrics(forests, n=count("*"))
    return ForestIndex(forests, regions, routers, metrics["n"], settings.k)


def nearest_neighbours(index: ForestIndex, queries: DataFrame) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for up to `k` neighbours of each valid query (`vec_id, embedding`).

    The score is the exact double-precision inner product, with ties broken by ascending `vec_id`. A query never
    matches its own ID or a vector of different dimensionality. Queries are deduplicated, and the result is empty
    if either the index or the query table is empty.
    """

    def serialise_block(block: pa.Table) -> pa.Table:
        ids, vectors = _ids_and_vectors(block)
        payload = _serialise_arrays(ids=ids, vectors=vectors)
        return (
            block.select([*_REGION, "block", "n_shards"])
            .slice(0, 1)
            .append_column("queries", payload)
        )

    # Use enough blocks to fill the shuffle partitions, subject to the block size limits.
    probes, (min_size, max_size) = checkpoint(index.visits(queries)), QUERIES_PER_BLOCK
    target_blocks = lit(
        ceil(get_shuffle_partitions(queries.sparkSession) / max(index.n_shards, 1))
    )
    n_blocks = greatest(
        least(target_blocks, floor(count("*") / min_size)),
        F.ceil(count("*") / max_size),
    )
    block_counts = index.regions.attach(
        probes.groupBy(*_REGION).agg(n_blocks.alias("n_blocks"))
    )
    probed = Lookup.of(block_counts.drop("n_rows"), _REGION)
    blocks = (
        probed.attach(probes)
        .withColumn("block", _hash_partition_id("n_blocks"))
        .groupBy(*_REGION, "block")
    )
    blocks = blocks.applyInArrow(
        serialise_block,
        "dimensions int, region long, block long, n_shards long, queries binary",
    )

    forests = probed.attach(index.forests).select(
        *index.forests.columns, _explode_partition_ids("n_blocks").alias("block")
    )
    pairs = forests.hint("merge").join(
        blocks.withColumn("shard", _explode_partition_ids("n_shards")),
        [*_REGION, "shard", "block"],
    )
    candidates = pairs.mapInArrow(
        partial(_search_shards, k=index.k), "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= index.k
    )


def _fit_routers(vectors: DataFrame, settings: ForestSettings) -> dict[int, Router]:
    """Fit routers on vectors sampled by ID hash, so the result is independent of row order and partitioning."""
    routers = {}
    for dim, n_rows in (
        vectors.groupBy("dimensions")
        .count()
        .filter(col("count") > settings.shard_rows)
        .collect()
    ):
        size = max(settings.sample_values // dim, 1)
        in_sample = (col("dimensions") == dim) & (
            pmod(F.hash("vec_id"), lit(1 << 30)) < (size << 30) // n_rows + 1
        )
        if len(
            sample := vectors.filter(in_sample).dropDuplicates(["vec_id"]).toArrow()
        ):
            routers[dim] = Router.grow(_ids_and_vectors(sample)[1], n_rows, settings)
    return routers


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for forest_blob, query_blob in zip(
            batch["forest"], batch["queries"], strict=True
        ):
            forest = Forest(**_deserialise_arrays(forest_blob))
            queries = _deserialise_arrays(query_blob)
            positions, scores = zip(
                *map(partial(forest.search, k=k), queries["ids"], queries["vectors"]),
                strict=True,
            )
            query_ids = np.repeat(queries["ids"], [len(hits) for hits in positions])
            columns = [
                query_ids,
                forest.ids[np.concatenate(positions)],
                np.concatenate(scores),
            ]
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _hash_partition_id(n_partitions_col: str) -> Column:
    return pmod(xxhash64("vec_id"), col(n_partitions_col))


def _explode_partition_ids(n_partitions_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(n_partitions_col) - 1))


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and their vectors, deduplicated and sorted by ascending ID."""
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return (
        ids,
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)[first_indices],
    )


def _serialise_arrays(**arrays: np.ndarray) -> pa.Array:
    buffer = BytesIO()
    np.savez(buffer, **arrays)
    return pa.array([buffer.getvalue()], pa.binary())


def _deserialise_arrays(value: pa.Scalar) -> dict[str, np.ndarray]:
    return dict(np.load(BytesIO(value.as_py())))
