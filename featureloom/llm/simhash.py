"""Detect near-duplicate documents with SimHash, using a grid range join on segment popcounts.

Each fingerprint is split into segments whose popcounts define a point on an integer grid. Flipping one
bit moves the point by one step, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. Each point is replicated to all cells within half the maximum distance;
two points are in range exactly when they share a cell. These candidate pairs are verified by Hamming distance.

Fingerprints are deduplicated before the join. Regardless of the document count, a cell therefore holds only
the few distinct fingerprints near one grid point and emits fewer edges than it has fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from featureloom.llm.components import connected_components, build_spanning_forest
from featureloom.llm.joins import join_sparse_findings
from featureloom.llm.texts import (
    drop_null_doc_ids,
    select_ids_and_texts,
    map_texts,
    encode_utf8,
)
from featureloom.operators.lookup import Lookup, lookup_join
from featureloom.sources.workspace import checkpoint, checkpoint_with_metrics

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16
# Narrow segments give the tightest bound: only 1 in 5e10 random fingerprint pairs is within two grid steps.
SEGMENT_BITS = 2
_LOW_BIT_OF_EACH_SEGMENT = sum(1 << shift for shift in range(0, 64, SEGMENT_BITS))


def simhash_components(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` per row, identifying each connected component by its minimum `doc_id`.

    Documents share an edge if their fingerprints differ in at most `max_distance` bits. The search is exact; its cost
    grows about 30x for every two additional bits. Null, empty and blank texts have fingerprint zero and are matched
    like any other. Texts are never truncated, so every shingle is used. Duplicate rows each get the same result,
    and empty input gives empty output.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    fingerprint = map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    fingerprinted = checkpoint(
        select_ids_and_texts(documents).select(
            "doc_id", fingerprint.alias("fingerprint")
        )
    )
    nodes = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    components = Lookup.of(
        connected_components(find_hamming_edges(nodes, max_distance)),
        "node",
        row_level=True,
    )
    assignments = components.attach(nodes).select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return lookup_join(fingerprinted, assignments, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep a single row, with all its columns, for the lowest `doc_id` in each component.

    Near-duplicate and repeated ids are flagged without the other columns, so only rows with repeated ids are shuffled.
    """
    is_near_duplicate = F.max("component_id") < col("doc_id")
    by_id = simhash_components(documents, shingle_words, max_distance).groupBy("doc_id")
    outcomes = by_id.agg(
        when(is_near_duplicate, "goes")
        .when(count("*") > 1, "repeated")
        .alias("outcome")
    )
    outcomes, metrics = checkpoint_with_metrics(
        outcomes.dropna(), repeats=count_if(col("outcome") == "repeated")
    )
    rows = drop_null_doc_ids(documents).select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    flagged = join_sparse_findings(rows, outcomes, "doc_id")
    unique = flagged.filter("outcome IS NULL").select("row.*")
    if not metrics["repeats"]:
        return unique
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    return unique.union(
        flagged.filter("outcome = 'repeated'")
        .withColumn("copy", row_num)
        .filter("copy = 1")
        .select("row.*")
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the text's shingle hashes.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than `shingle_words` forms one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    n_shingles = max(len(words) - shingle_words + 1, 1)
    votes = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")
        votes += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
    return int.from_bytes(
        np.packbits(2 * votes > n_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [compute_fingerprint(text, shingle_words) for text in encode_utf8(texts)],
        pa.int64(),
    )


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect all `node`s whose distinct `fingerprint`s differ in at most `max_distance` bits."""
    entries = fingerprints.select(
        "node", "fingerprint", _grid_point(col("fingerprint")).alias("cell")
    )
    for step in range((max_distance + 1) // 2):
        entries = entries.withColumn(
            "cell", explode(_neighbouring_cells(col("cell")))
        ).filter("cell IS NOT NULL")
        if step:
            entries = entries.distinct()
    by_cell = entries.repartition("cell").sortWithinPartitions("cell")
    return by_cell.mapInArrow(
        partial(_verify_cells, max_distance=max_distance), "left long, right long"
    )


def _grid_point(fingerprint: Column) -> Column:
    """Replace each segment of the fingerprint with its popcount."""
    low = fingerprint.bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT)
    return low.bitwiseXOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _neighbouring_cells(cell: Column) -> Column:
    """Return an array of the cell and its neighbours along each axis, with null for those out of bounds."""
    cells = [cell]
    for shift in range(0, 64, SEGMENT_BITS):
        popcount = shiftrightunsigned(cell, shift).bitwiseAND(3)
        # XOR with 01 toggles the popcount between 0 and 1; XOR with 11 toggles it between 1 and 2.
        for excluded, mask in ((2, 0b01), (0, 0b11)):
            cells.append(
                when(
                    popcount != excluded,
                    cell.bitwiseXOR(shiftleft(lit(mask).cast("long"), shift)),
                )
            )
    return array(*cells)


def _verify_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [
                carryover,
                [batch[name].to_numpy() for name in ("node", "fingerprint", "cell")],
            ]
        )
        node, fingerprint, cell = entries
        carryover = entries[:, cell == cell[-1]]

        left, right = [node[:0]], [node[:0]]
        indices, lag = np.arange(len(cell)), 1
        while len(
            indices := indices[
                (indices >= lag) & (cell[indices] == cell[indices - lag])
            ]
        ):
            distances = np.bitwise_count(
                (fingerprint[indices] ^ fingerprint[indices - lag]).view(np.uint64)
            )
            matches = indices[distances <= max_distance]
            left.append(node[matches])
            right.append(node[matches - lag])
            lag += 1
        yield build_spanning_forest(np.concatenate(left), np.concatenate(right))
