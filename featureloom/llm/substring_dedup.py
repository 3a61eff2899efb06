"""Deduplicate passages across documents using MinHash LSH banding of paragraphs.

Paragraphs from different documents that share a band are verified by exact Jaccard similarity, with identical ones
treated as one node. The connected components of the verified edges form clusters; nothing outside them is removed.
A cluster is kept in the document with the lowest id and removed from all others. If the floating paragraphs of a
cluster have different contexts, they lie at the boundary of a duplicate, and only the matching word runs are removed.

Buckets can be heavily skewed, so their pairs are never materialised. All members are first compared with a pivot,
the most frequent member, which resolves a group of near-duplicates in linear time. Only members that do not match
the pivot are then compared with all others, in tiles of bounded size. Every collision is checked, with no cap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    greatest,
    inline_outer,
    length,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from featureloom.llm.components import connected_components, build_spanning_forest
from featureloom.llm.joins import join_sparse_findings, matches
from featureloom.llm.minhash import shingle_set, meets_jaccard_threshold, similar_pairs
from featureloom.llm.passages import (
    PARAGRAPH_SCHEMA,
    RUN_SCHEMA,
    PassageRule,
    cut_paragraphs,
    cut_runs,
)
from featureloom.llm.texts import select_ids_and_texts
from featureloom.operators.lookup import Lookup
from featureloom.sources.workspace import checkpoint, stage

DEFAULT_RULE = PassageRule()
TILE_SIDE = 1024
TILE_SIDE_BYTES = 8 << 20
# Rows with the same id may have different texts, and byte offsets are only valid for one of them.
_TEXT_KEY = ("doc_id", "version")
_TILE_KEY = ("bucket", "left_block", "right_block")


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = DEFAULT_RULE
) -> DataFrame:
    """Remove duplicate passages and return `doc_id, text, repeated, removed_chars, removed` for each row.

    `text` is the remaining text, and `removed` lists the removed spans as `start, end` byte offsets in the original.
    `repeated` flags every document that shares a passage with another, including the one that keeps it. A word is
    removed if it is in a line whose cluster occurs in a document with a lower id, or in a run of `min_words` that such
    a document contains outside its own removed lines. A run is therefore only removed if another copy is retained.

    Documents are not deduplicated against themselves: internal repeats are kept, and duplicate rows get the same
    result. Texts are never truncated for comparison. Null texts become empty, and empty input gives empty output.
    """
    texts = select_ids_and_texts(documents).withColumn("version", xxhash64("text"))
    paragraphs = stage(
        texts.mapInArrow(partial(cut_paragraphs, rule=rule), PARAGRAPH_SCHEMA),
        "paragraphs",
    )
    duplicates = matches(
        paragraphs, _cluster_paragraphs(texts, paragraphs, rule), "digest"
    ).selectExpr(
        *_TEXT_KEY,
        "floating",
        "cluster",
        "first",
        "context",
        "start - lead AS start",
        "start + length + trail AS end",
    )
    duplicates = checkpoint(duplicates)
    lines = duplicates.filter("NOT floating").selectExpr(
        *_TEXT_KEY, "start", "end", "first AS keeper"
    )
    shared_spans = lines.unionByName(
        _match_floating_passages(texts, duplicates.filter("floating"), lines, rule)
    )

    removed = arrow_udf(_merged, "array<struct<start:int,end:int>>")("cuts")
    joined = join_sparse_findings(
        texts,
        _collect_removal_spans(shared_spans).select(
            *_TEXT_KEY, removed.alias("removed")
        ),
        _TEXT_KEY,
    )
    remaining = coalesce(_remove_spans(col("text"), col("removed")), "text")
    return joined.select("*", remaining.alias("remaining")).select(
        "doc_id",
        col("remaining").alias("text"),
        col("removed").isNotNull().alias("repeated"),
        (length("text") - length("remaining")).cast("long").alias("removed_chars"),
        coalesce("removed", array()).alias("removed"),
    )


def _collect_removal_spans(shared_spans: DataFrame) -> DataFrame:
    removal_span = expr("if(keeper < doc_id, struct(start, end), NULL)")
    return shared_spans.groupBy(*_TEXT_KEY).agg(
        sort_array(collect_list(removal_span)).alias("cuts")
    )


def _cluster_paragraphs(
    texts: DataFrame, paragraphs: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return `digest, cluster, first` for paragraphs in multi-document clusters. `first` is the lowest `doc_id`."""
    entries = paragraphs.withColumns(
        {"bucket": explode("buckets"), "end": expr("start + length")}
    )
    has_multiple_digests = (F.min("digest") < F.max("digest")).alias("mixed")
    buckets = entries.groupBy("bucket").agg(
        has_multiple_digests,
        F.min("digest").alias("digest"),
        *_range_aggregates("doc_id", "doc_id"),
    )
    collisions = checkpoint(buckets.filter("first < last"))

    candidates = matches(entries, collisions.filter("mixed").select("bucket"), "bucket")
    bucket_set = collect_set("bucket")
    aggregates = bucket_set.alias("buckets"), (count("*") / size(bucket_set)).alias(
        "copies"
    )
    candidates = _with_content(
        candidates, "digest", aggregates, texts
    ).withColumnRenamed("content", "paragraph")
    components = connected_components(
        _find_verified_edges(candidates, rule)
    ).withColumnRenamed("node", "digest")

    members = (
        collisions.filter("NOT mixed")
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("digest")
    )
    members = members.agg(*_range_aggregates()).join(components, "digest", "left")
    members = checkpoint(
        members.selectExpr(
            "digest", "first", "last", "coalesce(component, digest) AS cluster"
        )
    )
    clusters = (
        members.groupBy("cluster").agg(*_range_aggregates()).filter("first < last")
    )
    return matches(
        members.select("digest", "cluster"), clusters.drop("last"), "cluster"
    )


def _match_floating_passages(
    texts: DataFrame, floating: DataFrame, lines: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return `start, end, keeper` for shared spans in floating paragraph contexts. Only a `source` can be `keeper`."""
    overlaps_removal = exists(
        "cuts", lambda span: (span["start"] < col("end")) & (col("start") < span["end"])
    )
    floating = Lookup.of(
        _collect_removal_spans(lines), _TEXT_KEY, row_level=True
    ).attach(floating)
    floating = checkpoint(
        floating.withColumn(
            "source", when(~overlaps_removal.eqNullSafe(True), col("doc_id"))
        ).drop("cuts")
    )
    is_boundary = (F.min("context") < F.max("context")).alias("at_edge")
    clusters = floating.groupBy("cluster").agg(
        F.min("source").alias("keeper"), is_boundary
    )
    floating = checkpoint(matches(floating, clusters, "cluster"))

    boundary_spans = floating.filter("at_edge").drop("keeper")
    contexts = _with_content(
        boundary_spans, "context", [F.min("source").alias("source")], texts
    )
    runs = contexts.mapInArrow(partial(cut_runs, n_words=rule.min_words), RUN_SCHEMA)
    shared_runs = (
        runs.groupBy("run")
        .agg(*_range_aggregates(), F.min("source").alias("keeper"))
        .filter("first < last")
    )
    trims = matches(runs, shared_runs.select("run", "keeper"), "run").groupBy(
        "context", "keeper"
    )
    trimmed = matches(
        boundary_spans,
        trims.agg(*(F.min(name).alias(name) for name in ("before", "after"))),
        "context",
    )
    trimmed = trimmed.selectExpr(
        *_TEXT_KEY, "start + before AS start", "end - after AS end", "keeper"
    )
    return trimmed.union(floating.filter("NOT at_edge").select(trimmed.columns))


def _range_aggregates(min_col: str = "first", max_col: str = "last") -> list[Column]:
    return [F.min(min_col).alias("first"), F.max(max_col).alias("last")]


def _with_content(
    spans: DataFrame, key: str, aggregates: Sequence[Column], texts: DataFrame
) -> DataFrame:
    """Group spans by `key` and return each group's `first` and `last` document id, aggregates and `content`."""
    first_occurrence = F.min(struct(*_TEXT_KEY, "start", "end")).alias("place")
    distinct_spans = spans.groupBy(key).agg(
        first_occurrence, *_range_aggregates("doc_id", "doc_id"), *aggregates
    )
    by_text = distinct_spans.groupBy("place.doc_id", "place.version").agg(
        collect_list(struct("*")).alias("span")
    )
    contents = _extract_byte_slices(
        col("text"), col("span.place.start"), col("span.place.end")
    ).alias("content")
    extracted = matches(texts, by_text, _TEXT_KEY).select(
        inline_outer(arrays_zip("span", contents))
    )
    return checkpoint(extracted.select("span.*", "content").drop("place"))


def _find_verified_edges(candidates: DataFrame, rule: PassageRule) -> DataFrame:
    """Return edges connecting all similar paragraphs that share a bucket."""

    @arrow_udf("boolean")
    def matches_pivot(paragraphs: pa.Array, pivots: pa.Array) -> pa.Array:
        return pa.array(
            _compare_to_pivots(paragraphs.to_pylist(), pivots.to_pylist(), rule),
            pa.bool_(),
        )

    members = candidates.withColumn("bucket", explode("buckets"))
    pivot = max_by("digest", struct("copies", -col("first"), "digest")).alias("pivot")
    buckets = members.groupBy("bucket").agg(
        bit_xor("digest").alias("membership"),
        pivot,
        count("*").alias("n"),
        _blocks_needed().alias("n_blocks"),
    )
    # Similar paragraphs collide in many bands, so deduplicate buckets with identical members.
    buckets = buckets.groupBy("membership", "pivot", "n", "n_blocks").agg(
        F.min("bucket").alias("bucket")
    )
    buckets = buckets.join(
        candidates.selectExpr("digest AS pivot", "paragraph AS pivot_text"), "pivot"
    )

    non_pivots = matches(
        members.select("bucket", "digest", "paragraph"), buckets, "bucket"
    ).filter("digest != pivot")
    paragraph_if_needed = when(col("n") > 2, col("paragraph")).alias("paragraph")
    is_matched = matches_pivot("paragraph", "pivot_text").alias("settled")
    non_pivots = checkpoint(
        non_pivots.select(
            "bucket", "n_blocks", "digest", "pivot", is_matched, paragraph_if_needed
        )
    )
    tiles = (
        _build_tiles(non_pivots.filter("paragraph IS NOT NULL"))
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )
    tile_edges = tiles.mapInArrow(
        partial(_verify_tiles, rule=rule), "left long, right long"
    )
    return tile_edges.union(non_pivots.filter("settled").select("digest", "pivot"))


def _blocks_needed() -> Column:
    return ceil(
        greatest(count("*") / TILE_SIDE, F.sum(length("paragraph")) / TILE_SIDE_BYTES)
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Per bucket, pair each block of members not matching the pivot (left) with each block of all members (right)."""
    left_block_counts = (
        members.filter("NOT settled")
        .groupBy("bucket")
        .agg(_blocks_needed().alias("n_left"))
    )
    members = matches(members, left_block_counts, "bucket")

    def assign_block(count_col: str) -> Column:
        return pmod("digest", col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    left = members.filter("NOT settled")
    left = left.select(
        "bucket",
        assign_block("n_left"),
        explode_blocks("n_blocks"),
        lit(True),
        "digest",
        "paragraph",
    )
    right = members.select(
        "bucket",
        explode_blocks("n_left"),
        assign_block("n_blocks"),
        lit(False),
        "digest",
        "paragraph",
    )
    return left.union(right).toDF(*_TILE_KEY, "is_left", "digest", "paragraph")


def _compare_to_pivots(
    paragraphs: list[bytes], pivots: list[bytes], rule: PassageRule
) -> Iterator[bool]:
    for pivot, pairs in groupby(zip(paragraphs, pivots, strict=True), itemgetter(1)):
        pivot_shingles = set(shingle_set(pivot, rule.shingle_words).tolist())
        for paragraph, _ in pairs:
            shingles = shingle_set(paragraph, rule.shingle_words).tolist()
            yield meets_jaccard_threshold(
                len(pivot_shingles.intersection(shingles)),
                len(shingles) + len(pivot_shingles),
                rule.threshold,
            )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        itemgetter(*_TILE_KEY),
    ):
        rows = list(rows)
        paragraphs = {row["digest"]: row["paragraph"] for row in rows}
        left, right = (
            [row["digest"] for row in rows if row["is_left"] == side]
            for side in (True, False)
        )
        if left and right and len(paragraphs) > 1:
            shingles = {
                digest: shingle_set(text, rule.shingle_words)
                for digest, text in paragraphs.items()
            }
            left_idx, right_idx = similar_pairs(
                [shingles[digest] for digest in left],
                [shingles[digest] for digest in right],
                rule.threshold,
            )
            if len(
                edges := build_spanning_forest(
                    np.array(left)[left_idx], np.array(right)[right_idx]
                )
            ):
                yield edges


def _merged(lists: pa.Array) -> pa.Array:
    """Merge spans that overlap or are at most one byte apart within each list. Spans must be sorted by start."""
    spans = lists.flatten()
    list_ids = np.repeat(np.arange(len(lists)), lists.value_lengths())
    starts, ends = (spans.field(name).to_numpy() for name in ("start", "end"))
    # Offset each list past the previous one so that a single cumulative maximum covers all lists.
    offsets = list_ids << 32
    max_ends = np.maximum.accumulate(ends + offsets)
    group_starts = np.flatnonzero(starts + offsets > np.append(-1, max_ends + 1)[:-1])
    merged = pa.StructArray.from_arrays(
        [starts[group_starts], np.maximum.reduceat(ends, group_starts)],
        ["start", "end"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(list_ids[group_starts], np.arange(len(lists) + 1)).astype(
            np.int32
        ),
        merged,
    )


def _extract_byte_slices(text: Column, starts: Column, ends: Column) -> Column:
    """Extract the given byte ranges. The text is bound to a lambda variable so it is copied once, not per slice."""

    def slice_bytes(content: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: content.substr(start + 1, end - start)
        )

    return transform(array(text.cast("binary")), slice_bytes)[0]


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans from the text. Return null if `spans` is null."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(text))
    return array_join(
        _extract_byte_slices(text, starts, ends).cast("array<string>"), ""
    )
