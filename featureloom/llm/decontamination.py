"""Find benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at the `1`s of a mask and ignores those at its `0`s. When a document and a benchmark
item share a seed, the surrounding words are compared one by one. The search runs entirely in Spark SQL and scans
the corpus once. A size-bounded Bloom filter drops nearly all unmatched seeds before the join.

Frequent seeds, such as those of boilerplate shared by many items, are not joined directly to the items. The windows
around their hits are rehashed using full-window masks with one `0` per allowed substitution, so only overlaps match.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    getbit,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from featureloom.llm.joins import join_sparse_findings, build_bloom_filter, matches
from featureloom.llm.texts import drop_null_doc_ids, select_ids_and_texts, text_or_empty
from featureloom.operators.lookup import Lookup
from featureloom.sources.workspace import checkpoint_with_metrics, stage

# Scripts without spaces: Thai and Lao, Myanmar, Khmer, kana, and the Han ideographs.
_UNSPACED_SCRIPT_RANGES = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3041}-\x{30FA}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"
_WORD_PATTERN = rf"(?:[a-z0-9]++|(?![{_UNSPACED_SCRIPT_RANGES}])[\p{{L}}\p{{M}}\p{{N}}])++|[{_UNSPACED_SCRIPT_RANGES}]"


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap when `window` consecutive words match with at most `substitutions` mismatches.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces. A shorter item
    is a single window, with the allowed substitutions scaled proportionally and rounded down. Masks must be lossless:
    for any substitution positions, some mask must fit in the window and avoid them all. `crowded_from` is the minimum
    number of benchmark occurrences for a seed to count as frequent. It affects performance but not results.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")
    crowded_from: int = 32

    def __post_init__(self) -> None:
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.substitutions
            )
        ) is not None:
            raise ValueError(f"no mask avoids substitutions at {uncovered} of a window")

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in a window of this length."""
        return length * self.substitutions // self.window

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return lossless masks for this window length: the configured ones, or the most selective periodic mask."""
        tolerance = self.tolerance(length)
        sizes = range(1, length + 1)
        if _find_uncovered_substitutions(self.masks, length, tolerance) is None:
            return tuple(mask for mask in self.masks if len(mask) <= length)
        periodic = {
            (("1" * run + "0" * tolerance) * length)[:span].rstrip("0")
            for run in sizes
            for span in sizes
        }
        lossless = (
            mask
            for mask in sorted(periodic)
            if _find_uncovered_substitutions([mask], length, tolerance) is None
        )
        return (max(lossless, key=lambda mask: mask.count("1")),)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


def _find_uncovered_substitutions(
    masks: Collection[str], window: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return a combination of substitution positions that no mask placement avoids, or None if there is none."""
    placements = [
        {start + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for start in range(window - len(mask) + 1)
    ]
    candidates = combinations(range(window), substitutions)
    return next(
        (
            positions
            for positions in candidates
            if not any(placement.isdisjoint(positions) for placement in placements)
        ),
        None,
    )


DEFAULT_RULE = OverlapRule()


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return `doc_id, item_id, first_word, last_word` per overlapping document and benchmark item (`item_id, text`).

    Word positions are zero-based and span the verified seeds. Texts are never truncated and items have no minimum
    length, so filter out items too short to be meaningful. Null and empty texts never match, and duplicate rows in
    either input do not affect the result. Items with a null `item_id` are treated as a single item.
    If either input is empty, the result is empty.
    """
    items = _tokenize(
        benchmark.select("item_id", text_or_empty().alias("text")).distinct(), "item_id"
    )
    items = items.filter("size(words) > 0").withColumn(
        "length", least(size("words"), lit(rule.window))
    )
    items, metrics = checkpoint_with_metrics(items, lengths=collect_set("length"))
    search = _OverlapSearch(rule, sorted(metrics["lengths"]) or [rule.window])

    item_seeds = search.item_seeds(items)
    frequent_seeds = Lookup.of(
        item_seeds.table.groupBy("seed")
        .count()
        .filter(col("count") >= rule.crowded_from),
        "seed",
    )
    doc_seeds = search.seeds(
        _tokenize(select_ids_and_texts(documents), "doc_id"), "doc_id"
    ).drop("mask")
    hits = stage(build_bloom_filter(item_seeds).passing(doc_seeds), "seed-hits")
    if frequent_seeds.size_bytes:
        seeds_with_counts = frequent_seeds.attach(item_seeds.table)
        overlaps = search.compared(
            hits, Lookup.of(seeds_with_counts.filter("count IS NULL"), "seed")
        )
        overlaps = overlaps.union(
            search.refined(hits, seeds_with_counts.filter("count IS NOT NULL"))
        )
    else:
        overlaps = search.compared(hits, item_seeds)
    return overlaps.groupBy("doc_id", "item_id").agg(*_span_aggregates())


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return `doc_id, contaminated, n_items, first_item_id` per row: the count and minimum ID of overlapping items."""
    overlaps = find_benchmark_overlaps(documents, benchmark, rule)
    overlap_stats = overlaps.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.min("item_id").alias("first_item_id")
    )
    joined = Lookup.of(overlap_stats, "doc_id", row_level=True).attach(
        select_ids_and_texts(documents).select("doc_id")
    )
    n_items = coalesce("n_items", lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "first_item_id",
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop documents that overlap any benchmark item and return the remaining rows unchanged."""
    overlap_counts = (
        find_benchmark_overlaps(documents, benchmark, rule).groupBy("doc_id").count()
    )
    keyed_rows = drop_null_doc_ids(documents).select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    return (
        join_sparse_findings(keyed_rows, overlap_counts, "doc_id")
        .filter("count IS NULL")
        .select("row.*")
    )


def _tokenize(texts: DataFrame, key: str) -> DataFrame:
    return texts.select(
        key, regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words")
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    ]


class _OverlapSearch:
    """Spaced seed search that applies only the masks needed for the benchmark's window lengths to the corpus."""

    def __init__(self, rule: OverlapRule, lengths: Sequence[int]) -> None:
        self.rule = rule
        self.masks_by_length = {length: rule.masks_for(length) for length in lengths}
        self.masks = sorted(
            {mask for masks in self.masks_by_length.values() for mask in masks}
        )
        # Maximum offset, in words, of a seed from the start of a window that contains it.
        self.margin = max(
            length - len(mask)
            for length, masks in self.masks_by_length.items()
            for mask in masks
        )

    def seeds(self, texts: DataFrame, *kept: str) -> DataFrame:
        """Return `position, mask, seed, words`: the mask index, hash and context words for each mask and position."""
        words = col("words")
        position = col("position")
        exploded = texts.select(
            *kept, words, explode(sequence(lit(0), size(words))).alias("position")
        )
        stack_args = []
        for mask_index, mask in enumerate(self.masks):
            seed_hash = xxhash64(
                lit(mask_index),
                *(words[position + offset] for offset in _mask_offsets(mask)),
            )
            stack_args += [
                lit(mask_index),
                when(position + len(mask) <= size(words), seed_hash),
            ]
        with_seeds = exploded.select(
            *kept,
            position,
            words,
            stack(lit(len(self.masks)), *stack_args).alias("mask", "seed"),
        )
        context = F.slice(
            words,
            greatest(position - self.margin, lit(0)) + 1,
            self.margin + self.rule.window,
        )
        return with_seeds.filter("seed IS NOT NULL").select(
            *kept, position, "mask", "seed", context.alias("words")
        )

    def item_seeds(self, items: DataFrame) -> Lookup:
        """Build a lookup of each item's seeds and their `span`, using the masks for the item's `length`."""
        mask_applies = self._by_length(
            lambda length: [mask in self.masks_by_length[length] for mask in self.masks]
        )
        span = lit(list(map(len, self.masks)))[col("mask")].alias("span")
        seeds = self.seeds(items, "item_id", "length").filter(mask_applies[col("mask")])
        item_columns = (
            col(name).alias(f"item_{name}") for name in ("position", "words")
        )
        return Lookup.of(
            seeds.select("seed", "item_id", "length", span, *item_columns), "seed"
        )

    def compared(self, hits: DataFrame, item_seeds: Lookup) -> DataFrame:
        """Return `doc_id, item_id, first_word, last_word` for hits where enough context words match the item."""
        doc_offset = self._place("position")
        item_offset = self._place("item_position")
        match_bitmask = sum(
            when(
                get("words", doc_offset + i) == get("item_words", item_offset + i),
                1 << bit,
            )
            .otherwise(0)
            .cast("long")
            for bit, i in enumerate(range(-self.margin, self.rule.window))
        )
        # Explode a single-element array so Spark evaluates the bitmask once instead of once per window.
        candidates = (
            item_seeds.attach(hits)
            .filter("length IS NOT NULL")
            .withColumn("equal", explode(array(match_bitmask)))
        )
        windows = [
            shiftright("equal", start).bitwiseAND(2**self.rule.window - 1)
            for start in range(self.margin + 1)
        ]
        min_matches = self._by_length(
            lambda length: length - self.rule.tolerance(length)
        )
        verified = candidates.filter(
            greatest(lit(0), *map(bit_count, windows)) >= min_matches
        )
        return verified.selectExpr(
            "doc_id",
            "item_id",
            "position AS first_word",
            "position + span - 1 AS last_word",
        )

    def refined(self, hits: DataFrame, item_seeds: DataFrame) -> DataFrame:
        """Like `compared`, but for frequent seeds: avoids joining a hit to items that it does not overlap."""
        item_offset = self._place("item_position")
        lookback = col("back")
        length = col("length")
        alignments = item_seeds.withColumn(
            "back", explode(sequence(lit(0), length - col("span")))
        )
        alignments = alignments.filter(
            (lookback <= item_offset)
            & (item_offset - lookback + length <= size("item_words"))
        )
        item_windows = alignments.select(
            "item_id",
            F.slice("item_words", item_offset - lookback + 1, length).alias("window"),
        ).distinct()
        item_windows = item_windows.withColumn("digest", xxhash64("window"))

        start = self._place("position") - lookback
        doc_windows = matches(
            hits, alignments.select("seed", "length", "span", "back").distinct(), "seed"
        ).select(
            "doc_id",
            transform(
                sequence(start, start + length - 1), lambda i: get("words", i)
            ).alias("window"),
            col("position").alias("first_word"),
            expr("position + span - 1 AS last_word"),
        )
        doc_windows = self._with_long_seeds(
            doc_windows.groupBy("doc_id", "window").agg(*_span_aggregates())
        )
        matched_windows = matches(
            doc_windows,
            self._with_long_seeds(item_windows.drop("item_id").distinct()),
            "seed",
        )
        matched_windows = matched_windows.groupBy("doc_id", "digest").agg(
            *_span_aggregates()
        )
        overlaps = matches(
            matched_windows, item_windows.select("digest", "item_id"), "digest"
        )
        return overlaps.select("doc_id", "item_id", "first_word", "last_word")

    def _with_long_seeds(self, windows: DataFrame) -> DataFrame:
        """Explode each `window` into one `seed` per combination of allowed substitution positions."""

        def substitution_bitmasks(length: int) -> list[int]:
            return [
                sum(1 << i for i in positions)
                for positions in combinations(
                    range(length), self.rule.tolerance(length)
                )
            ]

        with_length = windows.withColumn("length", size("window"))
        with_masks = with_length.withColumn(
            "ignored", explode(self._by_length(substitution_bitmasks))
        )
        words_to_hash = (
            when(getbit("ignored", lit(i)) == 0, get("window", i))
            for i in range(self.rule.window)
        )
        return with_masks.withColumn(
            "seed", xxhash64("length", "ignored", *words_to_hash)
        ).drop("window", "length", "ignored")

    def _place(self, position_col: str) -> Column:
        return least(position_col, lit(self.margin))

    def _by_length(self, value_fn: Callable[[int], object]) -> Column:
        return coalesce(
            *(
                when(col("length") == length, lit(value_fn(length)))
                for length in self.masks_by_length
            )
        )
