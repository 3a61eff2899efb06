"""Column fingerprinting and profiling: statistics for numeric columns, value counts for strings and dates."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    ceil,
    coalesce,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    log2,
    map_from_entries,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    sqrt,
    struct,
    timestamp_add,
    to_json,
    try_divide,
    unix_micros,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from featureloom.functions.columns import (
    ColumnNames,
    col,
    cols,
    names,
    nan_to_null,
    quote,
    require_columns,
)
from featureloom.functions.digests import digest, feature_key, value_hash
from featureloom.functions.statistics import (
    STATISTICS,
    format_statistics,
    summary_aggregates,
)
from featureloom.operators.lookup import left_join
from featureloom.sources import filesystem
from featureloom.sources.tables import (
    StoredTable,
    as_dataframe,
    create_small_dataframe,
    write_table,
)
from featureloom.sources.workspace import make_unique_path

NUMERIC = "numeric"
STRING = "string"
DATETIME = "datetime"

_TYPES_BY_KIND = {
    NUMERIC: (NumericType, BooleanType),
    STRING: (StringType,),
    DATETIME: (DateType, TimestampType, TimestampNTZType),
}

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Digests are keyed by column tuple; the empty tuple is reserved for the row count.
_ROW_COUNT_KEY = ()


def column_kinds(df: DataFrame, columns: ColumnNames) -> dict[str, str]:
    """Return each column's kind based on the schema. Raises TypeError for a type that cannot be fingerprinted."""
    types = {field.name: field.dataType for field in df.schema}
    require_columns(types, columns, "the table")
    kinds = {}
    for name in names(columns):
        kinds[name] = next(
            (
                kind
                for kind, accepted in _TYPES_BY_KIND.items()
                if isinstance(types[name], accepted)
            ),
            None,
        )
        if kinds[name] is None:
            raise TypeError(
                f"cannot fingerprint {name} of type {types[name].simpleString()}"
            )
    return kinds


@dataclass(frozen=True)
class Fingerprints:
    """Compact identifiers of a table's content, independent of row order and session.

    `columns` holds a JSON string per column, which covers its type and all its value counts, and therefore
    its statistics. `combinations` holds a digest per column tuple, which also captures
    which values occur in the same row. `scanned` lists the columns that had to be read.
    """

    n_rows: int
    columns: dict[str, str]
    combinations: dict[tuple[str, ...], str]
    scanned: frozenset[str] = field(compare=False)


def fingerprint(
    data: DataFrame | StoredTable,
    columns: ColumnNames,
    combinations: Sequence[tuple[str, ...]] = (),
    digest_folder: str | None = None,
) -> Fingerprints:
    """Fingerprint columns and column tuples in one scan that shuffles one row per task.

    With a `digest_folder`, a stored table's digests are cached there and only uncached ones are computed.
    """
    df = as_dataframe(data)
    kinds = column_kinds(df, columns)
    digest_keys = [_ROW_COUNT_KEY, *((name,) for name in kinds), *combinations]
    if digest_folder and isinstance(data, StoredTable):
        digests, computed_keys = _load_or_compute_digests(
            data, digest_keys, f"{digest_folder}/{feature_key(data.path)}/{data.stamp}"
        )
    else:
        digests, computed_keys = _compute_digests(df, digest_keys)[0], digest_keys
    combination_digests = {key: digests[key] for key in combinations}
    return Fingerprints(
        digests[_ROW_COUNT_KEY],
        _serialise_fingerprints(df, kinds, digests),
        combination_digests,
        frozenset(chain(*computed_keys)),
    )


def _compute_digests(
    df: DataFrame, digest_keys: Sequence[tuple[str, ...]], *extra_aggs: Column
) -> tuple[dict, list]:
    """Return the digest of each column tuple and the results of `extra_aggs`, computed in a single scan."""
    digest_keys = list(
        dict.fromkeys(key for key in digest_keys if key != _ROW_COUNT_KEY)
    )
    hash_aliases = {
        name: f"_hash_{i}" for i, name in enumerate(dict.fromkeys(chain(*digest_keys)))
    }
    joint_hashes = {
        f"_joint_{i}": xxhash64(*map(hash_aliases.get, key))
        for i, key in enumerate(digest_keys)
    }
    hashed_df = df.withColumns(
        {alias: value_hash(name) for name, alias in hash_aliases.items()}
    ).withColumns(joint_hashes)
    n_rows, *results = hashed_df.agg(
        count("*"), *map(digest, joint_hashes), *extra_aggs
    ).first()
    return {_ROW_COUNT_KEY: n_rows} | dict(zip(digest_keys, results)), results[
        len(digest_keys) :
    ]


def _load_or_compute_digests(
    table: StoredTable, digest_keys: Sequence[tuple[str, ...]], folder: str
) -> tuple[dict, list]:
    """Return the digests and the keys that were cache misses, caching newly computed digests in `folder`."""
    spark = table.rows.sparkSession
    paths = {
        key: f"{folder}/{feature_key(json.dumps(key))}.json" for key in digest_keys
    }
    cached = {
        key: json.loads(filesystem.read_text(spark, path))
        for key, path in paths.items()
        if filesystem.exists(spark, path)
    }
    missing_keys = [key for key in paths if key not in cached]
    computed = _compute_digests(table.rows, missing_keys)[0] if missing_keys else {}
    for key in missing_keys:
        # A concurrent run may have already written the same digest.
        with suppress(FileExistsError):
            filesystem.publish_text(spark, paths[key], json.dumps(computed[key]))
    return cached | computed, missing_keys


def _serialise_fingerprints(
    df: DataFrame, kinds: dict[str, str], digests: dict
) -> dict[str, str]:
    types = dict(df.dtypes)
    return {
        name: json.dumps(
            {
                "kind": kind,
                "n_rows": digests[_ROW_COUNT_KEY],
                "type": types[name],
                "values": digests[(name,)],
            }
        )
        for name, kind in kinds.items()
    }


@dataclass(frozen=True)
class Profile:
    """A table profile: a `summary` row per column, and full `value_counts` for string and datetime columns."""

    summary: DataFrame
    value_counts: DataFrame

    def documents(self, values_per_part: int = 1000) -> DataFrame:
        """Return each column's `n_rows` and its statistics or full value counts as readable JSON with sorted keys.

        Values are hash-partitioned into `n_parts` documents of about `values_per_part` values or fewer. `n_parts`
        is rounded up to a power of two, so a value usually stays in the same `part` across runs.
        """
        min_parts = greatest(F.col("n_distinct") / values_per_part, lit(1))
        summary_df = self.summary.withColumn(
            "n_parts", F.pow(lit(2), ceil(log2(min_parts))).cast("int")
        )
        counts_df = left_join(
            self.value_counts,
            summary_df.select("column_name", "n_parts"),
            "column_name",
            "broadcast",
        )
        counts_map = map_from_entries(
            sort_array(collect_list(struct("value", "value_count")))
        )
        part = pmod(F.hash("value"), "n_parts").alias("part")
        part_counts_df = counts_df.groupBy("column_name", part).agg(
            counts_map.alias("counts")
        )

        def as_json(*fields: str | Column) -> Column:
            return to_json(struct(*fields), {"ignoreNullFields": "false"})

        numeric_json = when(
            F.col("kind") == NUMERIC, as_json("max", "mean", "min", "n_rows", "std")
        )
        document = numeric_json.otherwise(
            as_json("n_rows", coalesce("counts", create_map()).alias("value_counts"))
        )
        parts_df = summary_df.withColumn(
            "part", explode(sequence(lit(0), F.col("n_parts") - 1))
        )
        joined_df = left_join(
            parts_df, part_counts_df, ("column_name", "part"), "merge"
        )
        return joined_df.select(
            "column_name", "kind", "part", "n_parts", document.alias("document")
        )


def profile(
    df: DataFrame, columns: ColumnNames, counts_path: str | None = None
) -> Profile:
    """Profile each column according to its type. Value counts are written as a table to `counts_path`."""
    spark = df.sparkSession
    kinds = column_kinds(df, columns)
    numeric_aggs = {
        name: struct(*summary_aggregates(name))
        for name, kind in kinds.items()
        if kind == NUMERIC
    }
    digests, results = _compute_digests(
        df, [(name,) for name in kinds], *numeric_aggs.values()
    )
    stats = dict.fromkeys(kinds, (None,) * len(STATISTICS)) | dict(
        zip(numeric_aggs, results)
    )
    fingerprints = _serialise_fingerprints(df, kinds, digests)
    stats_df = create_small_dataframe(
        spark,
        (
            (
                name,
                kinds[name],
                digests[_ROW_COUNT_KEY],
                *stats[name],
                fingerprints[name],
            )
            for name in kinds
        ),
        "column_name string, kind string, n_rows bigint, mean double, max double, min double, std double,"
        " fingerprint string",
    )
    non_numeric = [name for name in kinds if name not in numeric_aggs]
    counts_df = write_table(
        _value_counts(df, non_numeric),
        counts_path or make_unique_path(spark, "value-counts"),
    )
    cardinality_df = counts_df.groupBy("column_name").agg(
        count("*").alias("n_distinct"), F.max("value_count").alias("top_count")
    )
    summary_df = left_join(stats_df, cardinality_df, "column_name", "broadcast").select(
        "column_name",
        "kind",
        "n_rows",
        *STATISTICS,
        *(
            when(F.col("kind") != NUMERIC, coalesce(name, lit(0))).alias(name)
            for name in cardinality_df.columns[1:]
        ),
        "fingerprint",
    )
    return Profile(summary_df, counts_df)


def numeric_statistics(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Return `n_rows`, `n_null` and summary statistics for each column. Booleans are treated as 0 and 1."""
    kinds = column_kinds(df, columns)
    if non_numeric := [name for name, kind in kinds.items() if kind != NUMERIC]:
        raise TypeError(f"not numeric: {non_numeric}")
    values = expr(f"array({', '.join(f'double({quote(name)})' for name in kinds)})")
    return element_statistics(df, values, list(kinds))


def element_statistics(
    df: DataFrame, array: str | Column, labels: Sequence[str]
) -> DataFrame:
    """Compute `numeric_statistics` for columns packed into an array, with `labels` naming each position.

    Grouping by position keeps the query plan size constant regardless of the number of columns.
    """
    exploded_df = df.select(posexplode_outer(array).alias("position", "value"))
    counts = (
        count("*").alias("n_rows"),
        count_if(nan_to_null("value").isNull()).alias("n_null"),
    )
    stats_df = exploded_df.groupBy("position").agg(
        *counts, *summary_aggregates("value")
    )
    labels_df = create_small_dataframe(
        df.sparkSession, enumerate(labels), "position int, column_name string"
    )
    return (
        left_join(labels_df, stats_df, "position", "broadcast")
        .drop("position")
        .fillna(0, ["n_rows", "n_null"])
    )


def value_counts(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Return one row per column and non-null value (as a string), with its `value_count` and the table's `n_rows`."""
    column_kinds(df, columns)
    return _value_counts(df, names(columns)).withColumn(
        "n_rows", df.agg(count("*")).scalar()
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values in their native types, then convert only the distinct values to strings."""
    if not columns:
        return create_small_dataframe(
            df.sparkSession, [], "column_name string, value string, value_count bigint"
        )
    grouped = df.groupingSets([[column] for column in cols(columns)], *cols(columns))
    counts_df = grouped.agg(count("*").alias("value_count"))
    return counts_df.select(
        coalesce(*(when(col(name).isNotNull(), name) for name in columns)).alias(
            "column_name"
        ),
        coalesce(
            *(as_text(col(name), df.schema[name].dataType) for name in columns)
        ).alias("value"),
        "value_count",
    ).filter("column_name IS NOT NULL")


def as_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string, independent of the session time zone. Time zone-aware timestamps use UTC."""
    if isinstance(data_type, TimestampType):
        value = timestamp_add(
            "MICROSECOND", unix_micros(value), expr("TIMESTAMP_NTZ '1970-01-01'")
        )
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        # `date_format` would convert through the session time zone and shift times that fall in a DST gap.
        json_array = to_json(F.array(value), {"timestampNTZFormat": TIMESTAMP_FORMAT})
        return when(value.isNotNull(), btrim(json_array, lit('["]')))
    return value.cast("string")


def running_statistics(
    df: DataFrame, columns: ColumnNames, day: Column, day_alias: str
) -> DataFrame:
    """Return cumulative `n_rows` and statistics for each column, up to and including each observed `day`.

    Rows are aggregated by day first, so the window input is bounded by the number of dates. Days are
    then merged by the pairwise variance update of Chan, Golub and LeVeque, which adds only
    non-negative terms and so remains numerically stable for values far from zero.
    """
    numeric_df = df.select(
        day.alias(day_alias),
        *(nan_to_null(column).alias(column) for column in names(columns)),
    )
    unpivoted_df = numeric_df.unpivot(day_alias, cols(columns), "column_name", "_value")
    x = F.col("_value")
    daily_df = unpivoted_df.groupBy("column_name", day_alias).agg(
        count("*").alias("rows"),
        count(x).alias("n"),
        F.sum(x).alias("sum"),
        (var_pop(x) * count(x)).alias("within"),
        F.max(x).alias("high"),
        F.min(x).alias("low"),
    )
    day_window = Window.partitionBy("column_name").orderBy(day_alias)
    prior_window, running_window = (
        day_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    n = F.col("n")
    n_prior = F.sum("n").over(prior_window)
    delta = try_divide("sum", n) - try_divide(F.sum("sum").over(prior_window), n_prior)
    between_sum_squares = coalesce(
        try_divide(delta * delta * n * n_prior, n + n_prior), lit(0.0)
    )
    n_values = F.sum("n").over(running_window)
    return daily_df.withColumn("squares", F.col("within") + between_sum_squares).select(
        "column_name",
        day_alias,
        F.sum("rows").over(running_window).alias("n_rows"),
        *format_statistics(
            try_divide(F.sum("sum").over(running_window), n_values),
            F.max("high").over(running_window),
            F.min("low").over(running_window),
            sqrt(try_divide(F.sum("squares").over(running_window), n_values - 1)),
        ),
    )
