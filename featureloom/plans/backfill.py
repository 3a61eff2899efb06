"""Backfill the built-in features defined in users' feature lists, computing each distinct feature once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json, try_divide, when

from featureloom.functions.columns import (
    ColumnNames,
    col,
    cols,
    distinct_names,
    finite_or_null,
    names,
    total,
)
from featureloom.operators.features import (
    DailyTrend,
    Feature,
    GroupAverage,
    RollingAverage,
)
from featureloom.operators.lookup import lookup_join
from featureloom.plans.definitions import needed, requires_setting, is_window_too_small
from featureloom.plans.runner import FeatureRun, FeatureStep, run_features
from featureloom.registry.store import FeatureRegistry
from featureloom.session import run_concurrently
from featureloom.sources.tables import create_small_dataframe
from featureloom.sources.workspace import make_unique_path, store

# Features are planned in batches to bound the query plan size, regardless of how many are defined.
FEATURES_PER_RUN = 64

_SETTING_COLUMNS = ("kind", "group_column", "value_column", "window_size")
_SUMMARY_SCHEMA = "settings string, n_values bigint, mean_abs double"


def backfill(
    definitions: DataFrame,
    data: DataFrame,
    registry: FeatureRegistry,
    value_cols: Sequence[str],
    group_cols: Sequence[str],
    date_col: str,
    order_by: ColumnNames,
) -> DataFrame:
    """Compute, save and summarise the features with valid definitions on `value_cols` and `group_cols`.

    `order_by` uniquely identifies rows and orders them for rolling averages. Non-finite values are treated
    as null. For each `definition_id`, `n_values` counts the rows with a non-null feature value and `mean_abs`
    is their mean absolute value.
    """
    spark = data.sparkSession
    input_df = data.select(
        cols(distinct_names(*names(order_by), date_col, *group_cols, *value_cols))
    )
    staged_df = store(
        input_df.withColumns({name: finite_or_null(name) for name in value_cols}),
        "backfill-input",
    )

    valid_definitions = _normalize_definitions(definitions, value_cols, group_cols)
    distinct_settings = (
        valid_definitions.select("settings", *_SETTING_COLUMNS)
        .distinct()
        .orderBy(*_SETTING_COLUMNS)
    )
    summary_path = make_unique_path(spark, "summaries")
    create_small_dataframe(spark, [], _SUMMARY_SCHEMA).write.parquet(summary_path)
    for batch in batched(distinct_settings.toLocalIterator(), FEATURES_PER_RUN):
        features = [_build_feature(settings, date_col, order_by) for settings in batch]
        feature_stats = _summarise_run(
            run_features(staged_df, features, registry, order_by, at_once=8)
        )
        rows = [
            (settings.settings, *feature_stats[feature.name])
            for settings, feature in zip(batch, features)
        ]
        create_small_dataframe(spark, rows, _SUMMARY_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(summary_path)
    summary_df = lookup_join(
        valid_definitions, spark.read.parquet(summary_path), "settings"
    )
    return summary_df.select("definition_id", "n_values", "mean_abs")


def _normalize_definitions(
    definitions: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Filter to valid definitions and clear unused settings, so that equivalent features have identical `settings`."""
    is_valid = (
        F.col("kind").isin(RollingAverage.kind, GroupAverage.kind, DailyTrend.kind)
        & F.col("value_column").isin(*value_cols)
        & (~requires_setting("group_column") | F.col("group_column").isin(*group_cols))
        & (~requires_setting("window_size") | ~is_window_too_small())
    )
    normalized_df = definitions.filter(is_valid).select(
        "definition_id", *(needed(name).alias(name) for name in _SETTING_COLUMNS)
    )
    return normalized_df.withColumn("settings", to_json(struct(*_SETTING_COLUMNS)))


def _build_feature(settings: Row, date_col: str, order_by: ColumnNames) -> Feature:
    if settings.kind == RollingAverage.kind:
        return RollingAverage(settings.value_column, settings.window_size, order_by)
    if settings.kind == GroupAverage.kind:
        return GroupAverage(settings.group_column, settings.value_column)
    return DailyTrend(
        settings.group_column, date_col, settings.value_column, settings.window_size
    )


def _summarise_run(run: FeatureRun) -> dict[str, Row]:
    steps_by_table = defaultdict(list)
    for step in run.steps:
        steps_by_table[step.entry.filename].append(step)
    jobs = [
        partial(_summarise_table, run.source, steps)
        for steps in steps_by_table.values()
    ]
    return reduce(
        dict.__or__, run_concurrently(run.source.sparkSession, jobs, at_once=8), {}
    )


def _summarise_table(data: DataFrame, steps: Sequence[FeatureStep]) -> dict[str, Row]:
    """Summarise a table's features, weighting each saved value by its source row count to avoid a row-level join."""
    table, feature = steps[0].table, steps[0].feature
    if feature.row_level:
        weighted_df = table.withColumn("count", lit(1))
    else:
        weighted_df = table.join(
            data.groupBy(cols(feature.grain)).count(), list(feature.grain)
        )

    def build_feature_stats(name: str) -> Column:
        n_values = total(when(col(name).isNotNull(), F.col("count")))
        return struct(
            n_values, try_divide(F.sum(F.abs(col(name)) * F.col("count")), n_values)
        ).alias(name)

    return (
        weighted_df.agg(*(build_feature_stats(step.feature.name) for step in steps))
        .first()
        .asDict()
    )
