"""Validation and dependency analysis for a table of user-defined feature lists.

Each list (`list_id`) runs in `definition_id` order. A definition adds the column `feature_name` and
reads the columns named by `value_column`, `group_column` and `date_column`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from featureloom.operators.asof import asof_join
from featureloom.operators.enrich import PRICE
from featureloom.operators.features import DailyTrend, GroupAverage, RollingAverage
from featureloom.operators.history import ID_COLUMNS
from featureloom.operators.lookup import Lookup, lookup_join, size_in_memory
from featureloom.sources.workspace import checkpoint_with_metrics

RAW_COLUMNS = (*ID_COLUMNS, "date", "sales", "revenue", PRICE)
INPUT_SETTINGS = ("value_column", "group_column", "date_column")

# Feature kinds that require each setting. All kinds require a value column.
KINDS_BY_REQUIRED_SETTING = {
    "group_column": (GroupAverage.kind, DailyTrend.kind),
    "date_column": (DailyTrend.kind,),
    "window_size": (RollingAverage.kind, DailyTrend.kind),
}


def requires_setting(setting: str) -> Column:
    """Return whether the definition's kind requires the setting."""
    return (
        col("kind").isin(*KINDS_BY_REQUIRED_SETTING[setting])
        if setting in KINDS_BY_REQUIRED_SETTING
        else lit(True)
    )


def needed(setting: str) -> Column:
    """Return the setting's value if the definition's kind requires it, otherwise null."""
    return when(requires_setting(setting), col(setting))


def is_window_too_small() -> Column:
    """Return whether a required window is below the minimum: one row for an average, two dates for a trend."""
    return needed("window_size") < when(col("kind") == DailyTrend.kind, 2).otherwise(1)


def validate_definitions(
    definitions: DataFrame, raw_columns: Collection[str] = RAW_COLUMNS
) -> DataFrame:
    """Return each definition's `status`: missing_setting, bad_window, unknown_input, replaces_column or ok.

    A column is known if it is raw or first defined earlier in the list, so each reference only needs
    to be checked against the lowest `definition_id` for that name.
    """
    has_missing = exists(
        array(
            *(
                requires_setting(s) & col(s).isNull()
                for s in (*INPUT_SETTINGS, "window_size")
            )
        ),
        lambda x: x,
    )
    references = definitions.select(
        "definition_id",
        "list_id",
        when(has_missing, "missing_setting")
        .when(is_window_too_small(), "bad_window")
        .alias("setting_fault"),
        posexplode(array("feature_name", *map(needed, INPUT_SETTINGS))).alias(
            "slot", "name"
        ),
    ).filter("name IS NOT NULL")
    first_defined = definitions.groupBy(
        "list_id", col("feature_name").alias("name")
    ).agg(F.min("definition_id").alias("first_defined"))
    is_known = col("name").isin(*raw_columns) | coalesce(
        expr("first_defined < definition_id"), lit(False)
    )
    is_output = col("slot") == 0
    name_error = when(bool_or(~is_output & ~is_known), "unknown_input").when(
        bool_or(is_output & is_known), "replaces_column"
    )
    status = coalesce("setting_fault", name_error, lit("ok")).alias("status")
    resolved = lookup_join(references, first_defined, ("list_id", "name"))
    return (
        resolved.groupBy("definition_id", "list_id", "setting_fault")
        .agg(status)
        .drop("setting_fault")
    )


def resolve_input_sources(definitions: DataFrame) -> DataFrame:
    """Resolve each definition's input `name` to its latest preceding definition (`source_id`, null for raw columns)."""
    input_name = explode(array_distinct(array_compact(array(*INPUT_SETTINGS)))).alias(
        "name"
    )
    inputs = definitions.select("definition_id", "list_id", input_name)
    outputs = definitions.selectExpr(
        "list_id", "feature_name AS name", "definition_id AS source_id"
    )
    matched = asof_join(
        inputs,
        outputs,
        ("list_id", "name"),
        "definition_id",
        "source_id",
        inclusive=False,
    )
    return matched.select("definition_id", "name", "source_id")


def ancestors(definitions: DataFrame) -> DataFrame:
    """Return each definition's transitive dependencies, with the shortest-path `distance` to each.

    Uses path doubling: once all paths up to a given distance are known, those at exactly that distance
    are extended by every known path. A chain of depth n therefore takes log2(n) joins.
    """
    edges = resolve_input_sources(definitions).filter("source_id IS NOT NULL")
    paths = edges.selectExpr("definition_id", "source_id AS target", "1 AS steps")
    max_distance = 1
    while True:
        paths, extended = _extend_paths(paths, col("steps") == max_distance)
        if extended is None:
            return paths.selectExpr(
                "definition_id", "target AS ancestor_id", "steps AS distance"
            )
        paths = (
            paths.unionByName(extended)
            .groupBy("definition_id", "target")
            .agg(F.min("steps").alias("steps"))
        )
        max_distance *= 2


def plan_recompute_waves(definitions: DataFrame, changed_column: str) -> DataFrame:
    """Return the definitions invalidated by a raw column change, each in the earliest `wave` after its dependencies.

    The wave number is the length of the longest path to the column, which is represented by a null target.
    Incomplete paths double in length with each join, until all have reached the column or ended elsewhere.
    """
    sources = resolve_input_sources(definitions)
    edges = sources.filter(
        col("source_id").isNotNull() | (col("name") == changed_column)
    )
    paths = edges.selectExpr("definition_id", "source_id AS target", "1 AS steps")
    while True:
        paths, extended = _extend_paths(paths, col("target").isNotNull())
        if extended is None:
            break
        completed = paths.filter("target IS NULL")
        paths = (
            completed.unionByName(extended)
            .groupBy("definition_id", "target")
            .agg(F.max("steps").alias("steps"))
        )
    waves = paths.selectExpr("definition_id", "steps AS wave")
    return definitions.select("definition_id", "list_id", "feature_name").join(
        waves, "definition_id"
    )


def _extend_paths(
    paths: DataFrame, is_frontier: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Return the checkpointed paths, and each frontier path extended by all paths from its target (None if no frontier)."""
    paths, metrics = checkpoint_with_metrics(
        paths, n_open=count_if(is_frontier), size=size_in_memory(paths)
    )
    if not metrics["n_open"]:
        return paths, None
    next_paths = paths.selectExpr(
        "definition_id AS target", "target AS next_target", "steps AS more_steps"
    )
    joined = Lookup(next_paths, ("target",), metrics["size"]).attach(
        paths.filter(is_frontier)
    )
    extended = joined.filter("more_steps IS NOT NULL")
    return paths, extended.selectExpr(
        "definition_id", "next_target AS target", "steps + more_steps AS steps"
    )
