"""Two-way fixed effects: item and store averages, each adjusted for the other.

A plain store average is confounded by the store's item mix. This module decomposes sales into an item
effect plus a store effect by least squares. Given the store effects, the optimal item effects are plain
means, which leaves a linear system in the stores alone. It is solved with the Chronopoulos-Gear
conjugate gradient method, which needs one Spark job per iteration; alternating between the two means
can take hundreds of iterations when stores share few items. All vectors are stored as DataFrames.
"""

from __future__ import annotations

from dataclasses import replace
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from featureloom.functions.columns import all_not_null, total
from featureloom.models.errors import NotConvergedError
from featureloom.operators.lookup import Lookup
from featureloom.session import get_shuffle_partitions
from featureloom.sources.tables import BucketSpec
from featureloom.sources.workspace import checkpoint_with_metrics, stage

ITEM, STORE = "item_id", "store_id"

# Solver state per store: row count, current effect estimate, residual sum, search direction, and the
# reduction in the residual per unit step in that direction.
_STATE_COLUMNS = ("weight", "effect", "residual", "direction", "change")


def two_way_effects(
    df: DataFrame, value_col: str, tolerance: float = 5e-4, max_steps: int = 500
) -> DataFrame:
    """Return `n_values`, `mean_<value_col>`, `item_effect` and `store_effect` for each item-store pair.

    The mean residual is zero for every item and within `tolerance` of zero for every store. Store
    effects average zero over all rows.
    """
    valid_df = df.filter(all_not_null((ITEM, STORE, value_col)))
    pairs_df = valid_df.groupBy(ITEM, STORE).agg(
        count("*").alias("n"), avg(value_col).alias("mean")
    )
    # Bucket by item to avoid a shuffle when computing the item means in each iteration.
    pairs_df = stage(
        pairs_df, "pairs", BucketSpec(ITEM, get_shuffle_partitions(df.sparkSession))
    )
    effects_df = _fit_store_effects(pairs_df, tolerance, max_steps).attach(pairs_df)
    return effects_df.select(
        ITEM,
        STORE,
        col("n").alias("n_values"),
        col("mean").alias(f"mean_{value_col}"),
        _item_mean(expr("mean - store_effect")).alias("item_effect"),
        "store_effect",
    )


def _item_mean(value: Column) -> Column:
    """Return the count-weighted mean per item.

    The input is item-store pairs, so each window partition has at most one row per store regardless of sales volume.
    """
    item_window = Window.partitionBy(ITEM)
    return F.sum(value * col("n")).over(item_window) / F.sum("n").over(item_window)


def _weighted_item_deviation(value_col: str) -> Column:
    return (col(value_col) - _item_mean(col(value_col))) * col("n")


def _sum_by_store(df: DataFrame) -> DataFrame:
    return df.groupBy(STORE).agg(
        *(F.sum(name).alias(name) for name in df.columns if name != STORE)
    )


def _mean_residual() -> Column:
    return col("residual") / col("weight")


def _fit_store_effects(pairs_df: DataFrame, tolerance: float, max_steps: int) -> Lookup:
    """Solve for the store effects using the conjugate gradient method.

    Each update is a linear combination of mean residuals, which average zero over the rows, so the effects do too.
    """
    initial_state = dict.fromkeys(_STATE_COLUMNS, lit(0.0)) | {
        "weight": col("n"),
        "residual": _weighted_item_deviation("mean"),
    }
    store_lookup = Lookup.of(
        _sum_by_store(
            pairs_df.withColumns(initial_state).select(STORE, *_STATE_COLUMNS)
        ),
        STORE,
    )
    state_df = store_lookup.table
    alpha = 1.0
    previous_gamma = inf
    for _ in range(max_steps):
        state_df, metrics = _compute_residual_response(
            pairs_df, replace(store_lookup, table=state_df)
        )
        if metrics["worst"] <= tolerance:
            return replace(
                store_lookup, table=state_df.selectExpr(STORE, "effect AS store_effect")
            )
        beta = metrics["gamma"] / previous_gamma
        curvature = metrics["delta"] - beta * metrics["gamma"] / alpha
        if not curvature > 0:
            break
        alpha = metrics["gamma"] / curvature
        previous_gamma = metrics["gamma"]
        state_df = _conjugate_gradient_step(state_df, alpha, beta)
    raise NotConvergedError(
        f"store effects are not within {tolerance} after at most {max_steps} steps"
    )


def _compute_residual_response(
    pairs_df: DataFrame, store_lookup: Lookup
) -> tuple[DataFrame, dict[str, float]]:
    """Add `response`, the reduction in the residual if each store's effect were increased by its mean residual."""
    increments_df = replace(
        store_lookup,
        table=store_lookup.table.select(STORE, _mean_residual().alias("raised_by")),
    ).attach(pairs_df)
    responses_df = increments_df.select(
        STORE, _weighted_item_deviation("raised_by").alias("response")
    )
    return checkpoint_with_metrics(
        _sum_by_store(
            store_lookup.table.unionByName(responses_df, allowMissingColumns=True)
        ),
        worst=coalesce(F.max(F.abs(_mean_residual())), lit(0.0)),
        gamma=total(_mean_residual() * col("residual")),
        delta=total(_mean_residual() * col("response")),
    )


def _conjugate_gradient_step(
    state_df: DataFrame, alpha: float, beta: float
) -> DataFrame:
    """Update the search direction, weighting the previous one by `beta`, and take a step of size `alpha`."""
    direction = _mean_residual() + beta * col("direction")
    change = col("response") + beta * col("change")
    updates = {
        "effect": col("effect") + alpha * direction,
        "residual": col("residual") - alpha * change,
    }
    return state_df.withColumns(
        {**updates, "direction": direction, "change": change}
    ).drop("response")
