"""K-means clustering of series by weekly sales pattern."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    stddev_pop,
    weekday,
    when,
)

from featureloom.functions.columns import total
from featureloom.models.errors import NotConvergedError
from featureloom.operators.history import LINE, History
from featureloom.sources.workspace import checkpoint_with_metrics

# Spark numbers weekdays from Monday as 0.
SATURDAY, SUNDAY = 5, 6
UNIFORM_WEEKEND_SHARE = 2 / 7

# Squared distances up to this value are floating-point noise between identical points and their centroid.
_SQUARED_DISTANCE_TOLERANCE = 1e-26

Centre = Sequence[float]


def weekday_profiles(history: History) -> DataFrame:
    """Compute each series' `profile` (share by weekday, Monday first) and `weekend_share` from its positive sales.

    Series with no positive sales are omitted.
    """
    positive_sales_df = history.select().unpacked().filter("sales > 0")
    weekday_totals = [
        total(when(weekday("date") == day, col("sales").cast("double")))
        for day in range(7)
    ]
    total_sales = F.sum(col("sales").cast("double"))
    return positive_sales_df.groupBy(LINE).agg(
        array(*(weekday_total / total_sales for weekday_total in weekday_totals)).alias(
            "profile"
        ),
        ((weekday_totals[SATURDAY] + weekday_totals[SUNDAY]) / total_sales).alias(
            "weekend_share"
        ),
    )


def cluster_series(history: History, n_clusters: int = 4) -> DataFrame:
    """Cluster series by weekday profile, returning `weekend_share`, `cluster` and `distance` to the centroid.

    K-means is initialised by binning on weekend share, with one bin edge at the share for uniform sales.
    No iteration increases the squared error, so the result is no worse than splitting the series at that edge.
    """
    if n_clusters < 2:
        raise ValueError(f"there must be at least two clusters, got {n_clusters}")
    share = col("weekend_share")
    profiles_df, stats = checkpoint_with_metrics(
        weekday_profiles(history), mean=avg(share), std=stddev_pop(share)
    )
    mean, std = stats["mean"] or 0, stats["std"] or 0
    bin_edges = [
        UNIFORM_WEEKEND_SHARE,
        *(mean + step * std for step in range(n_clusters - 2)),
    ]
    initial_label = sum((share > edge).cast("int") for edge in bin_edges)
    return k_means(profiles_df, "profile", 7, n_clusters, initial_label).drop("profile")


def k_means(
    points_df: DataFrame,
    vector_col: str,
    dimensions: int,
    n_clusters: int,
    initial_label: Column,
    tolerance: float = 0.01,
    max_steps: int = 300,
) -> DataFrame:
    """Add `cluster` and `distance` columns using Lloyd's algorithm, starting from `initial_label`.

    Each iteration is one aggregation that returns a row per cluster. The algorithm converges once the
    fraction of points closer to another centroid than to their own is at most `tolerance`. An empty
    cluster is reinitialised at the point farthest from its centroid, unless all points lie on their centroids.
    """

    def collect_cluster_stats(label: Column, previous_label: Column) -> list[Row]:
        centroid = expr(
            f"array({', '.join(f'avg({vector_col}[{axis}])' for axis in range(dimensions))})"
        ).alias("mean")
        counts = count("*").alias("n"), count_if(label != previous_label).alias(
            "n_moved"
        )
        return sorted(
            points_df.groupBy(label.alias("label")).agg(centroid, *counts).collect()
        )

    label, clusters = initial_label, collect_cluster_stats(initial_label, initial_label)
    if not clusters:
        return points_df.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    n_points = sum(cluster.n for cluster in clusters)

    for _ in range(max_steps):
        centroids = [cluster.mean for cluster in clusters]
        current_label = (
            array_position(lit([cluster.label for cluster in clusters]), label) - 1
        ).cast("int")
        squared_distance = _squared_distances(vector_col, centroids)[current_label]
        new_seeds = (
            _find_farthest_point(points_df, vector_col, squared_distance)
            if len(centroids) < n_clusters
            else []
        )
        distances = _squared_distances(vector_col, centroids + new_seeds)
        label = (array_position(distances, array_min(distances)) - 1).cast("int")
        clusters = collect_cluster_stats(label, current_label)
        if (
            not new_seeds
            and sum(cluster.n_moved for cluster in clusters) <= tolerance * n_points
        ):
            return points_df.withColumns(
                {"cluster": current_label, "distance": sqrt(squared_distance)}
            )
    raise NotConvergedError(f"clusters have not settled after {max_steps} steps")


def _find_farthest_point(
    points_df: DataFrame, vector_col: str, squared_distance: Column
) -> list[Centre]:
    """Return a list holding the point farthest from its centroid, or an empty list if all lie on their centroids."""
    return [
        row[vector_col]
        for row in points_df.filter(squared_distance > _SQUARED_DISTANCE_TOLERANCE)
        .orderBy(squared_distance.desc(), vector_col)
        .take(1)
    ]


def _squared_distances(vector_col: str, centroids: Sequence[Centre]) -> Column:
    """Return an array column with the squared distance to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({vector_col}[{axis}] - {value!r}D, 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")
