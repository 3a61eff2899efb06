"""Jobs for feature evaluation and model training."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from featureloom.jobs import inputs
from featureloom.models import evaluation, hierarchy
from featureloom.models.clusters import cluster_series
from featureloom.models.demand import HORIZON, Demand
from featureloom.models.effects import two_way_effects
from featureloom.models.forecast import (
    DEFAULT_SIGNALS,
    ForecastModel,
    forecast_errors,
    get_or_compute_signals,
)
from featureloom.models.point_in_time import mondays_with_reports, build_training_set
from featureloom.models.search import search_signals
from featureloom.operators.enrich import Enricher
from featureloom.operators.features import DailyTrend, GroupAverage, RollingAverage
from featureloom.operators.reports import deduplicate_reports
from featureloom.registry.store import FeatureRegistry
from featureloom.sources.tables import write_table

log = logging.getLogger(__name__)

# The last 28 days of the 1,913-day history are held out.
LAST_TRAINING_DAY = 1885


def item_store_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose mean sales into item and store effects, since stores carry different items."""
    reports_df = deduplicate_reports(
        inputs.read_raw_reports(spark, data_dir), "item_id", "store_id", "sales"
    )
    return two_way_effects(reports_df, "sales")


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling and group averages by their correlation with the next day's sales."""
    return evaluation.next_day_correlations(
        inputs.history(spark, data_dir), (7, 28, 364), ("item_id", "store_id")
    )


def trend_forecast_backtest(
    spark: SparkSession, data_dir: str, window: int = 30
) -> DataFrame:
    """Backtest each item's extrapolated trend against a mean baseline over two 28-day periods."""
    backtest_args = ((LAST_TRAINING_DAY - HORIZON, LAST_TRAINING_DAY), window, HORIZON)
    history = inputs.history(spark, data_dir, evaluation.backtest_days(*backtest_args))
    return evaluation.backtest_trend(history, "item_id", *backtest_args)


def linear_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per department of next-day sales on the 7-day and 28-day rolling averages."""
    return evaluation.next_day_regression(
        inputs.history(spark, data_dir), "dept_id", short=7, long=28
    )


def series_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster series by weekly sales pattern, producing a grouping column for group averages and trends."""
    return cluster_series(inputs.history(spark, data_dir), n_clusters)


def forecast_28_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_training_day: int = LAST_TRAINING_DAY,
    spike_factor: float | None = None,
) -> DataFrame:
    """Train on rolling, group and trend features, forecast every series, and save the model, forecasts and errors.

    `output` must not contain a previous forecast. Values are clipped only if `spike_factor` is set; see `Demand.of`.
    """
    output_dir = inputs.resolve_output_dir(spark, output, "forecast")
    demand = Demand.of(
        *inputs.sources(spark, data_dir), last_training_day, spike_factor
    )
    if demand.n_clipped:
        log.warning("%s training figures were clipped", demand.n_clipped)
    signals = get_or_compute_signals(
        demand, DEFAULT_SIGNALS, FeatureRegistry(spark, f"{output_dir}/registry")
    )
    model = ForecastModel.train(demand, signals)
    model.save(spark, f"{output_dir}/model.json")
    forecasts_df = write_table(
        model.forecast(demand, signals), f"{output_dir}/forecasts"
    )
    metrics = write_table(forecast_errors(forecasts_df), f"{output_dir}/errors").first()
    log.info(
        "forecast error %s, baseline error %s; saved in %s",
        metrics.rmse_forecast,
        metrics.rmse_baseline,
        output_dir,
    )
    return forecasts_df.drop("baseline")


def feature_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_training_day: int = LAST_TRAINING_DAY,
) -> DataFrame:
    """Run a stepwise search over windows and groupings to reduce forecast error, reusing cached features."""
    registry = FeatureRegistry(
        spark, inputs.resolve_output_dir(spark, output, "registry")
    )
    return search_signals(
        Demand.of(*inputs.sources(spark, data_dir), last_training_day), registry
    )


def point_in_time_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a point-in-time training set as of each Monday, with the next 28 days of sales as the target."""
    reports_df = inputs.read_raw_reports(spark, data_dir)
    features = [
        RollingAverage("sales", 28, order_by="date", partition_by="id"),
        GroupAverage("item_id", "sales"),
        DailyTrend("store_id", "date", "sales", 30),
    ]
    training_df = build_training_set(
        reports_df, mondays_with_reports(reports_df), features, "sales", HORIZON
    )
    return write_table(
        training_df,
        f"{inputs.resolve_output_dir(spark, output, 'training')}/training_set",
    )


def forecast_accuracy_all_levels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_training_day: int = LAST_TRAINING_DAY,
) -> DataFrame:
    """Score the trailing four-week mean as a 28-day forecast at all 12 hierarchy levels, and save per-level errors."""
    output_dir = inputs.resolve_output_dir(spark, output, "accuracy")
    stop_day = last_training_day + HORIZON + 1
    recent_history = inputs.history(
        spark, data_dir, range(stop_day - 2 * HORIZON, stop_day)
    )
    forecast = hierarchy.mean_forecast(recent_history, last_training_day)
    enricher = Enricher(
        inputs.calendar(spark, data_dir), inputs.prices(spark, data_dir)
    )
    history = inputs.history(spark, data_dir, range(1, stop_day))
    scores_df = write_table(
        hierarchy.score_forecast(history, forecast, enricher, last_training_day),
        f"{output_dir}/groups",
    )
    level_errors_df = write_table(
        hierarchy.level_errors(scores_df), f"{output_dir}/levels"
    )
    log.info(
        "revenue-weighted errors: %s",
        {row.level: row.weighted_error for row in level_errors_df.collect()},
    )
    return scores_df
