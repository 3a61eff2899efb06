"""Forecast every series 28 days ahead using a linear model of its level, multiplied by each day's factor."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import nan, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    count,
    datediff,
    expr,
    greatest,
    lit,
    when,
)

from featureloom.functions.columns import col, finite_or_null, total
from featureloom.models.demand import (
    HORIZON,
    WEEKS_PER_PERIOD,
    Demand,
    DayFactors,
    combined_day_factor,
)
from featureloom.models.signals import (
    BASE_LEVEL,
    IS_PERIOD_END,
    GroupLift,
    GroupTrend,
    Level,
    Signal,
)
from featureloom.operators.history import LINE
from featureloom.operators.lookup import Lookup, lookup_join
from featureloom.operators.packed import ARRAY_INDEX, PackedLookup, pack_into_arrays
from featureloom.plans.runner import FeatureRun, run_features
from featureloom.registry.store import FeatureRegistry
from featureloom.session import run_concurrently
from featureloom.sources import filesystem
from featureloom.sources.workspace import stage

DEFAULT_SIGNALS = (
    Level(1),
    BASE_LEVEL,
    Level(8),
    Level(52),
    GroupLift("item_id", 8),
    GroupTrend("store_id", 8),
)

FORECAST_DECIMALS = 6

_SIGNAL_CLASSES = {signal.__name__: signal for signal in (Level, GroupLift, GroupTrend)}


@dataclass(frozen=True)
class Evidence:
    """Least-squares sufficient statistics for a set of examples. Their size depends only on the number of signals."""

    gram: np.ndarray
    moments: np.ndarray
    squares: float
    n_days: int

    def fit(self, indices: Sequence[int]) -> np.ndarray:
        """Return the weights that minimise the squared daily error, using only the signals at `indices`."""
        indices = list(indices)
        weights = np.zeros(len(self.moments))
        weights[indices] = np.linalg.lstsq(
            self.gram[np.ix_(indices, indices)], self.moments[indices], rcond=1e-10
        )[0]
        return weights

    def rmse(self, weights: np.ndarray) -> float:
        """Return the root mean squared daily error for the given weights."""
        squared_error = (
            self.squares - 2 * weights @ self.moments + weights @ self.gram @ weights
        )
        return sqrt(max(squared_error, 0) / self.n_days) if self.n_days else nan


def compute_sufficient_statistics(
    weekly_df: DataFrame, signals: Sequence[Signal], held_out: Column
) -> tuple[Evidence, Evidence]:
    """Compute sufficient statistics for the training and holdout examples in a single aggregation."""
    n_signals = len(signals)
    predictors = (
        signal.predictor.alias(f"x{index}") for index, signal in enumerate(signals)
    )
    examples_df = weekly_df.filter(f"{IS_PERIOD_END} AND weeks_left > 0")
    examples_df = examples_df.select(
        held_out.alias("held_out"), "n", "ss", "sy", "yy", *predictors
    )
    upper_indices = np.triu_indices(n_signals)
    stats_df = examples_df.groupBy("held_out").agg(
        expr(
            f"array({', '.join(f'sum(ss * x{i} * x{j})' for i, j in zip(*upper_indices))})"
        ).alias("gram"),
        expr(f"array({', '.join(f'sum(sy * x{i})' for i in range(n_signals))})").alias(
            "moments"
        ),
        total("yy").alias("squares"),
        total("n").alias("n_days"),
    )
    rows_by_split = {row.held_out: row for row in stats_df.collect()}

    def build_statistics(row: Row | None) -> Evidence:
        gram = np.zeros((n_signals, n_signals))
        if row is None:
            return Evidence(gram, np.zeros(n_signals), 0.0, 0)
        gram[upper_indices] = gram.T[upper_indices] = row.gram
        return Evidence(gram, np.array(row.moments), row.squares, row.n_days)

    return build_statistics(rows_by_split.get(False)), build_statistics(
        rows_by_split.get(True)
    )


def get_or_compute_signals(
    demand: Demand, signals: Sequence[Signal], registry: FeatureRegistry
) -> FeatureRun:
    """Compute or load signals, together with the base level that group signals scale.

    Each saved table is bucketed by series once, so any number of runs can join it without shuffling the weekly table.
    """
    run = run_features(
        demand.weeks,
        list(dict.fromkeys([BASE_LEVEL, *signals])),
        registry,
        (LINE, "date"),
    )
    uncached = {
        step.entry.filename: step.lookup
        for step in run.steps
        if step.entry.filename not in demand.laid_out
    }
    lookups = run_concurrently(
        registry.spark,
        [partial(_by_line, demand, saved) for saved in uncached.values()],
    )
    demand.laid_out.update(zip(uncached, lookups, strict=True))
    return replace(
        run,
        steps=tuple(
            replace(step, lookup=demand.laid_out[step.entry.filename])
            for step in run.steps
        ),
    )


def _by_line(demand: Demand, saved: Lookup) -> Lookup:
    """Pack period-end series or group signals into per-series arrays, with the latest period first."""
    if saved.keys[1:] != ("date",):
        return saved
    join_key = saved.keys[0]
    buckets = demand.weeks.buckets
    indexed_df = saved.table.withColumn(
        ARRAY_INDEX, (datediff(lit(demand.last_date), "date") / HORIZON).cast("int")
    )
    packed_df = pack_into_arrays(
        indexed_df.drop("date").repartition(buckets.count, col(join_key)),
        join_key,
        demand.n_periods,
    )
    if join_key != LINE:
        group_lookup = Lookup(
            packed_df, (join_key,), saved.size_bytes, n_buckets=buckets.count
        )
        packed_df = group_lookup.attach(demand.lines.select(LINE, col(join_key))).drop(
            join_key
        )
    period_index = when(
        expr(IS_PERIOD_END), expr(f"int(weeks_left div {WEEKS_PER_PERIOD})")
    )
    return PackedLookup(
        stage(packed_df, "signals", buckets),
        (LINE,),
        saved.size_bytes,
        place=period_index,
    )


@dataclass(frozen=True)
class ForecastModel:
    """A fitted forecast model, consisting of day factors (`shape`) and a weight for each signal."""

    shape: DayFactors
    weights: dict[Signal, float]

    @classmethod
    def train(cls, demand: Demand, signals: FeatureRun) -> ForecastModel:
        """Fit the model on every training period of every series."""
        features = [step.feature for step in signals.steps]
        training_stats, _ = compute_sufficient_statistics(
            signals.data, features, held_out=lit(False)
        )
        return cls(
            demand.shape,
            dict(zip(features, training_stats.fit(range(len(features))).tolist())),
        )

    def forecast(self, demand: Demand, signals: FeatureRun) -> DataFrame:
        """Return `actual`, `forecast` and `baseline` for each series and day in period 0.

        The baseline is the series' mean sales in the previous period.
        """
        level = sum(
            signal.predictor * weight for signal, weight in self.weights.items()
        )
        levels_df = signals.data.filter("weeks_left = 0").select(
            LINE, finite_or_null(level).alias("level")
        )
        previous_period_df = demand.days.filter("period = -1").select(LINE, "sales")
        per_series = levels_df.unionByName(
            previous_period_df, allowMissingColumns=True
        ).groupBy(LINE)
        per_series = per_series.agg(
            F.max("level").alias("level"), avg("sales").alias("baseline")
        )
        expected_sales = greatest("level", lit(0.0)) * combined_day_factor(self.shape)
        return lookup_join(demand.days.filter("period = 0"), per_series, LINE).select(
            LINE,
            "date",
            F.col("sales").alias("actual"),
            bround(expected_sales, FORECAST_DECIMALS).alias("forecast"),
            coalesce("baseline", lit(0.0)).alias("baseline"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        signals = [
            {
                "class": type(signal).__name__,
                "parameters": signal.parameters,
                "weight": weight,
            }
            for signal, weight in self.weights.items()
        ]
        filesystem.publish_text(
            spark, path, json.dumps({"shape": self.shape, "signals": signals}, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForecastModel:
        """Load a model written by `save`."""
        saved = json.loads(filesystem.read_text(spark, path))
        day_factors = {
            attribute: {int(value): factors[value] for value in factors}
            for attribute, factors in saved["shape"].items()
        }
        return cls(
            day_factors,
            {
                _SIGNAL_CLASSES[s["class"]](**s["parameters"]): s["weight"]
                for s in saved["signals"]
            },
        )


def forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the forecast and of the baseline, over days with a non-null `actual`."""
    rmse_exprs = [
        expr(f"sqrt(avg(pow(actual - {name}, 2))) AS rmse_{name}")
        for name in ("forecast", "baseline")
    ]
    return forecasts_df.agg(count("actual").alias("n_days"), *rmse_exprs)
