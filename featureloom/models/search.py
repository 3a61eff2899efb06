"""Feature selection over window sizes and groupings to find signals that improve the forecast."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from featureloom.models.demand import WEEKS_PER_PERIOD, Demand
from featureloom.models.forecast import (
    compute_sufficient_statistics,
    get_or_compute_signals,
)
from featureloom.models.signals import BASE_LEVEL, GroupLift, GroupTrend, Level, Signal
from featureloom.registry.store import FeatureRegistry
from featureloom.sources.tables import create_small_dataframe

DEFAULT_CANDIDATES = (
    Level(1),
    Level(16),
    GroupLift("item_id", 8),
    GroupTrend("store_id", 8),
)

_TRIAL_SCHEMA = "step int, feature_name string, method string, rmse double, gain double, selected boolean"


def search_signals(
    demand: Demand,
    registry: FeatureRegistry,
    candidates: Sequence[Signal] = DEFAULT_CANDIDATES,
    held_out_periods: int = 13,
    min_gain: float = 1e-4,
) -> DataFrame:
    """Run greedy forward selection and return one row per step and evaluated candidate.

    Each step adds every candidate in turn to the current model, fits it on the older periods, and
    measures its daily `rmse` on the most recent, held-out ones. `gain` is the relative reduction in RMSE.
    The best candidate is `selected` if its gain is at least `min_gain`, and its neighbours become candidates
    too, with windows up to the length of the history. The search stops when no candidate reaches `min_gain`.
    Signals already computed on the same data, in this search or an earlier one, are reused from the registry.
    """
    is_holdout = col("weeks_left") <= held_out_periods * WEEKS_PER_PERIOD
    selected: list[Signal] = [BASE_LEVEL]
    trials = []
    for step in count(1):
        signals = list(dict.fromkeys([*selected, *candidates]))
        selected_indices, candidates = range(len(selected)), signals[len(selected) :]
        if not candidates:
            break
        run = get_or_compute_signals(demand, signals, registry)
        train, holdout = compute_sufficient_statistics(run.data, signals, is_holdout)
        current_rmse = holdout.rmse(train.fit(selected_indices))
        errors = {
            signal: holdout.rmse(train.fit([*selected_indices, signals.index(signal)]))
            for signal in candidates
        }
        gains = {
            signal: 1 - error / current_rmse if current_rmse > 0 else 0.0
            for signal, error in errors.items()
        }
        best = max(candidates, key=gains.get)
        accepted = best if gains[best] >= min_gain else None
        trials += [
            (step, s.name, run.step(s).method, errors[s], gains[s], s == accepted)
            for s in candidates
        ]
        if accepted is None:
            break
        selected.append(accepted)
        candidates = [*candidates, *accepted.neighbours(demand.n_weeks)]
    return create_small_dataframe(registry.spark, trials, _TRIAL_SCHEMA)
