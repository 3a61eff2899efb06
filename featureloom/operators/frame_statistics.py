"""Window frame statistics, each defined by an aggregation state that scans merge and a result derived from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, sqrt, try_divide, var_pop, when

from featureloom.functions.columns import cols, finite_or_null
from featureloom.operators.scans import Extremes, Moments, Scan, Sums

STATISTICS = ("avg", "sum", "count", "min", "max", "std")


def check_statistic(statistic: str) -> None:
    """Raise ValueError if `statistic` is not in `STATISTICS`."""
    if statistic not in STATISTICS:
        raise ValueError(
            f"the statistic must be one of {STATISTICS}, got {statistic!r}"
        )


@dataclass(frozen=True)
class FrameStatistic:
    """A scan, its per-row and aggregate state expressions, and the result expression over a frame's merged state."""

    scan: Scan
    of_row: dict[str, Column]
    of_rows: dict[str, Column]
    result: Column


def frame_statistic(statistic: str, column: str) -> FrameStatistic:
    """Build one of the `STATISTICS` over a column's finite values. Statistics that share a state have equal scans.

    Only `count` is non-null for an empty frame. `std` is the sample standard deviation and needs at least two values.
    """
    value = finite_or_null(column)
    indicator = value.isNotNull().cast("long")
    count = F.count(value)
    min_value = F.min(value)
    max_value = F.max(value)

    def build_state(scan_cls: type[Scan], **components: tuple[Column, Column]) -> tuple:
        states = {
            f"_{component}_{column}": exprs for component, exprs in components.items()
        }
        row_state, agg_state = (
            dict(zip(states, exprs, strict=True))
            for exprs in zip(*states.values(), strict=True)
        )
        return (scan_cls(tuple(states)), row_state, agg_state), cols(states)

    if statistic in ("min", "max"):
        state, (frame_min, frame_max) = build_state(
            Extremes, min=(value, min_value), max=(value, max_value)
        )
        return FrameStatistic(*state, frame_min if statistic == "min" else frame_max)
    if statistic == "std":
        # Special-case identical values: rounding error in their mean would otherwise give a non-zero variance.
        mean = when(min_value == max_value, min_value).otherwise(avg(value))
        sum_squares_agg = when(min_value < max_value, var_pop(value) * count).otherwise(
            0.0
        )
        state, (n, _, sum_squares) = build_state(
            Moments,
            n=(indicator, count),
            mean=(value, mean),
            squares=(lit(0.0), sum_squares_agg),
        )
        return FrameStatistic(*state, when(n > 1, sqrt(sum_squares / (n - 1))))
    state, (total, n) = build_state(
        Sums, sum=(value, F.sum(value)), count=(indicator, count)
    )
    return FrameStatistic(
        *state,
        {"avg": try_divide(total, n), "sum": when(n > 0, total), "count": n}[statistic],
    )
