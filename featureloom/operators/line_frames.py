"""Rolling averages and trends computed on the arrays of a packed history.

Results match those of `featureloom.operators.rolling` on the long table. Because each line's values
are already in one date-ordered array, each frame is read directly from it, with no window function
or sort.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zip_with

from featureloom.functions.columns import finite_or_null, snap_to_zero
from featureloom.operators.history import CELLS, History
from featureloom.operators.rolling import check_window

# Sums are unrolled up to about this many terms, keeping the generated code small enough for the JVM to compile.
MAX_TERMS = 16


def with_line_means(
    history: History, windows: Mapping[str, int], **derived_columns: Column
) -> DataFrame:
    """Return `History.to_long` with a per-line rolling mean for each named window.

    A mean is null unless the frame is full and all its values are finite. Partial sums of 1, 2, 4, ...
    values starting at each day are precomputed as arrays, so each frame only adds up a few terms.
    """
    for window in windows.values():
        check_window(window, 1)
    lines, spans = _with_values(history), [1]
    while (span := spans[-1]) * MAX_TERMS < max(windows.values()):
        shifted_sums = F.slice(_sums_column_name(span), span + 1, len(history.days))
        lines = lines.withColumn(
            _sums_column_name(2 * span),
            zip_with(_sums_column_name(span), shifted_sums, lambda x, y: x + y),
        )
        spans.append(2 * span)

    def build_mean(window: int) -> Column:
        terms, remaining = [], window
        for span in reversed(spans):
            while remaining >= span:
                terms.append(
                    f"get({_sums_column_name(span)}, day_index - {remaining - 1})"
                )
                remaining -= span
        return expr(" + ".join(terms)) / window

    long_df = history.with_lines(lines).unpacked(
        **derived_columns, **{name: build_mean(size) for name, size in windows.items()}
    )
    return long_df.drop(*map(_sums_column_name, spans)).withColumns(
        {name: finite_or_null(name) for name in windows}
    )


def with_line_trend(history: History, window: int, output_column: str) -> DataFrame:
    """Return `History.to_long` with each line's rolling least-squares slope over up to `window` values.

    The slope is null on the first day and when the frame contains a non-finite value. Values equidistant
    from the frame's midpoint are subtracted first, which avoids precision loss when sales are large.
    """
    check_window(window, 2)
    values_column = _sums_column_name(1)

    def build_pair_term(k: int | str) -> str:
        diff_sql = f"get({values_column}, day_index - {k}) - get({values_column}, _first + {k})"
        return f"if({k} <= _middle, (_middle - {k}) * ({diff_sql}), 0D)"

    n_pairs = (window + 1) // 2
    if n_pairs <= MAX_TERMS:
        moment_sql = " + ".join(map(build_pair_term, range(n_pairs)))
    else:
        moment_sql = f"aggregate(sequence(0, int(_middle)), 0D, (so_far, k) -> so_far + {build_pair_term('k')})"
    long_df = (
        history.with_lines(_with_values(history))
        .unpacked(_first=expr(f"greatest(day_index - {window - 1}, 0)"))
        .withColumn("_middle", expr("(day_index - _first) / 2"))
        .withColumn(
            output_column,
            expr(
                f"try_divide(3 * ({moment_sql}), _middle * (_middle + 1) * (2 * _middle + 1))"
            ),
        )
    )
    return long_df.drop(values_column, "_first", "_middle").withColumn(
        output_column, snap_to_zero(finite_or_null(output_column))
    )


def _with_values(history: History) -> DataFrame:
    """Add a copy of `cells` cast to double, repartitioning first so that derived arrays are never shuffled."""
    return history.spread().lines.withColumn(
        _sums_column_name(1), col(CELLS).cast("array<double>")
    )


def _sums_column_name(span: int) -> str:
    return f"_sums_of_{span}"
