"""Deterministic weighted random sampling without replacement.

Each candidate gets an exponentially distributed sort key whose rate is its weight, and the smallest keys are selected
(Efraimidis and Spirakis, 2006). This is equivalent to sequential sampling but needs no coordination between tasks.
Randomness comes from a hash of the seed and the candidate, so it is stable across repartitioning and retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    count,
    lit,
    log,
    md5,
    row_number,
    struct,
    substring,
)

from featureloom.functions.columns import (
    ColumnNames,
    all_not_null,
    col,
    cols,
    finite_or_null,
    names,
)
from featureloom.operators.lookup import lookup_join
from featureloom.operators.scans import Sums, with_scans
from featureloom.sources.workspace import checkpoint

# 13 hex digits of a hash are 52 bits, which a double represents exactly.
HEX_DIGITS = 13


def uniform(unit: Column, seed: int | str) -> Column:
    """Return a uniform value in (0, 1) derived from the MD5 of `seed:unit`, reproducible outside Spark."""
    digest = md5(concat(lit(f"{seed}:"), unit.cast("string")))
    return (
        conv(substring(digest, 1, HEX_DIGITS), 16, 10).cast("long") + 0.5
    ) / 16**HEX_DIGITS


def weighted_sample(
    df: DataFrame,
    unit_col: str,
    weight_col: str,
    strata: ColumnNames,
    size: int,
    seed: int | str,
) -> DataFrame:
    """Sample up to `size` values of `unit_col` per stratum, with their `weight`, `draw_no` and `n_candidates`.

    A candidate's weight is the sum of its finite, positive `weight_col` values. Candidates with no such values, or
    with a null unit or stratum, are excluded. `draw_no` starts at 1, and ties go to the smaller unit. For a given
    seed, a larger sample is a superset of a smaller one.
    """
    if isinstance(size, bool) or not isinstance(size, int) or size < 0:
        raise ValueError(
            f"the sample size must be a whole number that is not negative, got {size!r}"
        )
    key = (*names(strata), unit_col)
    valid_df = df.filter(all_not_null(key) & (finite_or_null(weight_col) > 0))
    candidates = valid_df.groupBy(cols(key)).agg(
        F.sum(finite_or_null(weight_col)).alias("weight")
    )
    sort_key = -log(uniform(col(unit_col), seed)) / F.col("weight")
    candidates = checkpoint(
        candidates.withColumns(
            {"_stratum": struct(lit(0), *cols(strata)), "_wait": sort_key}
        )
    )

    sampled_df = _with_sample_ranks(candidates, ("_wait", unit_col), size).filter(
        F.col("draw_no") <= size
    )
    joined_df = lookup_join(
        sampled_df,
        candidates.groupBy("_stratum").agg(count("*").alias("n_candidates")),
        "_stratum",
    )
    return joined_df.select(
        *cols(key), "weight", F.col("draw_no").cast("int"), "n_candidates"
    )


def _with_sample_ranks(
    candidates: DataFrame, order_by: tuple[str, ...], size: int
) -> DataFrame:
    """Rank candidates per stratum. Spark limits small samples before the shuffle; larger ones need a block-wise scan."""
    if size <= int(
        candidates.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold"
        )
    ):
        stratum_window = Window.partitionBy("_stratum").orderBy(cols(order_by))
        return candidates.withColumn("draw_no", row_number().over(stratum_window))
    return with_scans(
        candidates, [Sums(("draw_no",))], order_by, "_stratum", {"draw_no": lit(1)}
    )
