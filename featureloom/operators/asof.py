"""As-of join that matches each row to the version of its key in effect at the row's timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, last, lit, struct

from featureloom.functions.columns import ColumnNames, all_not_null, col, cols, names
from featureloom.operators.lookup import left_join
from featureloom.operators.ordering import BLOCK, in_blocks
from featureloom.sources.workspace import checkpoint


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    key: ColumnNames,
    time_col: str,
    version_order: ColumnNames,
    inclusive: bool = True,
) -> DataFrame:
    """Join each row to the latest version visible at `time_col`, and add the visible version count as `n_versions`.

    The first column of `version_order` is the version timestamp; the others break ties. A version with
    the same timestamp as the row is visible only if `inclusive`. Rows and versions are merged into one
    timeline per key, so the work is linear even when both inputs are heavily skewed towards one key.
    """
    key, version_order = names(key), names(version_order)
    version_columns = [
        *version_order,
        *(name for name in versions.columns if name not in key + version_order),
    ]

    def to_events(
        source_df: DataFrame,
        event_time_col: str,
        side: int,
        columns: list[str],
        name: str,
    ) -> DataFrame:
        payload = struct(*cols(columns)).alias(name)
        return source_df.select(
            *cols(key),
            col(event_time_col).alias("_time"),
            lit(side).alias("_side"),
            payload,
        )

    version_events = to_events(
        versions.filter(all_not_null(key)),
        version_order[0],
        0,
        version_columns,
        "_version",
    )
    row_events = to_events(df, time_col, 1 if inclusive else -1, df.columns, "_row")
    timeline = checkpoint(
        version_events.unionByName(row_events, allowMissingColumns=True)
    )
    blocks = in_blocks(timeline, key, ("_time", "_side", "_version", "_row"))

    cumulative = blocks.window.rowsBetween(Window.unboundedPreceding, 0)
    n_versions = count("_version").over(cumulative)
    current = last("_version", ignorenulls=True).over(cumulative)
    matched = blocks.rows.withColumns({"n_versions": n_versions, "_current": current})
    if blocks.is_split:
        matched = left_join(
            matched, _block_carryover(blocks.rows, key), (BLOCK, *key), "broadcast"
        ).withColumns(
            {
                "n_versions": F.col("n_versions") + coalesce("_n_before", lit(0)),
                "_current": coalesce("_current", "_current_before"),
            }
        )
    return matched.filter("_side != 0").select("_row.*", "_current.*", "n_versions")


def _block_carryover(timeline: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the version count and latest version carried over from earlier blocks.

    Only a block's first key can appear in earlier blocks, so there is at most one row per block.
    """
    per_block = timeline.groupBy(BLOCK, *cols(key)).agg(
        count("_version").alias("_n"), F.max("_version").alias("_last")
    )
    preceding_blocks = (
        Window.partitionBy(cols(key))
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return per_block.select(
        BLOCK,
        *cols(key),
        F.sum("_n").over(preceding_blocks).alias("_n_before"),
        F.max("_last").over(preceding_blocks).alias("_current_before"),
    ).filter("_n_before > 0")
