"""Jobs that save features to a registry and reuse them across runs."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    from_json,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    xxhash64,
)

from featureloom.functions.columns import finite_or_null
from featureloom.jobs import inputs
from featureloom.operators.custom import TableFunction, UserFunction
from featureloom.operators.enrich import PRICE, PRICE_KEY, Enricher, HistoryEnricher
from featureloom.operators.features import (
    DailyTrend,
    Feature,
    GroupAverage,
    RollingAverage,
)
from featureloom.operators.history import (
    ID_COLUMNS,
    LINE,
    RowPositions,
    deduplicate_series,
)
from featureloom.operators.incremental import StoredRollingAverage
from featureloom.operators.keys import buckets_for
from featureloom.operators.lagged import GroupAverageToDate, Previous
from featureloom.operators.lookup import lookup_join
from featureloom.operators.reports import (
    ARRIVAL_ORDER,
    RECORD_KEY,
    REPORT_ID,
    SALES_ORDER,
    current_figures,
    deduplicate_reports,
    original_figures,
    received_before,
)
from featureloom.operators.upsert import ACTION_COLUMN
from featureloom.plans.backfill import backfill
from featureloom.plans.identity import build_identity_table
from featureloom.plans.preview import preview_run
from featureloom.plans.refresh import HISTORY_ROWS_PER_TASK, PublishedSales
from featureloom.plans.retail import RETAIL_FEATURES, run_retail_features
from featureloom.plans.run_times import write_run_log
from featureloom.plans.runner import run_features
from featureloom.registry.cleanup import plan_cleanup
from featureloom.registry.store import LOADED, FeatureRegistry
from featureloom.session import run_concurrently
from featureloom.sources.retail import ParquetSources
from featureloom.sources.tables import read_table, create_small_dataframe
from featureloom.sources.versioned import VersionedTable, partition_by_period
from featureloom.sources.workspace import stage, store

log = logging.getLogger(__name__)

ITEM_AVERAGE = GroupAverage("item_id", "sales")
STORE_AVERAGE = GroupAverage("store_id", "sales")
DEPT_AVERAGE = GroupAverage("dept_id", "sales")
PROMO_SHARE = GroupAverage("store_id", "on_promo")


def retail_features_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day_ratio: float | None = None,
    n_items: int | None = None,
) -> DataFrame:
    """Prepare the sales table, compute and save four features, reload them, and log the timings of both runs."""
    output_dir = inputs.resolve_output_dir(spark, output, "retail")
    run = run_retail_features(
        spark, ParquetSources.in_folder(data_dir), output_dir, day_ratio, n_items
    )
    feature_names = [feature.name for feature in RETAIL_FEATURES]
    return run.loaded.data.select(
        LINE, "id", "item_id", "store_id", "date", "sales", PRICE, *feature_names
    )


def retail_features_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the prepared history and its features, then upsert reports in two batches and refresh the features."""
    published = PublishedSales(
        spark, inputs.resolve_output_dir(spark, output, "published")
    )
    history, calendar, prices = inputs.sources(spark, data_dir)
    if not published.rows.version:
        series = deduplicate_series(history.select("id", "item_id", "store_id"))
        positions = RowPositions(series, HISTORY_ROWS_PER_TASK, order_by="id")
        published.publish(
            HistoryEnricher(series, calendar, prices).to_long(positions.to_long),
            positions.buckets(),
        )
    enricher = Enricher(calendar, prices)
    in_snapshot = received_before(inputs.SNAPSHOT_TIME)
    for batch_filter in (in_snapshot, ~in_snapshot):
        published.refresh(
            inputs.read_raw_reports(spark, data_dir).filter(batch_filter), enricher
        )
    return published.read()


def feature_run_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log end-to-end timings for computing and loading four features, and summarise the values from both runs."""
    output_dir = inputs.resolve_output_dir(spark, output, "run-log")
    rolling = RollingAverage("sales", 1000, SALES_ORDER)
    trend = DailyTrend("store_id", "date", "sales", 30)
    features = [rolling, ITEM_AVERAGE, STORE_AVERAGE, trend]
    reports = inputs.stage_deduplicated_reports(
        spark, data_dir, "item_id", "store_id", "date", "sales", in_buckets=True
    )
    summaries = []

    def collect_stats(df: DataFrame) -> None:
        summaries.extend(
            df.agg(
                *(struct(count(f.name), avg(F.abs(f.name))) for f in features)
            ).first()
        )

    registry = FeatureRegistry(spark, f"{output_dir}/registry")
    runs = [
        run_features(reports, features, registry, REPORT_ID, force=force).delivered(
            collect_stats
        )
        for force in (True, False)
    ]
    _, totals = write_run_log(runs, f"{output_dir}/runs")
    log.info(
        "seconds by method, slowest first: %s",
        {row.method: row.total_time for row in totals.collect()},
    )
    steps = [step for run in runs for step in run.steps]
    return create_small_dataframe(
        spark,
        (
            (step.feature.name, step.method, step.identity.n_rows, *stats)
            for step, stats in zip(steps, summaries)
        ),
        "feature_label string, method string, data_length bigint, n_values bigint, mean_abs double",
    )


def feature_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the identifier and registry key of five features from their parameters and inputs."""
    rolling = [RollingAverage("sales", window, SALES_ORDER) for window in (1000, 28)]
    features = [
        *rolling,
        ITEM_AVERAGE,
        STORE_AVERAGE,
        DailyTrend("store_id", "date", "sales", 30),
    ]
    reports = deduplicate_reports(
        inputs.read_raw_reports(spark, data_dir), "item_id", "store_id", "date", "sales"
    )
    return build_identity_table(reports, features, REPORT_ID)


def feature_save_and_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a row-level feature, reopen the registry, and join the saved values to the reordered rows."""
    registry_dir = inputs.resolve_output_dir(spark, output, "registry")
    feature = RollingAverage("sales", 1000, SALES_ORDER)
    reports = inputs.stage_deduplicated_reports(spark, data_dir, "date", "sales")
    run_features(reports, [feature], FeatureRegistry(spark, registry_dir), REPORT_ID)
    reordered = reports.rows.sortWithinPartitions(xxhash64(REPORT_ID))
    run = run_features(
        reordered, [feature], FeatureRegistry(spark, registry_dir), REPORT_ID
    )
    return run.data.select(
        REPORT_ID, "sales", feature.name, lit(run.step(feature).method).alias("method")
    )


def features_partial_reuse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a feature list and then a superset of it, computing only the features missing from the registry."""
    registry = FeatureRegistry(
        spark, inputs.resolve_output_dir(spark, output, "registry")
    )
    rolling_7, rolling_28 = (
        RollingAverage("sales", window, SALES_ORDER) for window in (7, 28)
    )
    reports = inputs.stage_deduplicated_reports(
        spark, data_dir, "item_id", "store_id", "date", "sales"
    )
    run_features(reports, [ITEM_AVERAGE, rolling_7], registry, REPORT_ID)
    run = run_features(
        reports,
        [ITEM_AVERAGE, STORE_AVERAGE, rolling_7, rolling_28],
        registry,
        REPORT_ID,
    )
    feature_structs = [
        struct(
            lit(step.feature.name).alias("feature_name"),
            col(step.feature.name).alias("value"),
            lit(step.method).alias("method"),
        )
        for step in run.steps
    ]
    return run.data.select(REPORT_ID, inline(array(*feature_structs)))


def features_forced_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a feature three times, forcing a recompute on the second, and report which run saved the current copy."""
    registry_dir = inputs.resolve_output_dir(spark, output, "registry")
    reports = inputs.stage_deduplicated_reports(spark, data_dir, *STORE_AVERAGE.inputs)
    run_no_by_path: dict[str, int] = {}
    results = []
    for run_no, force in enumerate((False, True, False), start=1):
        (step,) = run_features(
            reports,
            [STORE_AVERAGE],
            FeatureRegistry(spark, registry_dir),
            REPORT_ID,
            force=force,
        ).steps
        current_path = FeatureRegistry(spark, registry_dir).location(
            step.identity.identifier
        )
        metadata = {
            "method": lit(step.method),
            "saved_by_run": lit(run_no_by_path.setdefault(current_path, run_no)),
        }
        results.append(
            step.values.select(lit(run_no).alias("run_no"), "*").withColumns(metadata)
        )
    return reduce(DataFrame.unionByName, results)


def registry_cleanup_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save three features and refresh some, then compact the registry and list which copies can be deleted."""
    registry = FeatureRegistry(
        spark, inputs.resolve_output_dir(spark, output, "registry")
    )
    features = [
        GroupAverage(group, "sales") for group in ("item_id", "store_id", "dept_id")
    ]
    reports = inputs.stage_deduplicated_reports(
        spark, data_dir, *(name for feature in features for name in feature.inputs)
    )
    copies = [
        (registry.path_of(step.entry), step.feature.name, run_no, step.values.count())
        for run_no, forced_features in enumerate(
            (features, features[:2], features[:1]), start=1
        )
        for step in run_features(
            reports, forced_features, registry, REPORT_ID, force=True
        ).steps
    ]
    registry.log.compact()
    copies_df = create_small_dataframe(
        spark,
        copies,
        "path string, feature_name string, saved_by_run int, n_groups bigint",
    )
    return copies_df.join(plan_cleanup(registry, min_age="0s"), "path").drop(
        "path", "size_bytes"
    )


def features_recompute_changed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run two features before and after corrections, recomputing only those whose inputs changed."""
    registry = FeatureRegistry(
        spark, inputs.resolve_output_dir(spark, output, "registry")
    )
    features = {"sales_method": ITEM_AVERAGE, "promo_method": PROMO_SHARE}
    columns = ("item_id", "store_id", "sales", "on_promo")
    original, corrected = _stage_correction_snapshots(spark, data_dir, columns)
    run_features(original, list(features.values()), registry, RECORD_KEY)
    run = run_features(corrected, list(features.values()), registry, RECORD_KEY)
    methods = {
        name: lit(run.step(feature).method) for name, feature in features.items()
    }
    return run.data.drop(*columns).withColumns(methods)


def features_run_preview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dry-run an extended feature list after corrections, showing what would be computed and which inputs changed."""
    registry = FeatureRegistry(
        spark, inputs.resolve_output_dir(spark, output, "registry")
    )
    columns = ("item_id", "store_id", "dept_id", "sales", "on_promo")
    original, corrected = _stage_correction_snapshots(spark, data_dir, columns)
    run_features(original, [ITEM_AVERAGE, PROMO_SHARE], registry, RECORD_KEY)
    return preview_run(
        corrected, [ITEM_AVERAGE, PROMO_SHARE, DEPT_AVERAGE], registry, RECORD_KEY
    )


def _stage_correction_snapshots(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> list[DataFrame]:
    raw_reports = inputs.read_raw_reports(spark, data_dir)
    snapshots = [
        selector(raw_reports, *columns).drop(*ARRIVAL_ORDER)
        for selector in (original_figures, current_figures)
    ]
    return run_concurrently(
        spark, [partial(stage, snapshot, "figures") for snapshot in snapshots]
    )


def features_incremental_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each series' 28-row rolling average as of the snapshot, then update it incrementally with later reports."""
    table = VersionedTable(
        spark,
        inputs.resolve_output_dir(spark, output, "rolling"),
        partition_by_period("date", "quarter"),
    )
    feature = RollingAverage("sales", 28, order_by="date", partition_by="id")
    raw_reports = inputs.read_raw_reports(spark, data_dir).select(
        *RECORD_KEY, *ARRIVAL_ORDER, "sales"
    )
    in_snapshot = received_before(inputs.SNAPSHOT_TIME)
    stored_avg = StoredRollingAverage(table, feature, newest_by=ARRIVAL_ORDER)
    if not table.version:
        stored_avg.load(current_figures(raw_reports.filter(in_snapshot), "sales"))
    return stored_avg.update(raw_reports.filter(~in_snapshot)).select(
        *RECORD_KEY, feature.name, ACTION_COLUMN
    )


def chained_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a feature list in which a store average and a rolling average both depend on the item average."""
    registry = FeatureRegistry(
        spark, inputs.resolve_output_dir(spark, output, "registry")
    )
    derived = [
        GroupAverage("store_id", ITEM_AVERAGE.name),
        RollingAverage(ITEM_AVERAGE.name, 7, SALES_ORDER),
    ]
    columns = ("item_id", "store_id", "date", "sales")
    run = run_features(
        inputs.stage_deduplicated_reports(spark, data_dir, *columns),
        [ITEM_AVERAGE, *derived],
        registry,
        REPORT_ID,
    )
    return run.data.drop(*columns)


def previous_day_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add three lagged features to the latest reports, using only earlier days to avoid target leakage."""
    registry = FeatureRegistry(
        spark, inputs.resolve_output_dir(spark, output, "registry")
    )
    raw_reports = inputs.read_raw_reports(spark, data_dir)
    latest_reports = current_figures(
        raw_reports, "item_id", "store_id", "sales", by_series=True
    ).drop(*ARRIVAL_ORDER)
    bucketed_reports = store(
        latest_reports, "figures", buckets_for(raw_reports, "id"), sort_by=RECORD_KEY
    )
    features = [
        Previous(RollingAverage("sales", 7, order_by="date", partition_by="id")),
        Previous(GroupAverageToDate("item_id", "date", "sales")),
        Previous(DailyTrend("store_id", "date", "sales", 30)),
    ]
    return run_features(bucketed_reports, features, registry, RECORD_KEY).data.drop(
        "item_id", "store_id"
    )


def features_shared_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save two overlapping feature lists concurrently, then load every feature in a third run."""
    registry_dir = inputs.resolve_output_dir(spark, output, "registry")
    columns = ("item_id", "store_id", "dept_id", "sales")
    reports = inputs.stage_deduplicated_reports(spark, data_dir, *columns)
    feature_lists = ([ITEM_AVERAGE, STORE_AVERAGE], [STORE_AVERAGE, DEPT_AVERAGE])
    tasks = [
        partial(
            run_features,
            reports,
            features,
            FeatureRegistry(spark, registry_dir),
            REPORT_ID,
            force=True,
        )
        for features in feature_lists
    ]
    run_concurrently(spark, tasks)
    run = run_features(
        reports,
        [ITEM_AVERAGE, STORE_AVERAGE, DEPT_AVERAGE],
        FeatureRegistry(spark, registry_dir),
        REPORT_ID,
    )
    return run.data.drop(*columns).withColumn("n_loaded", lit(run.count(LOADED)))


def defined_features_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the built-in features listed in `feature_definitions` over the reports, and summarise each."""
    registry = FeatureRegistry(
        spark, inputs.resolve_output_dir(spark, output, "registry")
    )
    value_columns = ("sales", "revenue")
    reports = deduplicate_reports(
        inputs.read_raw_reports(spark, data_dir), "date", *ID_COLUMNS, *value_columns
    )
    definitions = read_table(spark, data_dir, "feature_definitions")
    return backfill(
        definitions, reports, registry, value_columns, ID_COLUMNS, "date", SALES_ORDER
    )


@dataclass(frozen=True)
class RelativePrice(Feature):
    """Ratio of a store's price for an item to the item's mean price across all stores in the same week."""

    price: str = "sell_price"

    name = "relative_price"
    version = 1
    grain = PRICE_KEY
    row_level = True

    @property
    def inputs(self) -> tuple[str, ...]:
        return *self.grain, self.price

    def calculate(self, df: DataFrame) -> DataFrame:
        join_keys = ("item_id", "wm_yr_wk")
        mean_prices = df.groupBy(*join_keys).agg(
            avg(finite_or_null(self.price)).alias("mean_price")
        )
        ratio = try_divide(finite_or_null(self.price), "mean_price")
        return lookup_join(df, mean_prices, join_keys).select(
            *self.grain, ratio.alias(self.name)
        )


def custom_feature_process(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a user-defined feature twice: it is identified, saved and loaded like the built-in ones."""
    registry = FeatureRegistry(
        spark, inputs.resolve_output_dir(spark, output, "registry")
    )
    prices = store(inputs.prices(spark, data_dir).distinct(), "prices")
    feature = RelativePrice()
    run_features(prices, [feature], registry, PRICE_KEY)
    run = run_features(prices, [feature], registry, PRICE_KEY)
    return run.data.drop("sell_price").withColumn(
        "method", lit(run.step(feature).method)
    )


def _weight_by_recency(figures: DataFrame, weights: list[float]) -> GroupedData:
    """Add weighted sales as `product` and group by series. Weights apply newest date first and cycle if exhausted."""
    recency_rank = row_number().over(Window.partitionBy("id").orderBy(desc("date"))) - 1
    weight = from_json(lit(json.dumps(weights)), "array<double>")[
        recency_rank % len(weights)
    ]
    return figures.withColumn("product", weight * col("sales")).groupBy("id")


def _weighted_total(figures: DataFrame, weights: list[float]) -> DataFrame:
    return _weight_by_recency(figures, weights).sum("product")


def _weighted_peak(figures: DataFrame, weights: list[float]) -> DataFrame:
    return _weight_by_recency(figures, weights).max("product")


def custom_feature_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a user-defined feature five times with varying weights and versions, computing only new definitions."""
    registry_dir = inputs.resolve_output_dir(spark, output, "registry")
    latest_reports = store(
        current_figures(inputs.read_raw_reports(spark, data_dir), "sales").drop(
            *ARRIVAL_ORDER
        ),
        "figures",
    )
    uniform_weights = [1.0] * 2000
    boosted_weights = [*uniform_weights[:9], 100.0, *uniform_weights[10:]]
    baseline = (_weighted_total, 1, {"weights": uniform_weights})
    boosted_params = {"weights": boosted_weights}
    definitions = [
        baseline,
        baseline,
        (_weighted_total, 1, boosted_params),
        (_weighted_peak, 2, boosted_params),
        baseline,
    ]
    results = []
    for run_no, definition in enumerate(definitions, start=1):
        feature = TableFunction(
            "weighted_sales", "id", ("date", "sales"), UserFunction(*definition)
        )
        (step,) = run_features(
            latest_reports, [feature], FeatureRegistry(spark, registry_dir), RECORD_KEY
        ).steps
        results.append(
            step.values.select(
                lit(run_no).alias("run_no"), "*", lit(step.method).alias("method")
            )
        )
    return reduce(DataFrame.unionByName, results)
