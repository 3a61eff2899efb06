"""Property checks for models that have no fixed expected output."""

import shutil
from datetime import date, timedelta
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from featureloom import History, run_features
from featureloom.jobs import inputs, modelling
from featureloom.jobs.shared_sql import LONG_SALES, REPORTS
from featureloom.models.clusters import k_means
from featureloom.models.demand import Demand
from featureloom.models.effects import two_way_effects
from featureloom.models.errors import NotConvergedError
from featureloom.models.forecast import (
    DEFAULT_SIGNALS,
    ForecastModel,
    get_or_compute_signals,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_table,
    connect_duckdb,
    get_physical_plan,
)

HOLDOUT_SQL = (
    f"SELECT line_no, date, sales AS actual FROM {LONG_SALES} WHERE day > 1885"
)


def assert_effects_leave_no_residual(effects_df):
    pairs = effects_df.toArrow().to_pandas()
    pairs["residual"] = pairs.n_values * (
        pairs.mean_sales - pairs.item_effect - pairs.store_effect
    )
    for factor in ("item", "store"):
        groups = pairs.groupby(f"{factor}_id")
        assert (groups.residual.sum() / groups.n_values.sum()).abs().max() < 0.001
        assert groups[f"{factor}_effect"].nunique().max() == 1
    assert abs(np.average(pairs.store_effect, weights=pairs.n_values)) < 0.001


@pytest.fixture
def chain(table):
    """Stores chained by one shared item each (the worst case for alternating means), plus an isolated store."""
    rows = [
        (f"i{n}", f"s{n + offset}", 5 * offset + n % 3)
        for n in range(12)
        for offset in (0, 1)
    ]
    return table(
        "item_id string, store_id string, sales int",
        [*rows, ("alone", "alone", 7), (None, "s1", 99)],
    )


def test_item_and_store_effects(spark, medium_dir):
    effects_df = modelling.item_store_effects(spark, medium_dir)
    assert_effects_leave_no_residual(effects_df)
    expected_sql = f"""SELECT item_id, store_id, count(*) AS n_values, avg(sales) AS mean_sales FROM {REPORTS}
                WHERE item_id IS NOT NULL AND store_id IS NOT NULL AND sales IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        effects_df.drop("item_effect", "store_effect"), expected_sql, medium_dir
    )


def test_effects_converge_when_stores_share_few_items(chain):
    assert_effects_leave_no_residual(two_way_effects(chain, "sales", max_steps=14))


def test_effects_raise_when_not_converged(chain):
    with pytest.raises(NotConvergedError):
        two_way_effects(chain, "sales", max_steps=2)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_clusters_converge_and_beat_weekend_split_baseline(spark, request, folder):
    folder = request.getfixturevalue(folder)
    units = connect_duckdb(folder).sql(
        f"PIVOT (SELECT line_no, (day - 1) % 7 AS weekday, sales FROM {LONG_SALES} WHERE sales > 0)"
        " ON weekday IN (0, 1, 2, 3, 4, 5, 6) USING sum(sales) ORDER BY line_no"
    )
    units = units.df().set_index("line_no").fillna(0)
    profiles = units.div(units.sum(axis=1), axis=0).to_numpy(float)
    result = (
        modelling.series_clusters(spark, folder)
        .orderBy("line_no")
        .toArrow()
        .to_pandas()
    )

    def compute_distances(labels):
        centroids = [
            profiles[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        return np.stack(
            [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids],
            axis=1,
        )

    assert list(result.line_no) == list(units.index) and set(result.cluster) == {
        0,
        1,
        2,
        3,
    }
    np.testing.assert_allclose(result.weekend_share, profiles[:, :2].sum(axis=1))
    centroid_distances = compute_distances(result.cluster)
    np.testing.assert_allclose(
        result.distance, centroid_distances[result.index, result.cluster], atol=1e-12
    )
    assert np.mean(result.distance <= centroid_distances.min(axis=1) + 1e-12) >= 0.98
    baseline_labels = np.unique(result.weekend_share > 2 / 7, return_inverse=True)[1]
    assert (result.distance**2).sum() <= (
        compute_distances(baseline_labels)[result.index, baseline_labels] ** 2
    ).sum()


@pytest.mark.parametrize(
    ("values", "n_clusters"),
    [([0.1] * 7, 1), ([0.1, 0.7] * 3, 2), ([0] * 200 + [1, 2, 9], 4)],
)
def test_k_means_creates_one_cluster_per_distinct_point(table, values, n_clusters):
    points_df = table("point array<double>", [([value],) for value in values])
    result = k_means(points_df, "point", 1, 4, lit(0)).distinct().collect()
    assert sorted(row.cluster for row in result) == list(range(n_clusters))


def copy_with_modified_cells(data_dir, target_dir, transforms):
    """Copy a data directory and modify its sales. `transforms` maps day numbers to functions of (row index, value)."""
    copied_dir = shutil.copytree(data_dir, target_dir, copy_function=shutil.copyfile)
    wide_table = pq.read_table(copied_dir / "sales_wide.parquet")
    for day, transform in transforms.items():
        name = f"d_{day}"
        values = pa.array(
            starmap(transform, enumerate(wide_table[name].to_pylist())), pa.int64()
        )
        wide_table = wide_table.set_column(
            wide_table.column_names.index(name), name, values
        )
    pq.write_table(wide_table, copied_dir / "sales_wide.parquet")
    return str(copied_dir)


@pytest.mark.parametrize("typing_error", [False, True])
def test_forecast_beats_four_week_mean_baseline_on_holdout(
    spark, medium_dir, tmp_path, caplog, typing_error
):
    if typing_error:
        spike = {1700: lambda row_index, value: 10**15 if row_index == 3 else value}
        medium_dir = copy_with_modified_cells(medium_dir, tmp_path / "altered", spike)
    result = modelling.forecast_28_days(
        spark, medium_dir, str(tmp_path), spike_factor=20 if typing_error else None
    )
    assert ("1 training figures were clipped" in caplog.text) == typing_error
    assert_matches_sql(result.drop("forecast"), HOLDOUT_SQL, medium_dir)
    connection = connect_duckdb(medium_dir).register("forecasts", result.toArrow())
    model_rmse, baseline_rmse = connection.sql(
        f"""SELECT sqrt(avg((actual - forecast) ** 2)), sqrt(avg((actual - coalesce(recent, 0)) ** 2)) FROM forecasts
            JOIN (SELECT line_no, avg(sales) AS recent FROM {LONG_SALES} WHERE day BETWEEN 1858 AND 1885 GROUP BY ALL)
            USING (line_no)"""
    ).fetchall()[0]
    assert model_rmse < 0.97 * baseline_rmse
    metrics = spark.read.parquet(str(tmp_path / "errors")).first()
    assert (metrics.rmse_forecast, metrics.rmse_baseline) == pytest.approx(
        (model_rmse, baseline_rmse)
    )
    assert set(ForecastModel.load(spark, str(tmp_path / "model.json")).weights) == set(
        DEFAULT_SIGNALS
    )


def test_training_does_not_clip_bulk_orders(spark, odd_dir, table):
    orders = [900 if day % 7 == 0 else 0 for day in range(28)]
    series_df = table(
        "line_no long, item_id string, store_id string, cells array<long>",
        [(1, "tea", "north", orders)],
    )
    _, calendar_df, prices_df = inputs.sources(spark, odd_dir)
    demand = Demand.of(
        History(series_df, tuple(range(1, 29))),
        calendar_df,
        prices_df,
        last_training_day=28,
    )
    assert [week.units for week in demand.weeks.rows.collect()] == [900] * 4
    assert (demand.n_weeks, demand.n_clipped) == (4, 0)


@pytest.fixture
def patchy_demand(table, as_if_large):
    """Three series with a date gap, null sales, a null item ID, and discounted or missing prices."""
    days = (*range(1, 30), *range(70, 150))
    rows = [
        (
            line_no,
            item,
            "north",
            [None if day % 13 == line_no else day * line_no % 9 for day in days],
        )
        for line_no, item in enumerate(["tea", "tea", None], start=1)
    ]
    series_df = table(
        "line_no long, item_id string, store_id string, cells array<long>", rows
    )
    calendar_rows = [
        (date(2011, 1, 28) + timedelta(day), day // 7, None) for day in days
    ]
    price_rows = [
        ("tea", "north", week, 1.0 if week % 4 == 0 else 2.0) for week in range(20)
    ]
    calendar_df = table("date date, wm_yr_wk long, event_name string", calendar_rows)
    prices_df = table(
        "item_id string, store_id string, wm_yr_wk long, sell_price double", price_rows
    )
    return Demand.of(
        History(series_df, days), calendar_df, prices_df, last_training_day=139
    )


def test_signals_are_materialized_once_and_joined_without_shuffle(
    patchy_demand, registry
):
    first, second = (
        get_or_compute_signals(patchy_demand, DEFAULT_SIGNALS, registry)
        for _ in range(2)
    )
    assert "Exchange" not in get_physical_plan(second.data)
    assert set(second.data.inputFiles()) == set(first.data.inputFiles())
    expected = run_features(
        patchy_demand.weeks,
        [step.feature for step in second.steps],
        registry,
        ("line_no", "date"),
    )
    assert_same_table(second.data.toArrow(), expected.data.toArrow())


def test_daily_rows_include_period_mean_and_price_cut_without_sort_or_materialization(
    patchy_demand,
):
    plan = get_physical_plan(patchy_demand.days)
    assert "Generate posexplode(cells" in plan and "Sort" not in plan
    days = patchy_demand.days.toArrow().to_pandas()
    np.testing.assert_allclose(
        days.period_mean, days.groupby(["line_no", "period"]).units.transform("mean")
    )
    cuts = {
        ((day.date - date(2011, 1, 28)).days // 7, day.price_cut)
        for day in days.itertuples()
        if day.price_cut
    }
    # Week 4 also has the low price, but it is the only week in its period, so it is not a price cut.
    assert cuts == {(0, 7), (12, 7), (16, 7)}


def test_forecasts_are_valid_for_edge_cases_and_have_no_holdout_leakage(
    spark, odd_dir, tmp_path
):
    result = modelling.forecast_28_days(spark, odd_dir)
    assert_matches_sql(result.drop("forecast"), HOLDOUT_SQL, odd_dir)
    assert result.where(
        "(forecast >= 0 AND forecast < double('inf')) IS NOT TRUE"
    ).isEmpty()

    modified_dir = copy_with_modified_cells(
        odd_dir, tmp_path / "altered", dict.fromkeys(range(1886, 1914), lambda *_: 777)
    )
    modified_result = modelling.forecast_28_days(spark, modified_dir)
    assert_same_table(
        modified_result.drop("actual").toArrow(), result.drop("actual").toArrow()
    )


def test_feature_search_reduces_rmse_each_step_and_reuses_features(
    spark, small_dir, tmp_path
):
    trials = (
        modelling.feature_search(spark, small_dir, str(tmp_path))
        .orderBy("step")
        .collect()
    )
    rmse_values = [trial.rmse for trial in trials if trial.selected]
    assert len(rmse_values) > 1 and rmse_values == sorted(rmse_values, reverse=True)
    assert all(trial.gain < 1e-4 for trial in trials if trial.step == trials[-1].step)
    seen_features = set()
    for trial in trials:
        assert trial.method == (
            "loaded" if trial.feature_name in seen_features else "calculated"
        )
        seen_features.add(trial.feature_name)
    rerun_trials = modelling.feature_search(spark, small_dir, str(tmp_path)).collect()
    assert {trial.method for trial in rerun_trials} == {"loaded"}
