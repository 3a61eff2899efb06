"""Tests for physical plan properties that matter at scale, and for intermediate storage locations."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from featureloom import (
    Previous,
    RollingAverage,
    run_features,
)
from featureloom.jobs import features, inputs, modelling, preparation
from featureloom.operators import lookup
from featureloom.session import get_broadcast_threshold
from featureloom.sources.workspace import get_shared_folder
from tests.comparing import get_physical_plan


@pytest.fixture
def all_plans(spark, monkeypatch):
    """Return a function that concatenates the plans of all checkpoints and Parquet writes with a result's plan."""
    plans, df_class = [], type(spark.range(0))

    def capture_plans(method, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return method(self, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        df_class, "checkpoint", capture_plans(df_class.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        capture_plans(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    return lambda result: "".join([*plans, get_physical_plan(result)])


@pytest.mark.parametrize(
    "job",
    [
        features.rolling_average_global,
        features.rolling_average_by_store,
        features.group_average_by_item,
        features.daily_trend_by_series,
        features.custom_window_function,
    ],
)
def test_features_run_in_jvm_and_avoid_shuffling_rows_to_single_partition(
    spark, small_dir, all_plans, job
):
    plan = all_plans(job(spark, small_dir))
    assert not [
        operator
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]
    assert all(
        "partial_" in child for child in re.findall(r"SinglePartition.*\n(.*)", plan)
    )


def test_global_rolling_average_shuffles_rows_once(spark, all_plans):
    df = spark.range(50_000).selectExpr(
        "id % 100 AS day", "id AS report", "id % 7 AS sales"
    )
    plan = all_plans(RollingAverage("sales", 10, ("day", "report"))(df))
    exchange_children = re.findall(r" Exchange .*\n(.*)", plan)
    assert len([child for child in exchange_children if "partial_" not in child]) == 1


def test_price_coverage_does_not_explode_days(spark, small_dir, all_plans):
    assert "posexplode" not in all_plans(
        preparation.price_coverage_report(spark, small_dir)
    )


@pytest.mark.parametrize("build", [features.rolling_average_by_series])
def test_exploded_rows_are_not_shuffled_with_auto_broadcast_disabled(
    spark, small_dir, as_if_large, build
):
    plan_after_explode, _ = get_physical_plan(build(spark, small_dir)).split(
        "Generate posexplode(cells"
    )
    assert "Exchange" not in plan_after_explode


def test_lagged_rolling_average_shuffles_once(table):
    df = table(
        "id string, date date, sales int",
        [("a", date(2020, 1, 1), 1), ("a", date(2020, 1, 2), 2)],
    )
    assert (
        get_physical_plan(
            Previous(RollingAverage("sales", 7, "date", "id")).calculate(df)
        ).count("Exchange")
        == 1
    )


def test_bucketed_table_is_not_shuffled_when_joining_saved_feature(
    spark, registry, as_if_large
):
    spark.range(100).selectExpr("id AS row_pos", "id % 7 AS sales").write.bucketBy(
        8, "row_pos"
    ).saveAsTable("sales")
    run = run_features(
        spark.table("sales"), [RollingAverage("sales", 7, "row_pos")], registry
    )
    assert get_physical_plan(run.data).count("Exchange") == 1
    assert run.data.filter("rolling_avg_w7_sales = 3").count() == 94


def test_bucketed_table_is_not_shuffled_when_join_parallelism_increases(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookup, "HASH_TABLE_BYTES_PER_TASK", 100)
    spark.range(100).write.bucketBy(32, "id").saveAsTable("many_buckets")
    row_lookup = lookup.Lookup.of(
        spark.range(100).selectExpr("id", "-id AS v"), "id", row_level=True
    )
    assert (
        get_physical_plan(row_lookup.attach(spark.table("many_buckets"))).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [preparation.first_items_subset, modelling.trend_forecast_backtest]
)
def test_unused_day_columns_are_pruned(spark, small_dir, job):
    assert "d_1#" not in get_physical_plan(job(spark, small_dir))


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("500", 500), ("10485760b", 10 << 20), ("2G", 2 << 30)],
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, text, size):
    setting("spark.sql.autoBroadcastJoinThreshold", text)
    assert get_broadcast_threshold(spark) == size


def test_cluster_requires_shared_checkpoint_dir():
    def make_mock_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_mock_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session({}))


def test_cluster_output_dir_is_outside_checkpoint_dir():
    conf = {
        "spark.checkpoint.dir": "hdfs:///scratch",
        "spark.sql.warehouse.dir": "hdfs:///warehouse",
    }
    session = SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master="yarn"))
    assert inputs.resolve_output_dir(session, None, "registry").startswith(
        "hdfs:///warehouse/featureloom/registry-"
    )
    conf[inputs.OUTPUT_DIR_CONF_KEY] = "hdfs:///results"
    assert inputs.resolve_output_dir(session, None, "registry").startswith(
        "hdfs:///results/registry-"
    )
    assert (
        inputs.resolve_output_dir(session, "hdfs:///mine", "registry") == "hdfs:///mine"
    )
