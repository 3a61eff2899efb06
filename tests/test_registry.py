"""Tests for saving, looking up and reusing features in the registry."""

import hashlib
import json
import shutil
import time
from dataclasses import dataclass, replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error, upper

from featureloom import (
    DailyTrend,
    Feature,
    FeatureRegistry,
    GroupAverage,
    RollingAverage,
    StoredTable,
    UnreadableFeatureError,
    identify,
    preview_run,
    run_features,
)
from featureloom.functions.digests import feature_key
from featureloom.registry.catalog import build_catalog
from featureloom.sources.tables import read_table
from tests.comparing import assert_rows, column, snapshot_file_mtimes

SCHEMA = "k int, g string, x bigint, note string"
ROWS = [(1, "a", 1, "p"), (2, "a", 2, "q"), (3, "b", 3, "r"), (4, "b", 4, "s")]
MEAN = GroupAverage("g", "x")
ROLLING = RollingAverage("x", 2, "k")


@dataclass(frozen=True)
class Formula(Feature):
    """A user-defined feature that evaluates a SQL expression over column `x`."""

    output: str
    sql: str

    inputs = ("k", "x")
    grain = ("k",)
    row_level = True

    @property
    def name(self):
        return self.output

    def calculate(self, df):
        return df.select("k", expr(self.sql).alias(self.name))


@pytest.fixture
def data(table):
    return table(SCHEMA, ROWS)


def get_step_methods(run):
    return [step.method for step in run.steps]


def get_feature_key(data, *features, row_key="k"):
    return identify(data, features, row_key)[-1].key


def test_save_and_load_by_identifier(spark, registry, tmp_path, data):
    assert "mine" not in registry and registry.entries().isEmpty()
    registry.save("mine", data)
    reopened = FeatureRegistry(spark, str(tmp_path / "registry"))
    assert "mine" in reopened and "Mine" not in reopened
    assert_rows(reopened.load("mine"), ROWS)
    with pytest.raises(KeyError):
        reopened.load("other")


def test_registry_with_separate_feature_dir_is_relocatable(spark, tmp_path, data):
    FeatureRegistry(
        spark, str(tmp_path / "old/index"), str(tmp_path / "old/tables")
    ).save("mine", data)
    shutil.copytree(tmp_path / "old", tmp_path / "new")
    copied_registry = FeatureRegistry(
        spark, str(tmp_path / "new/index"), str(tmp_path / "new/tables")
    )
    assert copied_registry.location("mine").startswith(str(tmp_path / "new/tables"))
    assert_rows(copied_registry.load("mine"), ROWS)


def test_second_run_loads_by_key_without_writing(table, registry, tmp_path, data):
    features = [ROLLING, MEAN, DailyTrend("g", "k", "x", 2), Formula("twice", "2 * x")]
    first = run_features(data, features, registry, "k")
    mtimes_before = snapshot_file_mtimes(tmp_path)
    second = run_features(
        table(SCHEMA, ROWS[::-1]).repartition(3), features, registry, "k"
    )
    assert (get_step_methods(first), get_step_methods(second)) == (
        ["calculated"] * 4,
        ["loaded"] * 4,
    )
    assert sorted(second.data.collect()) == sorted(first.data.collect())
    assert column(second.data, ROLLING.name, "k") == [None, 1.5, 2.5, 3.5]
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_features_in_same_family_share_table_and_load_individually(registry, data):
    rolling_w3 = RollingAverage("x", 3, "k")
    combined_run = run_features(data, [ROLLING, MEAN, rolling_w3, ROLLING], registry)
    assert len({step.entry.filename for step in combined_run.steps}) == 2
    assert combined_run.data.columns == [
        *data.columns,
        ROLLING.name,
        MEAN.name,
        rolling_w3.name,
    ]
    single_run = run_features(data, [rolling_w3], registry)
    assert get_step_methods(single_run) == ["loaded"] and single_run.data.columns == [
        *data.columns,
        rolling_w3.name,
    ]


@pytest.mark.parametrize(
    "damage",
    [
        Path.unlink,
        lambda file: file.write_bytes(b""),
        lambda f: shutil.rmtree(f.parent),
    ],
)
def test_unreadable_feature_raises_instead_of_recalculating(registry, data, damage):
    (step,) = run_features(data, [MEAN], registry).steps
    damage(next(Path(registry.path_of(step.entry)).glob("part-*")))
    with pytest.raises(UnreadableFeatureError):
        run_features(data, [MEAN], registry)


def test_failure_during_save_keeps_only_completed_features(registry, data):
    failing_feature = Formula("broken", "if(k = 3, raise_error('stopped'), x)")
    with pytest.raises(PySparkException, match="stopped"):
        run_features(data, [MEAN, failing_feature, ROLLING], registry, at_once=1)
    assert registry.entries().count() == 1
    assert get_step_methods(run_features(data, [MEAN, ROLLING], registry)) == [
        "loaded",
        "calculated",
    ]


def test_register_is_idempotent_and_order_independent(
    spark, registry, tmp_path, odd_dir
):
    saves_df = read_table(spark, odd_dir, "feature_saves")
    registry.register(saves_df)
    other_registry = FeatureRegistry(spark, str(tmp_path / "other"))
    for batch_df in (
        saves_df.filter("save_id > 20"),
        saves_df.filter("save_id < 40"),
        saves_df,
    ):
        other_registry.register(batch_df)
    assert sorted(other_registry.entries().collect()) == sorted(
        registry.entries().collect()
    )


def test_downstream_features_read_latest_version_of_overwritten_column(
    registry, data, as_if_large
):
    features = [
        MEAN,
        Formula("x", "10 * x"),
        ROLLING,
        Formula("x", "x + 1"),
        GroupAverage(MEAN.name, "x"),
    ]
    expected = [
        (11, 1.5, None, 16.0),
        (21, 1.5, 15.0, 16.0),
        (31, 3.5, 25.0, 36.0),
        (41, 3.5, 35.0, 36.0),
    ]
    for method in ("calculated", "loaded"):
        run = run_features(data, features, registry, "k")
        assert set(get_step_methods(run)) == {method}
        assert_rows(run.data.drop("k", "g", "note"), expected)


def test_forward_reference_in_feature_list_is_rejected(registry, data):
    with pytest.raises(ValueError, match="neither the data nor an earlier feature"):
        run_features(data, [RollingAverage(MEAN.name, 2, "k"), MEAN], registry)


@pytest.mark.parametrize("row_key", ["k", ()])
def test_keys_differ_for_different_data_with_equal_statistics(table, data, row_key):
    swapped_df = table(
        SCHEMA, [(k, g, x, note) for (k, g, _, note), x in zip(ROWS, (1, 4, 3, 2))]
    )
    assert get_feature_key(swapped_df, MEAN, row_key=row_key) != get_feature_key(
        data, MEAN, row_key=row_key
    )


def test_keys_depend_on_inputs_parameters_versions_and_upstream_features(
    data, monkeypatch
):
    keys = [
        get_feature_key(data, ROLLING),
        get_feature_key(data, RollingAverage("x", 3, "k")),
        get_feature_key(data, RollingAverage("x", 2, "k", "g")),
        get_feature_key(data, Formula("x", "x + 1"), ROLLING),
        get_feature_key(data, Formula("x", "x + 2"), ROLLING),
        get_feature_key(data.withColumn("x", expr("nullif(x, 4)")), ROLLING),
        get_feature_key(data.withColumn("k", 5 - col("k")), ROLLING),
    ]
    assert get_feature_key(data.withColumn("note", lit("other")), ROLLING) == keys[0]
    monkeypatch.setattr(RollingAverage, "version", 2)
    keys.append(get_feature_key(data, ROLLING))
    assert len(set(keys)) == len(keys)


def test_identifiers_are_sorted_json_and_keys_are_stable_across_releases(data):
    (identity,) = identify(data, [MEAN], "k")
    assert (
        json.dumps(json.loads(identity.identifier), sort_keys=True)
        == identity.identifier
    )
    assert (
        identity.key
        == hashlib.md5(identity.identifier.encode()).hexdigest()
        == "d287e4d0fcba624831b4a727d6ba8db2"
    )


def test_catalog_lists_registered_features(registry, data):
    run_features(data, [ROLLING, MEAN], registry)
    catalog_df = build_catalog(registry).selectExpr(
        "feature_name", "kind", "inputs", "parameters['window']", "input_rows"
    )
    expected = [
        (ROLLING.name, "rolling_avg", ["x", "k"], "2", 4),
        (MEAN.name, "group_avg", ["g", "x"], None, 4),
    ]
    assert_rows(catalog_df, expected)


def test_stored_table_is_rescanned_only_when_files_change(
    spark, table, registry, tmp_path, data
):
    path = str(tmp_path / "stored")
    data.write.parquet(path)
    assert get_feature_key(StoredTable.read(spark, path), MEAN) == get_feature_key(
        data, MEAN
    )
    assert (
        get_step_methods(
            run_features(StoredTable.read(spark, path), [MEAN, ROLLING], registry, "k")
        )
        == ["calculated"] * 2
    )

    reopened = StoredTable.read(spark, path)
    unreadable_table = replace(
        reopened, rows=reopened.rows.filter(raise_error(lit("scanned")).isNull())
    )
    assert (
        get_step_methods(run_features(unreadable_table, [ROLLING, MEAN], registry, "k"))
        == ["loaded"] * 2
    )
    with pytest.raises(PySparkException, match="scanned"):
        get_feature_key(unreadable_table, GroupAverage("note", "x"))

    table(SCHEMA, [(5, "b", 8, "t")]).write.mode("append").parquet(path)
    run = run_features(StoredTable.read(spark, path), [MEAN], registry, "k")
    assert get_step_methods(run) == ["calculated"] and column(
        run.data, MEAN.name, "k"
    ) == [1.5, 1.5, 5, 5, 5]


def test_preview_reports_why_each_feature_would_be_calculated(registry, tmp_path, data):
    mean_by_note = GroupAverage("note", "x")
    rolling_k = RollingAverage("k", 2, "k")
    registry.save("not JSON", data)
    run_features(data.withColumn("x", -col("x")), [mean_by_note], registry, "k")
    run_features(
        data, [MEAN, mean_by_note, rolling_k, Formula("y", "x + 1")], registry, "k"
    )
    mtimes_before = snapshot_file_mtimes(tmp_path)

    modified_df = data.withColumns({"x": 5 - col("x"), "note": upper("note")})
    features = [rolling_k, ROLLING, Formula("y", "x + 2"), mean_by_note, MEAN]
    preview_df = preview_run(modified_df, features, registry, "k")
    assert snapshot_file_mtimes(tmp_path) == mtimes_before
    assert get_step_methods(
        run_features(modified_df, features, registry, "k")
    ) == column(preview_df, "method", "place")
    assert column(preview_df, "reason", "place") == [
        "unchanged",
        "new",
        "redefined",
        "other_values",
        "other_rows",
    ]
    assert column(preview_df, "changed_inputs", "place") == [
        None,
        None,
        None,
        "note",
        None,
    ]


def test_concurrent_features_do_not_double_count_elapsed_time(registry, data):
    start_time = time.perf_counter()
    run = run_features(
        data,
        [MEAN, ROLLING, GroupAverage("note", "x"), Formula("y", "x + 1")],
        registry,
        "k",
    )
    elapsed = time.perf_counter() - start_time
    durations = column(run.log(), "time", "time")
    assert durations[0] > 0 and sum(durations) <= elapsed


def test_logged_time_includes_lookup_and_join(registry, data, monkeypatch):
    monkeypatch.setattr(registry, "find", lambda identifiers: time.sleep(1) or {})
    start_time = time.perf_counter()
    run = run_features(data, [MEAN, ROLLING], registry, "k").delivered(
        lambda df: time.sleep(1)
    )
    elapsed = time.perf_counter() - start_time
    assert sum(column(run.log(), "time", "time")) == pytest.approx(elapsed, abs=0.2)


def test_lookup_reads_only_matching_key_prefix_partition(registry, tmp_path, data):
    registry.save(["mine", "other"], data)
    assert feature_key("mine")[0] != feature_key("other")[0]
    for file in (tmp_path / "registry/log" / feature_key("other")[0]).rglob("part-*"):
        file.write_bytes(b"made unreadable for this test")
    assert "mine" in registry


def test_compaction_preserves_all_saves_and_replaced_dirs_can_be_deleted(
    registry, data
):
    entries = [registry.save("mine", data) for _ in range(3)]
    saves_before = sorted(registry.saves().collect())
    replaced_dirs = registry.log.compact()
    assert len(replaced_dirs) == 3 and len(registry.saves().inputFiles()) == 1
    for path in replaced_dirs:
        shutil.rmtree(path.removeprefix("file:"))
    assert sorted(registry.saves().collect()) == saves_before and registry.find(
        ["mine"]
    ) == {"mine": entries[-1]}

    latest_entry = registry.save("mine", data)
    assert registry.find(["mine"]) == {"mine": latest_entry}
    assert len(registry.log.compact()) == 2 and registry.saves().count() == 4


def test_single_file_is_fingerprinted_once_per_column_and_not_modified(
    spark, registry, tmp_path, data
):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    pq.write_table(data.toArrow(), source_dir / "rows.parquet")
    (source_dir / "rows.parquet").chmod(0o444)
    mtimes_before = snapshot_file_mtimes(source_dir)
    runs = [
        run_features(
            StoredTable.read(spark, str(source_dir / "rows.parquet"), key="k"),
            [feature],
            registry,
        )
        for feature in (MEAN, GroupAverage("note", "x"), MEAN)
    ]
    assert [run.steps[0].identity.fingerprinted for run in runs] == [
        {"g", "x"},
        {"note"},
        set(),
    ]
    assert (
        get_step_methods(runs[-1]) == ["loaded"]
        and snapshot_file_mtimes(source_dir) == mtimes_before
    )
