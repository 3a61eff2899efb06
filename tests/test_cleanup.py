"""Tests for which paths a cleanup plan retains or marks as removable."""

from featureloom import GroupAverage, run_features, store
from featureloom.registry.cleanup import plan_cleanup
from featureloom.sources.tables import BucketSpec
from tests.comparing import assert_rows, snapshot_file_mtimes


def test_only_unused_files_past_retention_are_removable(spark, registry, tmp_path):
    oldest_path, shared_path, latest_path = (
        registry.path_of(registry.save(names, spark.range(3)))
        for names in ("a", ["a", "b"], "a")
    )
    orphan_path = f"{registry.feature_folder}/never-registered.parquet"
    spark.range(3).write.parquet(orphan_path)
    registry.log.compact()
    mtimes_before = snapshot_file_mtimes(tmp_path)

    statuses = [
        (oldest_path, "superseded"),
        (shared_path, "current"),
        (latest_path, "current"),
        (orphan_path, "abandoned"),
    ]
    assert_rows(
        plan_cleanup(registry, "1h").drop("size_bytes"),
        [(*row, False) for row in statuses],
    )
    assert_rows(
        plan_cleanup(registry, "0s").drop("size_bytes"),
        [(*row, row[1] != "current") for row in statuses],
    )
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_layout_is_excluded_from_entries_and_shares_feature_status(
    spark, registry, as_if_large
):
    bucketed_df = store(
        spark.range(50).selectExpr("id", "id % 5 AS item", "id AS sales"),
        buckets=BucketSpec("id", 2),
    )
    for _ in range(2):
        run_features(
            bucketed_df, [GroupAverage("item", "sales")], registry, "id", force=True
        )
    assert registry.entries().count() == 1
    statuses_df = plan_cleanup(registry, "0s").selectExpr(
        "path LIKE '%/_layouts/%'", "status"
    )
    assert_rows(
        statuses_df,
        [
            (is_layout, status)
            for is_layout in (True, False)
            for status in ("current", "superseded")
        ],
    )


def test_empty_registry_yields_empty_plan(registry):
    assert_rows(plan_cleanup(registry), [])
