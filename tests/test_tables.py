"""Tests for versioned tables, upserts and quarantining of invalid input lines."""

import random
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from featureloom import RollingAverage
from featureloom.jobs import ingestion
from featureloom.operators import upsert
from featureloom.operators.incremental import StoredRollingAverage
from featureloom.operators.keys import last_per_key
from featureloom.sources.versioned import VersionedTable, partition_by_period
from tests.comparing import assert_rows, column
from tests.odd_tables import PRICE_FILES

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))
SCHEMA = "id string, date date, sales int"
KEY = ("id", "date")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: VersionedTable(
        spark, str(tmp_path / "table"), partition_by_period("date", "month")
    )


@pytest.fixture
def stored(table, reopen):
    upsert.load(
        reopen(),
        table(SCHEMA, [("a", JANUARY, 1), ("a", FEBRUARY, 2), ("b", FEBRUARY, 3)]),
    )
    return reopen()


def test_merge_rewrites_only_affected_partitions(table, stored):
    paths_before = set(stored.paths)
    merged_df = upsert.upsert(
        stored, table(SCHEMA, [("a", FEBRUARY, None), ("a", MARCH, 5)]), KEY
    )
    expected = [
        ("a", JANUARY, 1, "kept"),
        ("a", FEBRUARY, None, "updated"),
        ("b", FEBRUARY, 3, "kept"),
    ]
    assert_rows(merged_df, [*expected, ("a", MARCH, 5, "inserted")])
    assert len(paths_before & set(stored.paths)) == 1


def test_action_column_reflects_only_latest_merge(table, stored, reopen):
    upsert.upsert(stored, table(SCHEMA, [("a", MARCH, 5)]), KEY)
    merged_df = upsert.upsert(reopen(), table(SCHEMA, [("a", JANUARY, 1)]), KEY)
    assert column(merged_df, "action", "date") == ["updated", "kept", "kept", "kept"]


def test_failed_merge_leaves_table_readable_and_can_be_retried(table, stored, reopen):
    changes_df = table(SCHEMA, [("a", FEBRUARY, 9)])
    with pytest.raises(PySparkException, match="stopped"):
        stored.merge(
            changes_df,
            lambda target_df, _: target_df.withColumn(
                "sales", expr("if(id = 'b', raise_error('stopped'), 0)")
            ),
        )
    assert column(reopen().read(), "sales", *KEY) == [1, 2, 3]
    assert column(upsert.upsert(reopen(), changes_df, KEY), "sales", *KEY) == [1, 9, 3]


def test_write_from_stale_version_is_rejected(table, stored, reopen):
    upsert.upsert(reopen(), table(SCHEMA, [("a", MARCH, 5)]), KEY)
    with pytest.raises(FileExistsError):
        upsert.upsert(stored, table(SCHEMA, [("a", MARCH, 6)]), KEY)


def test_append_is_idempotent_per_batch_id(table, reopen):
    with pytest.raises(FileNotFoundError):
        reopen().read()
    for batch_id in (0, 0, 1, 1):
        reopen().append(table(SCHEMA, [("a", JANUARY, batch_id)]), batch_id)
    assert column(reopen().read(), "sales", "sales") == [0, 1]
    with pytest.raises(ValueError, match="another checkpoint"):
        reopen().append(table(SCHEMA, []), 0)


def test_correction_with_unchanged_means_is_used_in_later_updates(table, reopen):
    def make_sales_df(*rows):
        return table(
            f"{SCHEMA}, sent int",
            [("a", date(2020, 1, 30) + timedelta(day), *rest) for day, *rest in rows],
        )

    feature = RollingAverage("sales", 2, "date", "id")
    stored_average = StoredRollingAverage(reopen(), feature, "sent")
    stored_average.load(make_sales_df((0, 1, 5), (1, None, 5), (3, 7, 5)))
    assert (
        column(
            stored_average.update(make_sales_df((0, 3, 6), (3, 99, 4))),
            "action",
            "date",
        )
        == ["kept"] * 3
    )
    updated_df = stored_average.update(make_sales_df((1, 5, 7), (2, 9, 7)))
    assert column(updated_df, feature.name, "date") == [None, 4.0, 7.0, 8.0]
    assert column(updated_df, "action", "date") == [
        "kept",
        "updated",
        "inserted",
        "updated",
    ]


def test_incremental_rolling_average_matches_full_recompute(table, reopen):
    rng = random.Random(5)
    schema = f"{SCHEMA}, sent int"
    feature = RollingAverage("sales", 4, "date", "id")
    reports = [
        (
            rng.choice("aaaabbcd"),
            JANUARY + timedelta(n // 2 - rng.choice([0, 0, 0, 3, 25])),
            rng.randrange(50),
            n,
        )
        for n in range(200)
    ]
    StoredRollingAverage(reopen(), feature, "sent").load(
        last_per_key(table(schema, reports[:120]), KEY, "sent")
    )
    for start, end in pairwise([120, 120, 123, 160, 165, 200]):
        updated_df = StoredRollingAverage(reopen(), feature, "sent").update(
            table(schema, reports[start:end])
        )
        recomputed_df = feature(last_per_key(table(schema, reports[:end]), KEY, "sent"))
        assert sorted(updated_df.select(recomputed_df.columns).collect()) == sorted(
            recomputed_df.collect()
        )


def test_price_lines_get_first_matching_status(spark, odd_dir, tmp_path):
    statuses = column(
        ingestion.ingest_price_csv(spark, odd_dir, str(tmp_path)), "status", "line_id"
    )
    base_statuses = (
        ["ok"] * 4
        + ["bad_value"] * 6
        + ["missing_key"]
        + ["bad_shape"] * 6
        + ["missing_key", "bad_value"]
    )
    assert statuses == [
        *base_statuses,
        "ok",
        "ok",
        "missing_key",
        "bad_shape",
        "missing_key",
        "bad_shape",
    ]

    quarantined = (
        spark.read.parquet(str(tmp_path / "quarantine")).orderBy("line_id").collect()
    )
    assert [row.reason for row in quarantined] == [
        status for status in statuses if status != "ok"
    ]
    assert all(row.line in PRICE_FILES[row.file_name] for row in quarantined)


def test_rejected_sales_lines_are_quarantined(spark, odd_dir, tmp_path):
    ingestion.ingest_sales_csv(spark, odd_dir, str(tmp_path))
    reasons = column(
        spark.read.parquet(str(tmp_path / "quarantine")), "reason", "line_id"
    )
    assert reasons == [
        "missing_key",
        "bad_value",
        "bad_value",
        "bad_shape",
        "bad_shape",
        "missing_key",
    ]


@pytest.mark.parametrize(
    "job", [ingestion.upsert_daily_sales, ingestion.upsert_weekly_prices]
)
def test_upsert_jobs_are_idempotent(spark, odd_dir, tmp_path, job):
    first_df, second_df = (job(spark, odd_dir, str(tmp_path)) for _ in range(2))
    assert second_df.count() == first_df.count()
    assert second_df.drop("action").exceptAll(first_df.drop("action")).isEmpty()
    assert second_df.filter("action = 'inserted'").isEmpty()
