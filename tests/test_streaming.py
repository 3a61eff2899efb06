"""Tests for streaming queries with out-of-order data, delayed duplicates and failures between commits."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from featureloom import DailyTrend, GroupAverage, RollingAverage
from featureloom.sources import filesystem, versioned
from featureloom.sources.versioned import VersionedTable
from featureloom.streaming import features, requests, sales
from featureloom.streaming.batches import run_available_now, replay
from featureloom.streaming.latest import figure_table, trend_table
from tests.comparing import assert_rows

SCHEMA = "report_id long, id string, item_id string, store_id string, date date, sales long, received_at timestamp_ntz"
ROLLING_BY_ARRIVAL = RollingAverage("sales", 2, ("received_at", "report_id"), "id")


def day(offset):
    return date(2020, 1, 31) + timedelta(offset)


def make_report(report_id, sale_day, units, received_day, item="tea"):
    return (
        report_id,
        "series",
        item,
        "store",
        day(sale_day),
        units,
        datetime(2020, 1, 31) + timedelta(received_day),
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def side(tmp_path):
    return str(tmp_path / "side")


@pytest.fixture
def feed(spark, table, tmp_path, out, monkeypatch):
    """Run a query over batches. With multiple batches, crash after the last batch's first commit, then restart."""

    def publish_then_fail(*args, publish=filesystem.publish_text):
        publish(*args)
        raise OSError("killed")

    def run_batches(build_writer, *batches, schema=SCHEMA, open_table=VersionedTable):
        input_dir = str(tmp_path / "inbox")
        checkpoint_dir = str(tmp_path / "checkpoint")
        for batch in batches:
            table(schema, batch).coalesce(1).write.mode("append").parquet(input_dir)
            stream = spark.readStream.schema(schema).parquet(input_dir)
            if batch is batches[-1] and len(batches) > 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="killed"
                ):
                    patch.setattr(filesystem, "publish_text", publish_then_fail)
                    run_available_now(build_writer(stream), checkpoint_dir)
            run_available_now(build_writer(stream), checkpoint_dir)
        return open_table(spark, out).read()

    return run_batches


def test_replay_delivers_successive_time_ranges(table, tmp_path):
    ids_per_batch = []

    def build_writer(stream):
        return stream.writeStream.foreachBatch(
            lambda df, _: ids_per_batch.append({row.report_id for row in df.collect()})
        )

    replay(
        table(SCHEMA, [make_report(n, 0, 1, n) for n in (8, 0, 4, 1, 9)]),
        "received_at",
        build_writer,
        str(tmp_path),
    )
    assert ids_per_batch == [{0, 1}, {4}, {8, 9}]


def test_replay_of_empty_input_writes_empty_table(spark, table, tmp_path, out):
    replay(
        table(SCHEMA, []),
        "received_at",
        lambda stream: sales.maintain_latest_sales(stream, out),
        str(tmp_path),
    )
    assert_rows(VersionedTable(spark, out).read(), [])


def test_stale_report_in_later_batch_is_ignored(feed, out):
    batches = [make_report(2, 0, None, 5)], [
        make_report(1, 0, 7, 5),
        make_report(3, 1, 8, 2),
    ]
    result = feed(
        lambda s: sales.maintain_latest_sales(s, out), *batches, open_table=figure_table
    )
    assert_rows(result.select("report_id", "sales"), [(2, None), (3, 8)])


def test_correction_retracts_previous_value_even_when_item_changes(feed, out, side):
    originals = [
        make_report(1, 0, 10**17, 1),
        make_report(2, 1, 3, 2),
        make_report(3, 2, 50, 3, item="typo"),
    ]
    corrections = [
        make_report(4, 0, 4, 9),
        make_report(5, 2, None, 9, item="coffee"),
        make_report(6, 1, 99, 0),
    ]
    feature = GroupAverage("item_id", "sales")
    result = feed(
        lambda s: features.keep_group_average(s, feature, out, side),
        originals,
        corrections,
    )
    assert_rows(
        result.select("item_id", "n_values", feature.name),
        [("tea", 2, 3.5), ("coffee", 0, None)],
    )


def test_late_reports_are_routed_to_side_table(spark, feed, out, side):
    duplicate = make_report(1, 0, 2, 1)
    batches = [duplicate, make_report(9, 50, None, 51)], [
        make_report(2, 0, 4, 7),
        make_report(3, 0, 9, 8),
        duplicate,
    ]
    result = feed(
        lambda s: sales.maintain_daily_means(s, out, side, f"{side}-seen"), *batches
    )
    assert_rows(
        result.select("date", "n_reports", "mean_sales"),
        [(day(0), 2, 3.0), (day(50), 1, None)],
    )
    assert_rows(VersionedTable(spark, side).read(), [make_report(3, 0, 9, 8)])


def test_late_data_updates_subsequent_trends(feed, out):
    feature = DailyTrend("store_id", "date", "sales", 2)
    batches = [make_report(1, 0, 1, 1), make_report(2, 2, 9, 3)], [
        make_report(3, 1, 3, 9)
    ]
    build_writer = partial(features.keep_daily_trend, feature=feature, folder=out)
    result = feed(
        build_writer, *batches, open_table=partial(trend_table, feature=feature)
    )
    assert_rows(
        result.select("date", feature.name),
        [(day(0), None), (day(1), 2.0), (day(2), 6.0)],
    )


def test_statistics_survive_a_restart(feed, out):
    batches = [make_report(1, 0, 1, 1), make_report(2, 0, None, 1)], [
        make_report(3, 0, 3, 1)
    ]
    result = feed(
        lambda s: features.maintain_statistics(s, "sales", "store_id", out), *batches
    )
    assert_rows(result, [("store", 3, 2.0, 3.0, 1.0, 1.414213562)])


def test_rolling_frames_span_batches(feed, out, side):
    batches = [make_report(1, 5, 2, 1), make_report(2, 0, 4, 2)], [
        make_report(2, 0, 4, 2),
        make_report(3, 3, 8, 3),
    ]
    result = feed(
        lambda s: features.append_rolling_average(s, ROLLING_BY_ARRIVAL, out, side),
        *batches,
    )
    assert_rows(
        result.select("report_id", ROLLING_BY_ARRIVAL.name),
        [(1, None), (2, 3.0), (3, 6.0)],
    )


def test_rolling_average_rejects_out_of_order_rows(feed, out, side):
    feed(
        lambda s: features.append_rolling_average(s, ROLLING_BY_ARRIVAL, out, side),
        [make_report(2, 0, 4, 2)],
    )
    with pytest.raises(StreamingQueryException, match="out of order"):
        feed(
            lambda s: features.append_rolling_average(s, ROLLING_BY_ARRIVAL, out, side),
            [make_report(1, 0, 4, 1)],
        )


def test_requests_hit_newly_saved_features_and_log_entries_are_read_once(
    feed, table, registry, out, side
):
    def save_and_register(identifier):
        registry.save(identifier, table("x int", [(1,)]))
        writer = requests.maintain_registered_keys(registry.log.stream(), side).trigger(
            availableNow=True
        )
        query = writer.option("checkpointLocation", f"{side}-checkpoint").start()
        query.awaitTermination()
        assert [progress.numInputRows for progress in query.recentProgress] == [1]

    schema = "identifier string, force_calculation boolean, requested_at timestamp_ntz"
    request, forced_request = (
        ("mine", force, datetime(2020, 1, 31)) for force in (None, True)
    )
    save_and_register("other")
    feed(lambda s: requests.maintain_daily_hits(s, side, out), [request], schema=schema)
    save_and_register("mine")
    result = feed(
        lambda s: requests.maintain_daily_hits(s, side, out),
        [request],
        [request, forced_request],
        schema=schema,
    )
    assert_rows(result, [(day(0), 1, 2, 1)])


def read_files_written_by_late_row(spark, feed, build_writer, folder):
    feed(build_writer, [make_report(n, n, n % 5, n + 1) for n in range(200)])
    paths_before = VersionedTable(spark, folder).paths
    feed(build_writer, [make_report(999, 100, 50, 300)])
    return spark.read.parquet(
        *set(VersionedTable(spark, folder).paths).difference(paths_before)
    )


def test_late_row_writes_only_affected_trends(spark, feed, out):
    feature = DailyTrend("store_id", "date", "sales", 3)
    written_df = read_files_written_by_late_row(
        spark, feed, lambda s: features.keep_daily_trend(s, feature, out), out
    )
    assert_rows(
        written_df.select("date", feature.name),
        [(day(100), 11.0), (day(101), -1.5), (day(102), -11.5)],
    )


def test_late_row_reads_only_quarter_partitions_in_affected_frames(
    spark, table, feed, out, monkeypatch
):
    feature = DailyTrend("store_id", "date", "sales", 4)
    original_read = VersionedTable.read
    quarters_read = set()

    def spy_read(self, *args, **kwargs):
        df = original_read(self, *args, **kwargs)
        if self.folder == out and spark.streams.active:
            quarters_read.update(
                (row.date.year, (row.date.month + 2) // 3) for row in df.collect()
            )
        return df

    # The second half of 2020 contains only one date, so window frames span that whole period.
    history = [
        make_report(n, n, n * n % 7, n + 1)
        for n in [*range(0, 150, 10), 200, *range(340, 900, 10)]
    ]
    late_report = make_report(999, 338, 50, 950)
    feed(lambda s: features.keep_daily_trend(s, feature, out), history)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "read", spy_read)
        feed(lambda s: features.keep_daily_trend(s, feature, out), [late_report])
    assert quarters_read == {(2020, 2), (2020, 3), (2021, 1), (2021, 2)}
    expected = (
        feature(table(SCHEMA, [*history, late_report]))
        .select("date", feature.name)
        .collect()
    )
    assert_rows(
        trend_table(spark, out, feature).read().select("date", feature.name), expected
    )


def test_late_row_writes_single_record_for_latest_sales(spark, feed, out):
    written_df = read_files_written_by_late_row(
        spark, feed, lambda s: sales.maintain_latest_sales(s, out), out
    )
    assert_rows(written_df.select("report_id"), [(999,)])


def test_late_row_writes_single_record_for_group_average(spark, feed, out, side):
    feature = GroupAverage("item_id", "sales")
    build_writer = partial(
        features.keep_group_average, feature=feature, folder=out, figures_folder=side
    )
    assert_rows(
        read_files_written_by_late_row(spark, feed, build_writer, side).select(
            "report_id"
        ),
        [(999,)],
    )


def test_repeated_appends_are_compacted(spark, table, out, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_WRITES_PER_PART", 2)
    for batch_id in range(5):
        figure_table(spark, out).add(
            table(SCHEMA, [make_report(batch_id, 0, batch_id, batch_id)]), batch_id
        )
    assert_rows(VersionedTable(spark, out).read(), [make_report(4, 0, 4, 4)])


def test_interrupted_replay_resumes_from_same_directory(spark, table, tmp_path, out):
    df = table(SCHEMA, [make_report(n, n, 1, n) for n in range(9)])
    writer_calls = []

    def build_writer(stream):
        writer_calls.append(stream)
        if len(writer_calls) == 2:
            raise OSError("killed")
        return features.maintain_statistics(stream, "sales", "store_id", out)

    with pytest.raises(OSError, match="killed"):
        replay(df, "received_at", build_writer, str(tmp_path))
    for _ in range(2):
        replay(df, "received_at", build_writer, str(tmp_path))
        assert_rows(VersionedTable(spark, out).read().select("n_rows"), [(9,)])
