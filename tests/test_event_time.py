"""Tests for streaming windows, inactivity detection and sessions: boundaries, state size and crash recovery."""

import random
from datetime import date, datetime, timedelta
from itertools import count, pairwise
from math import nan

import pytest
from pyspark.errors import StreamingQueryException

from featureloom import Sessions
from featureloom.sources import filesystem
from featureloom.sources.versioned import VersionedTable
from featureloom.streaming.sessions import maintain_sessions, read_sessions
from featureloom.streaming.silences import InactivityDetector
from featureloom.streaming.windows import SlidingMean
from tests.comparing import assert_rows, get_physical_plan

EVENTS_SCHEMA = "user string, ts timestamp_ntz, value double"
SILENCES = InactivityDetector("user", "ts", "1h")
SESSIONS = Sessions("user", "ts", "value", "30min")


def timestamp_at_minute(minute, microseconds=0, year=2024):
    return datetime(year, 1, 1) + timedelta(minutes=minute, microseconds=microseconds)


@pytest.fixture
def out(tmp_path, setting):
    setting("spark.sql.shuffle.partitions", "2")
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, table, tmp_path, out, monkeypatch):
    """Return a function that starts a query, processes the given batches and returns the state row count.

    With `crash_on_commit`, the query fails after every commit and is restarted from its checkpoint.
    """

    def publish_then_fail(*args, publish=filesystem.publish_text):
        publish(*args)
        raise OSError("killed")

    def run(build_writer, *batches, schema=EVENTS_SCHEMA, crash_on_commit=False):
        for batch in batches:
            table(schema, batch).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "inbox")
            )
        stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / "inbox"))
        )
        with monkeypatch.context() as patch:
            if crash_on_commit:
                patch.setattr(filesystem, "publish_text", publish_then_fail)
            for attempt in count():
                writer = build_writer(stream, out).option(
                    "checkpointLocation", str(tmp_path / "checkpoint")
                )
                query = writer.trigger(availableNow=True).start()
                try:
                    query.awaitTermination()
                    return sum(
                        operator.numRowsTotal
                        for operator in query.lastProgress.stateOperators
                    )
                except StreamingQueryException as exc:
                    assert "killed" in str(exc) and attempt < 9

    return run


@pytest.mark.parametrize(
    "restarts", [True, False], ids=["killed and restarted", "back to back"]
)
def test_closed_windows_evict_state_and_count_late_rows(spark, deliver, out, restarts):
    windows = SlidingMean(
        "user", "ts", "value", length="20min", slide="10min", lateness="5min"
    )
    batches = [
        [
            ("a", timestamp_at_minute(12), 1.0),
            ("a", timestamp_at_minute(25, -1), nan),
            (None, timestamp_at_minute(900), 9.0),
            ("a", None, 9.0),
        ],
        [("a", timestamp_at_minute(13), 3.0), ("b", timestamp_at_minute(25), 4.0)],
        [("a", timestamp_at_minute(14), 8.0), ("c", timestamp_at_minute(1), 5.0)],
        [("b", timestamp_at_minute(300), None)],
    ]
    if restarts:
        assert [
            deliver(windows.keep, batch, crash_on_commit=batch is batches[2])
            for batch in batches
        ] == [3, 4, 4, 2]
    else:
        assert deliver(windows.keep, *batches) == 2
    expected = [
        *[("a", 0, 2, 1, 2.0), ("a", 10, 4, 0, 4.0), ("a", 20, 1, 0, None)],
        *[
            ("b", 10, 1, 0, 4.0),
            ("b", 20, 1, 0, 4.0),
            ("b", 290, 1, 0, None),
            ("b", 300, 1, 0, None),
        ],
        *[("c", -10, 0, 1, None), ("c", 0, 0, 1, None)],
    ]
    assert_rows(
        windows.read(spark, out),
        [(user, timestamp_at_minute(start), *rest) for user, start, *rest in expected],
    )


def test_windows_handle_pre_epoch_dates_after_empty_batch(spark, deliver, out):
    windows = SlidingMean(
        "store", "day", "sales", length="2d", slide="1d", lateness="0d"
    )
    deliver(
        windows.keep,
        [],
        [(7, date(1950, 1, 2), 3)],
        schema="store int, day date, sales int",
    )
    assert_rows(
        windows.read(spark, out), [(7, date(1950, 1, n), 1, 0, 3.0) for n in (1, 2)]
    )


def test_inactivity_is_flagged_only_after_timeout_is_exceeded(spark, deliver, out):
    deliver(
        SILENCES.keep,
        [
            ("quiet", timestamp_at_minute(0), 0.0),
            ("punctual", timestamp_at_minute(0), 0.0),
            ("busy", timestamp_at_minute(60), 0.0),
        ],
    )
    assert_rows(SILENCES.read(spark, out), [])
    deliver(
        SILENCES.keep,
        [
            ("punctual", timestamp_at_minute(60), 0.0),
            ("busy", timestamp_at_minute(60, 1), 0.0),
        ],
    )
    assert_rows(
        SILENCES.read(spark, out), [("quiet", timestamp_at_minute(0), None, "silent")]
    )
    deliver(
        SILENCES.keep,
        [("quiet", timestamp_at_minute(120, 1), 0.0)],
        crash_on_commit=True,
    )
    expected = [
        ("quiet", timestamp_at_minute(0), timestamp_at_minute(120, 1), "resumed"),
        ("punctual", timestamp_at_minute(60), None, "silent"),
    ]
    assert_rows(SILENCES.read(spark, out), expected)


@pytest.mark.parametrize("year", [2024, 1950, 3000])
def test_inactivity_matches_batch_result_with_one_state_row_per_series(
    spark, deliver, out, setting, year
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(0)
    users = ["flood"] * 200 + [f"user {n}" for n in range(20)] * 8
    rows = [
        (
            user,
            timestamp_at_minute(rng.randrange(0, 600, 15), rng.randrange(2), year),
            0.0,
        )
        for user in users
    ]
    rows.sort(key=lambda row: row[1])
    expected = [
        (user, last_seen_at, resumed_at, "resumed" if resumed_at else "silent")
        for user in set(users)
        for last_seen_at, resumed_at in pairwise(
            [*sorted({ts for event_user, ts, _ in rows if event_user == user}), None]
        )
        if (resumed_at or rows[-1][1]) - last_seen_at > timedelta(hours=1)
    ]
    assert (
        deliver(
            SILENCES.keep,
            *(rng.sample(rows[offset : offset + 120], 120) for offset in (0, 120, 240)),
        )
        == 21
    )
    assert_rows(SILENCES.read(spark, out), expected)


def sessions(stream, folder):
    return maintain_sessions(stream, SESSIONS, folder, f"{folder}-aside")


def test_gap_equal_to_timeout_does_not_end_session(table):
    events = [
        ("a", timestamp_at_minute(0), 1.0),
        ("a", timestamp_at_minute(0), nan),
        ("a", timestamp_at_minute(30), 2.0),
        ("a", timestamp_at_minute(60, 1), None),
    ]
    expected = [
        ("a", timestamp_at_minute(0), timestamp_at_minute(30), 3, 1.5),
        ("a", timestamp_at_minute(60, 1), timestamp_at_minute(60, 1), 1, None),
    ]
    assert_rows(
        SESSIONS(table(EVENTS_SCHEMA, [*events, (None, timestamp_at_minute(45), 1.0)])),
        expected,
    )


def test_late_event_merges_sessions_across_weeks(spark, deliver, out):
    deliver(
        sessions,
        [
            ("a", timestamp_at_minute(-40), 1.0),
            ("a", timestamp_at_minute(-20), 2.0),
            ("a", timestamp_at_minute(40), 3.0),
            ("b", timestamp_at_minute(9), 7.0),
        ],
    )
    assert read_sessions(spark, out, SESSIONS).count() == 3
    deliver(
        sessions,
        [
            ("a", timestamp_at_minute(10), 6.0),
            ("b", timestamp_at_minute(9), 9.0),
            (None, timestamp_at_minute(1), 0.0),
        ],
        crash_on_commit=True,
    )
    expected = [
        ("a", timestamp_at_minute(-40), timestamp_at_minute(40), 4, 3.0),
        ("b", timestamp_at_minute(9), timestamp_at_minute(9), 2, 8.0),
    ]
    assert_rows(read_sessions(spark, out, SESSIONS), expected)
    assert_rows(
        VersionedTable(spark, f"{out}-aside").read(),
        [(None, timestamp_at_minute(1), 0.0)],
    )


def test_late_event_in_multi_week_session_rewrites_only_that_session(
    spark, table, deliver, out
):
    events = [("robot", timestamp_at_minute(n), 1.0) for n in range(0, 50_000, 25)]
    events += [("person", timestamp_at_minute(n), 1.0) for n in range(0, 50_000, 500)]
    deliver(sessions, events)
    paths_before = VersionedTable(spark, out).paths
    late_event = ("robot", timestamp_at_minute(25_001), 5.0)
    deliver(sessions, [late_event])
    assert (
        spark.read.parquet(
            *set(VersionedTable(spark, out).paths).difference(paths_before)
        ).count()
        == 2
    )
    assert_rows(
        read_sessions(spark, out, SESSIONS),
        SESSIONS(table(EVENTS_SCHEMA, [*events, late_event])).collect(),
    )


def test_rejects_invalid_durations():
    with pytest.raises(ValueError, match="miss rows"):
        SlidingMean("user", "ts", "value", "1h", "2h", "0s")
    with pytest.raises(ValueError, match="positive"):
        InactivityDetector("user", "ts", "0h")
    with pytest.raises(ValueError, match="positive"):
        Sessions("user", "ts", "value", "-1min")


def test_inactivity_detection_avoids_pandas_udfs_and_writes_each_gap_once(
    spark, deliver, out
):
    def build_writer(stream, folder):
        writer = SILENCES.keep(stream, folder)
        assert "InPandas" not in get_physical_plan(writer._df)
        return writer

    batches = [
        [("quiet", timestamp_at_minute(0), 0.0)],
        [("busy", timestamp_at_minute(61), 0.0)],
        [("busy", timestamp_at_minute(62), 0.0)],
    ]
    assert deliver(build_writer, *batches) == 2
    assert_rows(
        VersionedTable(spark, out).read(), [("quiet", timestamp_at_minute(0), None)]
    )


def test_duplicate_event_in_later_batch_does_not_trigger_inactivity(
    spark, deliver, out
):
    duplicate_batch = [("steady", timestamp_at_minute(0), 0.0)]
    deliver(
        SILENCES.keep,
        duplicate_batch,
        duplicate_batch,
        [
            ("steady", timestamp_at_minute(50), 0.0),
            ("steady", timestamp_at_minute(100), 0.0),
        ],
    )
    assert_rows(SILENCES.read(spark, out), [])
