"""Streaming jobs that replay stored tables.

Each job replays its input in batches, stopping and restarting the query between
them, and returns the query's output table. An interrupted job resumes
when it is called again with the same `output`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, month, pmod, xxhash64, year
from pyspark.sql.streaming import DataStreamWriter

from featureloom.functions.columns import distinct_names
from featureloom.functions.times import Duration
from featureloom.jobs import inputs
from featureloom.operators.enrich import Enricher
from featureloom.operators.features import DailyTrend, GroupAverage, RollingAverage
from featureloom.operators.reports import ARRIVAL_ORDER, RECORD_KEY, REPORT_ID
from featureloom.operators.sessions import Sessions
from featureloom.sources.tables import read_table
from featureloom.sources.versioned import VersionedTable
from featureloom.streaming import features, requests, sales
from featureloom.streaming.batches import replay
from featureloom.streaming.latest import figure_table, trend_table
from featureloom.streaming.sessions import maintain_sessions, read_sessions
from featureloom.streaming.silences import InactivityDetector
from featureloom.streaming.windows import SlidingMean

ARRIVAL_COLUMN = "received_at"


def _read_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return inputs.read_raw_reports(spark, data_dir).select(
        *distinct_names(*columns, ARRIVAL_COLUMN)
    )


def stream_prepare_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each incoming report with calendar and price columns and append it once to the prepared table."""
    output_dir = inputs.resolve_output_dir(spark, output, "stream-prepared")
    enricher = Enricher(
        inputs.calendar(spark, data_dir), inputs.prices(spark, data_dir)
    )

    def build_writer(reports: DataFrame) -> DataStreamWriter:
        return sales.append_enriched_reports(
            reports, enricher, f"{output_dir}/prepared"
        )

    replay(
        _read_reports(
            spark, data_dir, REPORT_ID, "id", "item_id", "store_id", "date", "sales"
        ),
        ARRIVAL_COLUMN,
        build_writer,
        output_dir,
    )
    return VersionedTable(spark, f"{output_dir}/prepared").read().drop(ARRIVAL_COLUMN)


def stream_upsert_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest sales record for each series and day as late reports and corrections arrive."""
    output_dir = inputs.resolve_output_dir(spark, output, "stream-figures")

    def build_writer(reports: DataFrame) -> DataStreamWriter:
        return sales.maintain_latest_sales(reports, f"{output_dir}/figures")

    replay(
        _read_reports(spark, data_dir, *RECORD_KEY, REPORT_ID, "sales"),
        ARRIVAL_COLUMN,
        build_writer,
        output_dir,
    )
    return figure_table(spark, f"{output_dir}/figures").read()


def stream_group_average(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain mean sales per item, with corrections replacing the original values."""
    output_dir = inputs.resolve_output_dir(spark, output, "stream-averages")
    feature = GroupAverage("item_id", "sales")

    def build_writer(reports: DataFrame) -> DataStreamWriter:
        return features.keep_group_average(
            reports, feature, f"{output_dir}/averages", f"{output_dir}/figures"
        )

    replay(
        _read_reports(spark, data_dir, *RECORD_KEY, REPORT_ID, *feature.inputs),
        ARRIVAL_COLUMN,
        build_writer,
        output_dir,
    )
    return (
        VersionedTable(spark, f"{output_dir}/averages")
        .read()
        .select("item_id", "n_values", feature.name)
    )


def stream_daily_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily mean sales per store, finalizing each day after a week and quarantining later reports."""
    output_dir = inputs.resolve_output_dir(spark, output, "stream-means")

    def build_writer(reports: DataFrame) -> DataStreamWriter:
        return sales.maintain_daily_means(
            reports,
            f"{output_dir}/means",
            f"{output_dir}/late_reports",
            f"{output_dir}/seen",
        )

    replay(
        inputs.read_raw_reports(spark, data_dir),
        ARRIVAL_COLUMN,
        build_writer,
        output_dir,
    )
    return (
        VersionedTable(spark, f"{output_dir}/means")
        .read()
        .select("store_id", "date", "n_reports", "mean_sales")
    )


def stream_daily_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the 30-day sales trend per store, updating past days when late reports arrive."""
    output_dir = inputs.resolve_output_dir(spark, output, "stream-trends")
    feature = DailyTrend("store_id", "date", "sales", 30)

    def build_writer(reports: DataFrame) -> DataStreamWriter:
        return features.keep_daily_trend(reports, feature, f"{output_dir}/trends")

    replay(
        _read_reports(spark, data_dir, *feature.inputs),
        ARRIVAL_COLUMN,
        build_writer,
        output_dir,
    )
    return (
        trend_table(spark, f"{output_dir}/trends", feature)
        .read()
        .select(*feature.grain, "mean_sales", feature.name)
    )


def stream_rolling_average(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """For each incoming report, compute mean sales over the last seven reports in its series."""
    output_dir = inputs.resolve_output_dir(spark, output, "stream-rolling")
    feature = RollingAverage("sales", 7, order_by=ARRIVAL_ORDER, partition_by="id")

    def build_writer(reports: DataFrame) -> DataStreamWriter:
        return features.append_rolling_average(
            reports, feature, f"{output_dir}/averages", f"{output_dir}/tails"
        )

    replay(
        _read_reports(spark, data_dir, *feature.inputs),
        ARRIVAL_COLUMN,
        build_writer,
        output_dir,
    )
    return (
        VersionedTable(spark, f"{output_dir}/averages")
        .read()
        .select(REPORT_ID, "id", feature.name)
    )


def stream_fingerprint(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain revenue summary statistics per store as reports arrive."""
    output_dir = inputs.resolve_output_dir(spark, output, "stream-statistics")

    def build_writer(reports: DataFrame) -> DataStreamWriter:
        return features.maintain_statistics(
            reports, "revenue", "store_id", f"{output_dir}/statistics"
        )

    replay(
        _read_reports(spark, data_dir, "store_id", "revenue"),
        ARRIVAL_COLUMN,
        build_writer,
        output_dir,
    )
    return VersionedTable(spark, f"{output_dir}/statistics").read()


def stream_registry_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up incoming feature requests in the registry and count hits, misses and forced runs per day."""
    output_dir = inputs.resolve_output_dir(spark, output, "stream-hits")
    saves = read_table(spark, data_dir, "feature_saves").select(
        "identifier", "creation_timestamp"
    )

    def build_keys_writer(saves_stream: DataFrame) -> DataStreamWriter:
        return requests.maintain_registered_keys(saves_stream, f"{output_dir}/keys")

    def build_hits_writer(requests_stream: DataFrame) -> DataStreamWriter:
        return requests.maintain_daily_hits(
            requests_stream, f"{output_dir}/keys", f"{output_dir}/counts"
        )

    replay(
        saves,
        "creation_timestamp",
        build_keys_writer,
        f"{output_dir}/saves",
        n_deliveries=1,
    )
    replay(
        read_table(spark, data_dir, "feature_requests"),
        "requested_at",
        build_hits_writer,
        output_dir,
    )
    return VersionedTable(spark, f"{output_dir}/counts").read()


def stream_sliding_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain seven-day sliding mean sales per store from monthly batches, with three days of allowed lateness."""
    output_dir = inputs.resolve_output_dir(spark, output, "stream-windows")
    sliding_mean = SlidingMean(
        "store_id", "date", "sales", length="7d", slide="1d", lateness="3d"
    )

    def build_writer(reports: DataFrame) -> DataStreamWriter:
        return sliding_mean.keep(reports, f"{output_dir}/windows")

    arrival_month = year(ARRIVAL_COLUMN) * 12 + month(ARRIVAL_COLUMN)
    replay(
        _read_reports(spark, data_dir, "store_id", "date", "sales"),
        arrival_month,
        build_writer,
        output_dir,
    )
    return sliding_mean.read(spark, f"{output_dir}/windows")


def stream_silent_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patience: Duration = "72h",
) -> DataFrame:
    """Flag series that stop reporting for longer than the `patience` timeout, and record when they resume."""
    output_dir = inputs.resolve_output_dir(spark, output, "stream-silences")
    detector = InactivityDetector("id", ARRIVAL_COLUMN, patience)

    def build_writer(reports: DataFrame) -> DataStreamWriter:
        return detector.keep(reports, f"{output_dir}/silences")

    replay(
        _read_reports(spark, data_dir, "id"), ARRIVAL_COLUMN, build_writer, output_dir
    )
    return detector.read(spark, f"{output_dir}/silences")


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap: Duration = "30min",
    n_deliveries: int = 3,
) -> DataFrame:
    """Sessionize out-of-order events per user. Late events can extend or merge existing sessions."""
    output_dir = inputs.resolve_output_dir(spark, output, "stream-sessions")
    sessions = Sessions("user_id", "ts", "value", gap)

    def build_writer(events: DataFrame) -> DataStreamWriter:
        return maintain_sessions(
            events, sessions, f"{output_dir}/sessions", f"{output_dir}/set_aside"
        )

    events = read_table(spark, data_dir, "events").select(
        "event_id", "user_id", "ts", "value"
    )
    replay(
        events, pmod(xxhash64("event_id"), lit(n_deliveries)), build_writer, output_dir
    )
    return read_sessions(spark, f"{output_dir}/sessions", sessions)
