"""Tests for fingerprints, column profiles and sketches."""

import json
from collections import defaultdict
from datetime import UTC, datetime
from itertools import chain

import pytest

from featureloom import fingerprint, profile
from featureloom.jobs import profiling, profiling_sql, reuse
from featureloom.operators.fingerprints import (
    numeric_statistics,
    running_statistics,
    value_counts,
)
from featureloom.operators.sketches import approx_distinct, frequent_values
from tests.comparing import assert_matches_sql, assert_rows, connect_duckdb


def test_numeric_statistics_count_nulls_but_exclude_them_from_aggregates(table):
    df = table("one int, none double", [(5, None), (None, float("nan"))])
    expected = [
        ("one", 2, 1, 5.0, 5.0, 5.0, None),
        ("none", 2, 2, None, None, None, None),
    ]
    assert_rows(numeric_statistics(df, ["one", "none"]), expected)
    assert_rows(
        numeric_statistics(df.limit(0), "one"), [("one", 0, 0, None, None, None, None)]
    )


@pytest.mark.parametrize(
    "value", ["array(1)", "binary('a')", "INTERVAL 1 DAY", "map(1, 2)"]
)
def test_profile_rejects_unsupported_types(spark, value):
    with pytest.raises(TypeError, match="cannot fingerprint x"):
        profile(spark.sql(f"SELECT {value} AS x"), "x")


def test_profile_summarizes_columns_by_type(table, tmp_path):
    df = table(
        "n int, text string, blank string",
        [(1, "a", None), (2, "a", None), (4, "", None)],
    )
    result = profile(df, df.columns, str(tmp_path / "counts"))
    expected = [
        ("n", "numeric", 3, 2.333333333, 4.0, 1.0, 1.527525232, None, None),
        ("text", "string", 3, None, None, None, None, 2, 2),
        ("blank", "string", 3, None, None, None, None, 0, 0),
    ]
    assert sorted(map(tuple, result.summary.drop("fingerprint").collect())) == sorted(
        expected
    )
    assert_rows(result.value_counts, [("text", "a", 2), ("text", "", 1)])


def test_fingerprints_depend_on_content_not_row_order(table):
    def get_fingerprint(values):
        return fingerprint(
            table("x string", [(value,) for value in values]), "x"
        ).columns["x"]

    assert get_fingerprint(["a", "b", None, "a"]) == get_fingerprint(
        [None, "a", "a", "b"]
    )
    variants = [
        ["a", "a", "b"],
        ["a", "b", "b"],
        ["c", "c", "b"],
        ["a", "a", None],
        ["a", "a", ""],
        [],
    ]
    assert len(set(map(get_fingerprint, variants))) == len(variants)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_formatting_is_independent_of_session_time_zone(table, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    dst_gap_timestamp = datetime(2016, 3, 13, 2, 30, 0, 120)
    df = table(
        "wall timestamp_ntz, instant timestamp",
        [(dst_gap_timestamp, datetime(2016, 1, 1, tzinfo=UTC))],
    )
    expected = [
        ("wall", "2016-03-13 02:30:00.000120", 1, 1),
        ("instant", "2016-01-01 00:00:00.000000", 1, 1),
    ]
    assert_rows(value_counts(df, df.columns), expected)


def test_running_stddev_is_numerically_stable_for_large_values(table):
    df = table(
        "day int, x bigint",
        [(0, None), (1, 10**12), (2, 10**12 + 2), (3, None), (4, 10**12 + 4)],
    )
    result = running_statistics(df, "x", df.day, "day").select("day", "std")
    assert_rows(result, [(0, None), (1, None), (2, 2**0.5), (3, 2**0.5), (4, 2.0)])


def test_prepared_table_profile(spark, data_dir):
    summary_df = profiling.fingerprint_prepared_table(spark, data_dir)
    assert_matches_sql(
        summary_df.drop("fingerprint"), profiling_sql.LONG_TABLE_PROFILE, data_dir
    )
    assert len({row.fingerprint for row in summary_df.collect()}) == 4


def test_documents_contain_statistics_or_all_value_counts_at_any_cardinality(
    spark, medium_dir
):
    documents = defaultdict(list)
    for row in profiling.fingerprint_documents(spark, medium_dir).collect():
        documents[row.column_name].append(json.loads(row.document))
    reports = connect_duckdb(medium_dir).sql("FROM daily_sales").df()
    assert set(documents) == set(reports.columns)
    assert all(
        list(part) == sorted(part) and part["n_rows"] == len(reports)
        for part in chain(*documents.values())
    )
    expected = {
        "n_rows": len(reports),
        **reports.revenue.agg(["max", "mean", "min", "std"]),
    }
    assert documents["revenue"] == [pytest.approx(expected)]

    received_times = reports.received_at.dt.strftime("%Y-%m-%d %H:%M:%S.%f")
    assert received_times.nunique() > 2000 and len(documents["received_at"]) > 1
    for values in (reports.note, received_times):
        counts = [
            count
            for part in documents[values.name]
            for count in part["value_counts"].items()
        ]
        assert sorted(counts) == sorted(values.value_counts().items())


def test_documents_for_all_null_columns(table):
    documents_df = (
        profile(table("n int, text string", [(None, None)]), ["n", "text"])
        .documents()
        .select("document")
    )
    null_stats_json = '{"max":null,"mean":null,"min":null,"n_rows":1,"std":null}'
    assert_rows(documents_df, [(null_stats_json,), ('{"n_rows":1,"value_counts":{}}',)])


def test_feature_identities(spark, odd_dir):
    rows = reuse.feature_identities(spark, odd_dir).collect()
    assert [(row.kind, row.inputs, row.window_size) for row in rows] == [
        ("rolling_avg", "sales", 1000),
        ("rolling_avg", "sales", 28),
        ("group_avg", "item_id,sales", None),
        ("group_avg", "store_id,sales", None),
        ("daily_trend", "store_id,date,sales", 30),
    ]
    assert len({row.feature_key for row in rows}) == 5
    [(n_reports,)] = (
        connect_duckdb(odd_dir)
        .sql("SELECT count(DISTINCT report_id) FROM daily_sales")
        .fetchall()
    )
    assert all(
        row.n_rows == n_reports
        and json.loads(row.identifier)["name"] == row.feature_name
        for row in rows
    )


@pytest.fixture(params=["medium_dir", "odd_dir"])
def sketched_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_within_five_percent(spark, sketched_dir):
    rows = profiling.approx_distinct_profile(spark, sketched_dir).collect()
    assert len(rows) == 7
    for name, n_values, estimate in rows:
        [exact] = (
            connect_duckdb(sketched_dir)
            .sql(f"SELECT count({name}), count(DISTINCT {name}) FROM daily_sales")
            .fetchall()
        )
        assert (n_values, estimate) == (
            exact[0],
            pytest.approx(exact[1], rel=0.05, abs=2),
        )


def test_frequent_values_are_complete_and_within_tolerance(spark, sketched_dir):
    estimates = {
        row[:2]: row[2:]
        for row in profiling.approx_frequent_values(spark, sketched_dir).collect()
    }
    exact = connect_duckdb(sketched_dir).sql(
        f"""SELECT column_name, value, value_count, sum(value_count) OVER (PARTITION BY column_name)
            FROM ({profiling_sql.TEXT_COUNTS}) WHERE column_name != 'id'"""
    )
    for name, value, count, n_values in exact.fetchall():
        if (name, value) in estimates:
            assert count >= 0.005 * n_values
            assert estimates.pop((name, value)) == (
                n_values,
                pytest.approx(count, abs=0.005 * n_values),
            )
        else:
            assert count < 0.01 * n_values
    assert not estimates


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END AS x"
    df = spark.range(500_000).selectExpr(value_expr, "string(NULL) AS blank")
    ((_, value, n_values, count),) = frequent_values(df, df.columns).collect()
    assert (value, n_values, count) == (
        "frequent",
        500_000,
        pytest.approx(5000, abs=625),
    )
    assert approx_distinct(df, df.columns).collect() == [
        ("x", 500_000, pytest.approx(493_002, rel=0.03)),
        ("blank", 0, 0),
    ]


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, sketched_dir):
    prices_by_store = connect_duckdb(sketched_dir).sql(
        "SELECT store_id, list(sell_price) FROM (SELECT DISTINCT * FROM sell_prices)"
        " WHERE isfinite(sell_price) GROUP BY ALL"
    )
    prices = dict(prices_by_store.fetchall())
    rows = profiling.approx_quantile_profile(spark, sketched_dir).collect()
    assert len(rows) == 5 * len(prices)
    for store, percentile, n_values, price in rows:
        assert price in prices[store] and n_values == len(prices[store])
        assert (
            sum(other < price for other in prices[store])
            <= (percentile / 100 + 0.005) * n_values + 1
        )
        assert (
            sum(other <= price for other in prices[store])
            >= (percentile / 100 - 0.005) * n_values - 1
        )
