"""Tests for unpivoting wide-format history for a date-partitioned table."""

from pyspark.sql.functions import count, count_distinct, spark_partition_id

from featureloom.operators import history as history_module
from featureloom.operators.history import History
from tests.comparing import assert_rows


def test_unpivot_by_date_limits_rows_and_days_per_partition(spark, monkeypatch):
    monkeypatch.setattr(history_module, "DAYS_PER_PIECE", 3)
    monkeypatch.setattr(history_module, "DATED_ROWS_PER_TASK", 100)
    day_exprs = [
        f"nullif((id + {day}) % 7, 0) AS d_{day}" for day in (*range(1, 10), 15)
    ]
    history = History.from_wide(
        spark.range(200).selectExpr("id AS line_no", *day_exprs)
    )
    long_df = history.to_long_by_date()
    expected_df = history.to_long()
    assert_rows(long_df.select(expected_df.columns), expected_df.collect())
    partition_sizes_df = (
        long_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("*"), count_distinct("date"))
    )
    partition_sizes = partition_sizes_df.collect()
    assert len(partition_sizes) == 24 and all(
        n_rows <= 150 and n_days <= 3 for _, n_rows, n_days in partition_sizes
    )
