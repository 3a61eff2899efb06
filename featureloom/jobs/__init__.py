"""Built-in jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Jobs that write tables also accept an `output` directory, which defaults to a new subdirectory of
`spark.checkpoint.dir`. The `*_sql` modules contain equivalent DuckDB queries, which the tests
use as reference implementations.
"""
