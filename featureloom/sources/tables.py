"""Read and write plain Parquet tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureloom.functions.columns import ColumnNames, col, names, quote
from featureloom.functions.digests import digest
from featureloom.sources import filesystem

SUCCESS_MARKER = "_SUCCESS"
_BUCKETS_FILE = "_buckets.json"

WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # Delta encoding stores row positions and other evenly increasing keys very compactly.
    "parquet.writer.version": "v2",
}


@dataclass(frozen=True)
class GridLayout:
    """Dense grid with one row per line (time series) and `date`. The zero-based `position` orders by date, then line.

    `line_columns` are constant within a line. `line_order` is a digest of the line ranks, which are the same on every date.
    """

    position: str
    date: str
    n_lines: int
    n_days: int
    line_columns: list[str]
    line_order: str


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on one column. Tables with the same spec can be joined on that column without a shuffle.

    If `grid` is set, the bucket column identifies the grid's lines.
    """

    column: str
    count: int
    grid: GridLayout | None = None

    @property
    def row_key(self) -> str:
        """The key column for storing a row-level feature in these buckets."""
        return self.grid.position if self.grid else self.column


@dataclass(frozen=True)
class StoredTable:
    """All `rows` of the Parquet file or directory at `path`. A registry computes their fingerprints once and caches them.

    Tables written by this library are immutable. Use `read` to open an external table, which is never modified.
    """

    rows: DataFrame
    path: str
    stamp: str = field(default="as-written", kw_only=True)
    key: tuple[str, ...] = field(default=(), kw_only=True)
    buckets: BucketSpec | None = field(default=None, kw_only=True)

    @staticmethod
    def read(spark: SparkSession, path: str, key: ColumnNames = ()) -> StoredTable:
        """Read the current contents of a file or directory. Cached fingerprints are ignored if the files have changed.

        Pass `key` if rows that share it are always exact duplicates. Each column is then scanned for fingerprinting
        only once, rather than once for every set of columns that a feature combines it with.
        """
        fingerprint = fingerprint_files(spark, [path])
        return StoredTable(
            spark.read.parquet(path), path, stamp=fingerprint, key=names(key)
        )


def as_dataframe(data: DataFrame | StoredTable) -> DataFrame:
    """Unwrap a `StoredTable`, or return a DataFrame unchanged."""
    return data.rows if isinstance(data, StoredTable) else data


def fingerprint_files(
    spark: SparkSession, paths: Sequence[str], settings: str = ""
) -> str:
    """Return a fingerprint of `settings` and the path, size and modification time of every data file."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    hashes_df = files_df.select(
        xxhash64("path", "length", "modificationTime", lit(settings)).alias("hash")
    )
    return hashes_df.agg(digest("hash")).first()[0]


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return spark.read.parquet(table_path(folder, name))


def write_table(
    df: DataFrame,
    path: str,
    buckets: BucketSpec | None = None,
    sort_by: ColumnNames = (),
) -> DataFrame:
    """Write a new table with a success marker and read it back. Fails if the path already exists.

    `sort_by` sorts the rows within each bucket.
    """
    spark = df.sparkSession
    if buckets is None:
        df.write.options(**WRITE_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    writer = df.repartition(buckets.count, col(buckets.column)).write.bucketBy(
        buckets.count, buckets.column
    )
    if sort_by:
        writer = writer.sortBy(*names(sort_by))
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            path=filesystem.qualify_path(spark, path),
            **WRITE_OPTIONS,
        )
    filesystem.publish_text(
        spark, f"{path}/{_BUCKETS_FILE}", json.dumps(asdict(buckets))
    )
    return read_saved_table(spark, path, df.schema)


def read_bucket_spec(spark: SparkSession, path: str) -> BucketSpec | None:
    """Return the bucket spec saved by `write_table`, or None if the table is not bucketed."""
    spec_path = f"{path}/{_BUCKETS_FILE}"
    if not filesystem.exists(spark, spec_path):
        return None
    spec = json.loads(filesystem.read_text(spark, spec_path))
    return BucketSpec(
        spec["column"],
        spec["count"],
        GridLayout(**spec["grid"]) if spec.get("grid") else None,
    )


def read_saved_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table written by `write_table`, exposing its bucketing metadata to Spark."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if not (buckets := read_bucket_spec(spark, path)):
        return df
    location = (
        filesystem.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({quote(buckets.column)}) INTO {buckets.count} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing requires the catalog. Dropping the external table keeps its files."""
    table_name = f"featureloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
