"""Helpers for reading tables and writing job outputs as Parquet or CSV."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from modelmill.functions.columns import column
from modelmill.functions.hashing import rows_digest
from modelmill.functions.times import to_utc_timestamp_ntz
from modelmill.session import run_concurrently, new_scratch_path
from modelmill.sources import files

Source = DataFrame | str

_QUERY_PATTERN = re.compile(r"[\s(]*(?:select|with|from|table|values)\s", re.IGNORECASE)
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?part-|\w+=|_temporary|\.spark-staging")
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}

# A group's directory name is a readable prefix of its value plus a digest for uniqueness.
_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9]+"
_READABLE_PREFIX_LENGTH = 48
_DIGEST_LENGTH = 16


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a DataFrame, a SQL query, a Parquet path (anything with a slash) or a catalog table."""
    if isinstance(source, DataFrame):
        df = source
    elif _QUERY_PATTERN.match(source):
        df = spark.sql(source)
    elif "/" in source:
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return with_utc_times(df)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`."""
    return with_utc_times(spark.read.parquet(f"{folder}/{name}.parquet"))


def with_utc_times(rows: DataFrame) -> DataFrame:
    """Convert TIMESTAMP columns to TIMESTAMP_NTZ in UTC, the representation all jobs use."""
    timestamp_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, TimestampType)
    ]
    if not timestamp_cols:
        return rows
    return rows.withColumns(
        {name: to_utc_timestamp_ntz(column(name)) for name in timestamp_cols}
    )


def create_local_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, with a size known to the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: accurate for stored and in-memory tables, high otherwise."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def compute_table_digest(rows: DataFrame) -> str:
    """Return a digest of the table's content, independent of row order and partitioning."""
    return rows.agg(rows_digest(*map(column, rows.columns))).first()[0]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits so that expensive per-row work uses every core.

    Large inputs already have enough splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if the contents of `path` do not look like Spark output."""
    spark = rows.sparkSession
    if files.exists(spark, path) and not files.exists(spark, f"{path}/_SUCCESS"):
        unexpected_names = [
            name
            for name in files.list_names(spark, path)
            if not _SPARK_OUTPUT_PATTERN.match(name)
        ]
        if unexpected_names:
            raise FileExistsError(
                f"{path} holds {unexpected_names[0]}, so it is not an output to replace"
            )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: Any
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    safe_overwrite_writer(rows, path).options(**options).parquet(
        path, partitionBy=list(partition_by)
    )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*map(column, rows.columns)) if partition_by else written_df


def write_report(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str, path: str
) -> DataFrame:
    """Write a small in-memory result as a single-file Parquet table."""
    return write_table(create_local_table(spark, rows, schema).coalesce(1), path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows in the shared scratch directory, where they survive executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def write_bucketed(rows: DataFrame, key: str, label: str) -> DataFrame:
    """Materialize rows bucketed by `key`, so that later joins on it do not shuffle them.

    Spark stores bucketing metadata in the catalog, so the output is registered as a table named after its directory.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, label)
    name = path.rpartition("/")[2].replace("-", "_")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).saveAsTable(
        name, "parquet", path=path
    )
    return spark.table(name)


def get_file_fingerprints(rows: DataFrame, partition_col: str) -> dict[str, str]:
    """Return digests of a table's file paths, sizes and modification times, without reading the files.

    Digests are keyed by `partition_col` value. A table not partitioned by it has a single digest under ''.
    """
    if not (paths := rows.inputFiles()):
        return {}
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths]
    files_df = rows.sparkSession.read.format("binaryFile").load(escaped_paths)
    partition_value = regexp_extract("path", f"/{partition_col}=([^/]*)/", 1)
    fingerprints_df = files_df.groupBy(partition_value).agg(
        rows_digest("path", "length", "modificationTime")
    )
    return {
        unquote(partition_value): fingerprint
        for partition_value, fingerprint in fingerprints_df.collect()
    }


def _group_folder_name(value: Column) -> Column:
    prefix = substring(
        regexp_replace(value, _UNSAFE_CHARS_PATTERN, "_"), 1, _READABLE_PREFIX_LENGTH
    )
    return concat_ws("-", prefix, substring(sha2(value, 256), 1, _DIGEST_LENGTH))


def group_folder(path: str, value: str) -> str:
    """Return the partition directory that `write_groups` uses for `value`."""
    prefix = re.sub(_UNSAFE_CHARS_PATTERN, "_", value)[:_READABLE_PREFIX_LENGTH]
    digest = hashlib.sha256(value.encode()).hexdigest()[:_DIGEST_LENGTH]
    return f"{path}/folder={prefix}-{digest}"


def write_groups(rows: DataFrame, path: str, group_col: str) -> DataFrame:
    """Write one partition per `group_col` value using dynamic overwrite, and return the whole table.

    Values are also stored in the data files, so empty, long and special-character values round-trip unchanged.
    """
    spark = rows.sparkSession
    output_df = rows.withColumn("folder", _group_folder_name(col(group_col)))
    writer = safe_overwrite_writer(output_df, path).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, partitionBy="folder")
    return spark.read.schema(output_df.schema).parquet(path).select(*rows.columns)


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers. Nulls become empty fields and whitespace is preserved."""
    safe_overwrite_writer(rows, path).partitionBy(*partition_by).csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        **_CSV_DIALECT,
    )


def write_split_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files named `<split>-*.csv`, for readers that select files by name."""
    spark = rows.sparkSession
    write_csv(rows, path, partition_by=["split"])
    rename_tasks = [
        partial(
            files.rename,
            spark,
            f"{path}/{folder}",
            name,
            name.replace("part", split, 1),
        )
        for folder in files.list_names(spark, path)
        if (split := folder.partition("split=")[2])
        for name in files.list_names(spark, f"{path}/{folder}")
        if name.startswith("part")
    ]
    run_concurrently(spark, rename_tasks, parallelism=32)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str, **options: Any
) -> DataFrame:
    """Read CSV files with headers and multiline quoted fields, failing on malformed records."""
    defaults = {**_CSV_DIALECT, "multiLine": True, "mode": "FAILFAST"}
    return spark.read.csv(path, schema=schema, **{**defaults, **options})
