"""Streaming jobs that process storage events for created or updated files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from modelmill.functions.times import epoch_micros
from modelmill.session import new_scratch_path
from modelmill.streaming import core
from modelmill.streaming.core import MicroBatchConfig
from modelmill.streaming.upserts import UpsertTable

EVENT_SCHEMA = (
    "event_id long, bucket_name string, object_name string, metageneration long, "
    "time_created timestamp_ntz, updated timestamp_ntz, file_text string"
)
_REQUEST_SCHEMA = "event_id long, file_uri string, metageneration long, created_micros long, updated_micros long"
_CATALOG_SCHEMA = (
    "bucket_name string, object_name string, event_id long, metageneration long, "
    "created_micros long, updated_micros long, file_text string, event_count long"
)
_FILE_KEY_COLUMNS = ("bucket_name", "object_name")


def _read_event_stream(
    spark: SparkSession, source: str, cadence: MicroBatchConfig
) -> DataFrame:
    timestamp_cols = {
        "created_micros": epoch_micros("time_created"),
        "updated_micros": epoch_micros("updated"),
    }
    events_df = core.read_parquet_stream(spark, source, EVENT_SCHEMA, cadence)
    return events_df.withColumns(timestamp_cols).drop("time_created", "updated")


def start_run_requests(
    spark: SparkSession,
    source: str,
    output: str,
    cadence: MicroBatchConfig = MicroBatchConfig(),
    scheme: str = "store",
) -> StreamingQuery:
    """Append one run request per event to `<output>/run_requests`, with the file's URI and timestamps."""
    uri = concat(lit(f"{scheme}://"), "bucket_name", lit("/"), "object_name")
    requests_df = _read_event_stream(spark, source, cadence).select(
        "event_id",
        uri.alias("file_uri"),
        "metageneration",
        "created_micros",
        "updated_micros",
    )
    deduplicated_df = core.deduplicate_stream(requests_df, "event_id")
    return core.append_to_table(deduplicated_df, output, "run_requests", cadence)


def read_run_requests(spark: SparkSession, output: str) -> DataFrame:
    """Read the run requests written so far."""
    return core.read_output(spark, f"{output}/run_requests", _REQUEST_SCHEMA)


def _get_catalog_table(output: str) -> UpsertTable:
    return UpsertTable(f"{output}/catalog", _CATALOG_SCHEMA, _FILE_KEY_COLUMNS)


def start_catalog(
    spark: SparkSession,
    source: str,
    output: str,
    cadence: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Upsert each file's latest event and event count into `<output>/catalog`.

    The latest event is chosen by update time, with ties broken by highest metageneration, then event ID.
    This is a max aggregation, so the result is independent of arrival order.
    """
    ordering_cols = ["updated_micros", "metageneration", "event_id"]
    latest_df = (
        core.deduplicate_stream(_read_event_stream(spark, source, cadence), "event_id")
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(
            F.max(struct(*ordering_cols, "created_micros", "file_text")).alias(
                "current"
            ),
            count("*").alias("event_count"),
        )
        .select(*_FILE_KEY_COLUMNS, "current.*", "event_count")
    )
    return core.for_each_batch(
        latest_df, _get_catalog_table(output).upsert, output, cadence
    )


def read_catalog(spark: SparkSession, output: str) -> DataFrame:
    """Read the current file catalog."""
    return _get_catalog_table(output).read(spark)


def stream_file_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the storage events and return one run request per distinct event."""
    output = new_scratch_path(spark, "file-arrivals")
    core.replay_table(
        spark, sf_dir, "storage_events", start_run_requests, output=output
    )
    return read_run_requests(spark, output)


def stream_file_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the storage events and return the latest version of each file."""
    output = new_scratch_path(spark, "file-catalog")
    core.replay_table(spark, sf_dir, "storage_events", start_catalog, output=output)
    return read_catalog(spark, output)
