"""Shared streaming utilities: file sources, deduplication, triggers and sinks."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from modelmill.sources import files
from modelmill.sources.landing import as_lines
from modelmill.sources.tables import estimate_size_bytes, create_local_table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BYTES_PER_STATE_PARTITION = 2**30
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatchConfig:
    """Trigger interval and sizing settings for micro-batches.

    With an `interval`, such as "1 minute", a job runs indefinitely. Without one it processes the
    available files and then stops. `state_partitions` defaults to the session's shuffle
    partition count; Spark does not allow it to change after a job's first start.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
    state_partitions: int | None = None


def replay_table(
    spark: SparkSession,
    folder: str,
    name: str,
    start_job: Callable[..., StreamingQuery],
    **kwargs: Any,
) -> None:
    """Stream `<folder>/<name>.parquet` through a job, scaling the state partition count to the table size."""
    size_bytes = estimate_size_bytes(
        spark.read.format("binaryFile").load(f"{folder}/{name}.parquet")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_STATE_PARTITION
    )
    # Use a glob so the source can be either a single file or a directory.
    source = f"{folder}/{{{name}.parquet}}"
    start_job(
        spark,
        source,
        cadence=MicroBatchConfig(state_partitions=num_partitions),
        **kwargs,
    ).awaitTermination()


def _build_stream_reader(
    spark: SparkSession, cadence: MicroBatchConfig
) -> DataStreamReader:
    # The default maxFileAge would skip files more than a week older than the newest one.
    return spark.readStream.options(
        maxFilesPerTrigger=cadence.files_per_batch, maxFileAge="36500d"
    )


def read_parquet_stream(
    spark: SparkSession, source: str, schema: str, cadence: MicroBatchConfig
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in `source`."""
    return _build_stream_reader(spark, cadence).schema(schema).parquet(source)


def read_line_stream(
    spark: SparkSession, source: str, cadence: MicroBatchConfig
) -> DataFrame:
    """Stream lines from the text files that arrive in `source`."""
    return as_lines(_build_stream_reader(spark, cadence).text(source, lineSep="\n"))


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on an integer `key`, regardless of how late duplicates arrive.

    There is no watermark, so the state store holds every key ever seen, evenly partitioned by key. Spark
    does no map-side deduplication before the shuffle, so each task deduplicates its Arrow batches first;
    otherwise a heavily duplicated key would overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    cadence: MicroBatchConfig,
) -> StreamingQuery:
    trigger = (
        {"processingTime": cadence.interval}
        if cadence.interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **trigger
    )
    # A query copies the session config at startup, so the override can be reverted once it has started.
    with _QUERY_START_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, cadence.state_partitions or original_partitions
        )
        try:
            return writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def append_to_table(
    stream_df: DataFrame,
    output: str,
    name: str,
    cadence: MicroBatchConfig,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to `<output>/<name>`. The sink's metadata log provides exactly-once semantics."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{output}/{name}")
    return _start_query(
        stream_df.sparkSession, writer.partitionBy(*partition_by), output, cadence
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    cadence: MicroBatchConfig,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `process_batch`, which must be idempotent."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(stream_df.sparkSession, writer, output, cadence)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stream's output table, returning an empty DataFrame before the first batch."""
    empty_df = create_local_table(spark, [], schema)
    if not files.exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)
