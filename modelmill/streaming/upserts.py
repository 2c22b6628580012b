"""A keyed Parquet table that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from modelmill.operators.ordering import top_per_group
from modelmill.sources import files
from modelmill.sources.tables import create_local_table, write_table

_CHANGES, _SNAPSHOT = "_CHANGES", "_SNAPSHOT"


@dataclass(frozen=True)
class UpsertTable:
    """Merge-on-read table: each batch writes a directory of changed rows, and reads take the latest row per key.

    Write cost scales with the number of changed rows, not the table size. A full snapshot is written
    every `snapshot_every` batches to limit how much a read has to merge; directories older than the
    latest snapshot are no longer read and can be expired. A batch is committed once its marker file is
    written, so partial writes are invisible and replays are idempotent. The `partition_by` columns
    must be a subset of `keys`, and reads that filter on them benefit from partition pruning.
    """

    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 32
    partition_by: Sequence[str] = ()

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _marker(self, spark: SparkSession, batch_id: int) -> str | None:
        batch_dir = self._folder(batch_id)
        return next(
            (
                m
                for m in (_CHANGES, _SNAPSHOT)
                if files.exists(spark, f"{batch_dir}/{m}")
            ),
            None,
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Keys must be unique within `df`."""
        spark = df.sparkSession
        if self._marker(spark, batch_id):
            # A replayed batch must still be evaluated so that Spark commits the streaming state.
            df.write.format("noop").mode("append").save()
            return
        marker = _CHANGES
        if batch_id and batch_id % self.snapshot_every == 0:
            existing_df = self.read(spark, before=batch_id).withColumn("batch", lit(0))
            df = self._latest(existing_df.unionByName(df.withColumn("batch", lit(1))))
            marker = _SNAPSHOT
        partitioned_df = df.repartition(*self.partition_by) if self.partition_by else df
        write_table(partitioned_df, self._folder(batch_id), self.partition_by)
        files.write_bytes(spark, f"{self._folder(batch_id)}/{marker}", b"")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ID `before` if given."""
        dir_names = [
            name
            for name in files.list_names(spark, self.path)
            if name.startswith("batch=")
        ]
        batch_dirs = []
        for batch_id in sorted(
            (int(name.partition("=")[2]) for name in dir_names), reverse=True
        ):
            marker = (
                self._marker(spark, batch_id)
                if before is None or batch_id < before
                else None
            )
            if marker:
                batch_dirs.append(self._folder(batch_id))
            if marker == _SNAPSHOT:
                break
        if not batch_dirs:
            return create_local_table(spark, [], self.schema)
        reader = spark.read.schema(f"{self.schema}, batch long").option(
            "basePath", self.path
        )
        versions_df = reader.parquet(*batch_dirs)
        return (
            self._latest(versions_df)
            if len(batch_dirs) > 1
            else versions_df.drop("batch")
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return top_per_group(versions_df, self.keys, [desc("batch")], 1, "_age").drop(
            "_age", "batch"
        )
