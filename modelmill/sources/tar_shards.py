"""Read and write tar shards. A sample consists of consecutive `<key>.<extension>` members with the same key."""

from __future__ import annotations

import io
import itertools
import posixpath
import tarfile
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, shiftright

from modelmill.functions.columns import column, named
from modelmill.sources import files

MAX_SHARD_BYTES = 2**29

_SAMPLE_SCHEMA = (
    "shard_path string, sample_key string, members map<string, binary>, error string"
)
_ARROW_SAMPLE_SCHEMA = pa.schema(
    {
        "shard_path": pa.string(),
        "sample_key": pa.string(),
        "members": pa.map_(pa.string(), pa.binary()),
        "error": pa.string(),
    }
)


def pack_shards(
    samples_df: DataFrame, folder: str, members: Mapping[str, Column]
) -> int:
    """Pack samples into one tar file per `shard_path` under `folder`, ordered by `sample_key`.

    `members` maps each extension to a binary or string column; null members are skipped. Each
    task holds one shard in memory at a time. Returns the number of shards.
    """
    root = files.qualify_path(samples_df.sparkSession, folder)
    extensions = list(members)

    def pack_shard(shard: pa.Table) -> pa.Table:
        _write_shard(shard, root, extensions)
        return shard.select(["shard_path"])[:1]

    shard_groups = samples_df.select(
        "shard_path", "sample_key", *_member_columns(members)
    ).groupBy("shard_path")
    return shard_groups.applyInArrow(pack_shard, "shard_path string").count()


def pack_by_index(
    rows: DataFrame,
    index: DataFrame,
    key: str,
    key_hash: Column,
    folder: str,
    members: Mapping[str, Column],
) -> int:
    """Pack shards, looking up `shard_path` and `sample_key` in an `index` too large to broadcast.

    `key_hash` is a 64-bit hash of the unique `key`, and each shard covers a contiguous hash range. Rows
    and index entries are co-partitioned by hash range and packed within each partition. Only shards
    that span partitions are shuffled again. Returns the number of such shards.
    """
    root = files.qualify_path(rows.sparkSession, folder)
    extensions = list(members)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = shiftright(
        (shiftright(key_hash, 32) + 2**31) * num_partitions, 32
    ).cast("int")
    shard_window = Window.partitionBy("shard_path")
    spans_partitions = F.min(partition_id).over(shard_window) < F.max(
        partition_id
    ).over(shard_window)
    entries_df = index.select(
        key, "shard_path", "sample_key", spans_partitions.alias("divided")
    )
    combined_df = rows.select(key, *_member_columns(members)).unionByName(
        entries_df, allowMissingColumns=True
    )
    # Unlike a join on the key, this aggregation preserves the hash-range partitioning.
    samples_df = (
        combined_df.withColumn("part", partition_id)
        .repartitionById(num_partitions, "part")
        .groupBy("part", key)
        .agg(
            *[
                first(column(name), ignorenulls=True).alias(name)
                for name in combined_df.columns[1:]
            ]
        )
        .dropna(subset="shard_path")
        .drop(key)
    )

    def pack_if_complete(shard: pa.Table) -> pa.Table:
        if shard["divided"][0].as_py():
            return shard
        _write_shard(shard, root, extensions)
        return shard[:0]

    remaining_df = samples_df.groupBy("part", "shard_path").applyInArrow(
        pack_if_complete, samples_df.schema
    )
    return pack_shards(
        remaining_df, folder, {extension: column(extension) for extension in extensions}
    )


def _member_columns(members: Mapping[str, Column]) -> list[Column]:
    return named(
        {extension: value.cast("binary") for extension, value in members.items()}
    )


def _write_shard(shard: pa.Table, root: str, extensions: Sequence[str]) -> None:
    content = io.BytesIO()
    with tarfile.open(fileobj=content, mode="w") as archive:
        for sample in shard.sort_by("sample_key").to_pylist():
            for extension in extensions:
                if sample[extension] is not None:
                    member = tarfile.TarInfo(f"{sample['sample_key']}.{extension}")
                    member.size = len(sample[extension])
                    archive.addfile(member, io.BytesIO(sample[extension]))
    files.write_from_task(
        f"{root}/{shard['shard_path'][0].as_py()}", content.getvalue()
    )


def read_shards(
    spark: SparkSession, folder: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Read all tar files under `folder` into one row per sample, with `members` keyed by extension.

    A corrupt shard yields the samples before the corruption, then one `error` row. Each shard is loaded
    fully into memory, so shards larger than `max_bytes` are not opened and yield only an `error` row.
    """

    def unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                samples = [
                    {"shard_path": path, **sample}
                    for sample in _iter_samples(content.as_py())
                ]
                yield pa.RecordBatch.from_pylist(samples, _ARROW_SAMPLE_SCHEMA)

    shards_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.tar", recursiveFileLookup=True
    )
    within_limit = col("length") <= max_bytes
    error = lit(f"the shard has more than {max_bytes} bytes")
    samples_df = (
        shards_df.filter(within_limit)
        .select("path", "content")
        .mapInArrow(unpack_shards, _SAMPLE_SCHEMA)
    )
    oversized_df = shards_df.filter(~within_limit).select(
        col("path").alias("shard_path"), error.alias("error")
    )
    return samples_df.unionByName(oversized_df, allowMissingColumns=True)


def _split_key_and_extension(member: tarfile.TarInfo) -> tuple[str, str]:
    folder, name = posixpath.split(member.name)
    stem, _, extension = name.partition(".")
    return posixpath.join(folder, stem), extension.lower()


def _iter_samples(content: bytes) -> Iterator[dict]:
    try:
        with tarfile.open(
            fileobj=io.BytesIO(content), mode="r:", errors="replace"
        ) as archive:
            regular_files = (member for member in archive if member.isfile())
            for key, group in itertools.groupby(
                regular_files, lambda m: _split_key_and_extension(m)[0]
            ):
                members = {
                    _split_key_and_extension(m)[1]: archive.extractfile(m).read()
                    for m in group
                }
                yield {"sample_key": key, "members": members}
            # tarfile treats a truncated or corrupt header as the end of the archive.
            if not content.startswith(bytes(tarfile.BLOCKSIZE), archive.offset):
                raise tarfile.ReadError("the archive has no end marker")
    except tarfile.TarError as error:
        yield {"error": str(error)}
