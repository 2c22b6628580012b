"""Read text files from a landing directory into a DataFrame of lines.

All record readers take a DataFrame with `line_id` (unique), `file_path`, `first_line` (true for the
first line of a file) and `line_text`. It is read either directly from the files or from an
archive table with one row per line.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, left, length, when, zeroifnull

from modelmill.functions.text import last_segment, matching_prefix
from modelmill.operators.joins import lookup_join
from modelmill.session import new_scratch_path
from modelmill.sources import files
from modelmill.sources.tables import estimate_size_bytes, load_table, materialize

Lines = DataFrame | str | Sequence[str]

ARCHIVE_SCHEMA = (
    "line_id long, feed string, file_path string, line_no long, line_text string"
)
LINES_SCHEMA = "line_id long, file_path string, first_line boolean, line_text string"
SPLIT_FILE_GLOB = "{train,test}*"

# Restored parts default to the estimated number of archive lines per core, clamped to these bounds.
_LINES_PER_PART_BOUNDS = (2_000, 500_000)
_STORED_BYTES_PER_LINE = 100


def read_lines(
    spark: SparkSession,
    source: Lines,
    name_pattern: str = "*",
    uri_to_path: Callable[[str], str] = unquote,
) -> DataFrame:
    """Read lines from files, directories or globs, given as a list or a comma-separated string.

    Only files whose name matches `name_pattern` are read. `uri_to_path` maps a file's URI to its
    `file_path`. A DataFrame is assumed to contain lines already and is returned unchanged.
    """
    if isinstance(source, DataFrame):
        return source
    return as_lines(_read_text(spark, source, name_pattern), uri_to_path)


def read_numbered_lines(spark: SparkSession, source: Lines) -> DataFrame:
    """Like `read_lines`, but add a 1-based `line_no` per file. A DataFrame source must already have it.

    Large files are still read in parallel: each task numbers the lines in its block, and these are
    offset by the cumulative line count of the file's preceding blocks.
    """
    if isinstance(source, DataFrame):
        return source
    lines = materialize(
        _with_line_positions(_read_text(spark, source, "*"), unquote), "lines"
    )
    block_keys = ["file_path", "offset"]
    window = (
        Window.partitionBy("file_path")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_offsets = (
        lines.groupBy(*block_keys)
        .count()
        .select(*block_keys, zeroifnull(F.sum("count").over(window)).alias("earlier"))
    )
    line_no = (col("earlier") + col("position") + 1).alias("line_no")
    joined_df = lookup_join(lines, materialize(line_offsets, "blocks"), block_keys)
    return joined_df.select("line_id", "file_path", "first_line", "line_text", line_no)


def _read_text(
    spark: SparkSession, source: str | Sequence[str], name_pattern: str
) -> DataFrame:
    paths = (
        re.split(r",(?![^{]*\})", source) if isinstance(source, str) else list(source)
    )
    return spark.read.text(
        paths, lineSep="\n", pathGlobFilter=name_pattern, recursiveFileLookup=True
    )


def as_lines(
    text_df: DataFrame, uri_to_path: Callable[[str], str] = unquote
) -> DataFrame:
    """Convert a batch or streaming Spark text source to a DataFrame of lines."""
    return _with_line_positions(text_df, uri_to_path).drop("offset", "position")


def _with_line_positions(
    text_df: DataFrame, uri_to_path: Callable[[str], str]
) -> DataFrame:
    """Return lines with their block's byte `offset` in the file and their `position` in that block."""
    block_lines = text_df.select(
        concat_ws(" ", "_metadata.file_block_start", "_metadata.file_path").alias(
            "block"
        ),
        when(col("value").endswith("\r"), left("value", length("value") - 1))
        .otherwise(col("value"))
        .alias("line_text"),
    )
    schema = f"{LINES_SCHEMA}, offset long, position long"
    return block_lines.mapInArrow(
        lambda batches: _number_lines(batches, uri_to_path), schema
    )


def read_split_lines(spark: SparkSession, source: Lines) -> DataFrame:
    """Read lines from files whose name starts with 'train' or 'test', adding that prefix as `split`."""
    split = matching_prefix(last_segment("file_path"), ["train", "test"])
    return (
        read_lines(spark, source, SPLIT_FILE_GLOB)
        .withColumn("split", split)
        .dropna(subset="split")
    )


def _number_lines(
    batches: Iterator[pa.RecordBatch], uri_to_path: Callable[[str], str]
) -> Iterator[pa.RecordBatch]:
    """Number the lines in each file block. Tasks read a block in order, so no shuffle is needed."""
    current_block, lines_seen = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch["block"])
        run_ends = runs.run_ends.to_pylist()
        for block, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            if block != current_block:
                current_block, lines_seen = block, 0
            offset, uri = block.split(" ", 1)
            positions = lines_seen + np.arange(end - start)
            lines_seen += end - start
            first_id = (
                int.from_bytes(hashlib.sha256(block.encode()).digest()[:8], "big") >> 2
            )
            yield pa.record_batch(
                {
                    "line_id": first_id + positions,
                    "file_path": pa.repeat(uri_to_path(uri), end - start),
                    "first_line": (positions == 0) & (offset == "0"),
                    "line_text": batch["line_text"][start:end],
                    "offset": pa.repeat(int(offset), end - start),
                    "position": positions,
                }
            )


def _load_feed(spark: SparkSession, warehouse_dir: str, feed: str) -> DataFrame:
    return load_table(spark, warehouse_dir, "file_lines").filter(col("feed") == feed)


def read_archived_lines(
    spark: SparkSession, warehouse_dir: str, feed: str
) -> DataFrame:
    """Read the lines of one feed from the `file_lines` archive table in `warehouse_dir`."""
    first_line = (col("line_no") == 1).alias("first_line")
    return _load_feed(spark, warehouse_dir, feed).select(
        "line_id", "file_path", first_line, "line_text"
    )


def restore_files(
    archive: DataFrame,
    output_dir: str,
    header: str | None = None,
    lines_per_part: int | None = None,
) -> int:
    """Restore archived lines to `<output_dir>/<part>/<file path>` and return the number of files written.

    Large files are split into parts, so no task holds more than `lines_per_part` lines even when
    file sizes are skewed. `header` is prepended to each part that lacks the file's first line.
    """
    spark = archive.sparkSession
    root = files.qualify_path(spark, output_dir)
    lines_per_core = (
        estimate_size_bytes(archive)
        / _STORED_BYTES_PER_LINE
        / spark.sparkContext.defaultParallelism
    )
    lines_per_part = lines_per_part or int(
        np.clip(lines_per_core, *_LINES_PER_PART_BOUNDS)
    )

    def write_part(part: pa.Table) -> pa.Table:
        part = part.sort_by("line_no")
        first_row = part.slice(0, 1).to_pylist()[0]
        lines = part["line_text"].to_pylist()
        if header is not None and first_row["line_no"] != 1:
            lines.insert(0, header)
        relative_path = _escape_path(
            f"part-{first_row['part']}/{first_row['file_path']}"
        )
        files.write_from_task(
            f"{root}/{relative_path}", "\r\n".join([*lines, ""]).encode()
        )
        return pa.table({"name": [relative_path]})

    part_index = floor((col("line_no") - 1) / lines_per_part).alias("part")
    parts = archive.select("file_path", part_index, "line_no", "line_text").groupBy(
        "file_path", "part"
    )
    file_count = parts.applyInArrow(write_part, "name string").count()
    files.write_bytes(spark, f"{output_dir}/_SUCCESS", b"")
    return file_count


def _escape_path(path: str) -> str:
    """Escape a path to prevent directory traversal and segments that Spark treats as hidden."""
    return re.sub("%2F(?=[A-Za-z0-9])", "/", quote(path, safe=""))


def restore_and_read_lines(
    spark: SparkSession,
    warehouse_dir: str,
    feed: str,
    header: str | None = None,
    name_pattern: str = "*",
) -> DataFrame:
    """Restore an archived feed to files and read them back, preserving the original `file_path`."""
    landing_dir = new_scratch_path(spark, "landing")
    restore_files(_load_feed(spark, warehouse_dir, feed), landing_dir, header)
    dir_marker = landing_dir.rpartition("/")[2] + "/"

    def get_archived_path(uri: str) -> str:
        relative_path = unquote(uri).partition(dir_marker)[2]
        return unquote(relative_path).partition("/")[2]

    return read_lines(spark, [landing_dir], name_pattern, get_archived_path)
