"""Single-file I/O on any Spark-supported file system, for fitted state, checkpoints and task output."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from typing import Any

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path, so that paths resolve the same way as in Spark."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _make_temp_path(path: str) -> str:
    """Return a unique sibling path, dot-prefixed so that Spark's readers skip it."""
    folder, name = posixpath.split(path)
    return posixpath.join(
        folder, f".draft-{uuid.uuid4().hex}{posixpath.splitext(name)[1]}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def rename(spark: SparkSession, folder: str, name: str, new_name: str) -> None:
    """Rename a newly written file to its final name within `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, posixpath.join(folder, name))
    if not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, posixpath.join(folder, new_name))[1]
    ):
        raise OSError(f"could not rename {name} to {new_name} in {folder}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so that readers never see partial content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not content:
        fs.create(hadoop_path, True).close()
        return
    _, temp_path = _resolve_hadoop_path(spark, _make_temp_path(path))
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(
            fs.makeQualified(temp_path), fs.makeQualified(hadoop_path), options
        )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value as a JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def write_from_task(qualified_path: str, content: bytes) -> None:
    """Write a file from an executor task, where no SparkSession is available.

    The content is written to a temporary file and then moved into place, so a failed or speculative
    attempt never exposes partial output to readers.
    """
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(/.*)", qualified_path, re.DOTALL
    ).groups(default="")
    arrow_scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    fs, root = arrow_fs.FileSystem.from_uri(f"{arrow_scheme}://{authority}/")
    target_path = root.rstrip("/") + path
    temp_path = _make_temp_path(target_path)
    fs.create_dir(posixpath.dirname(target_path))
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, target_path)
