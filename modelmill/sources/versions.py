"""Numbered, write-once versions of an artifact such as a model or a set of shards.

A version is committed only after all its files are written, so readers never see a partial version.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import SparkSession

from modelmill.sources import files

logger = logging.getLogger(__name__)

_COMPLETE = "_COMPLETE"
_PUBLISHED = "_PUBLISHED"


class Saveable(Protocol):
    """An artifact that can be saved to a directory."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write all files needed to reload the artifact."""


@dataclass(frozen=True)
class Version:
    """An artifact version under a root directory, numbered by its creation time in epoch milliseconds."""

    root: str
    number: int

    @property
    def folder(self) -> str:
        """The directory containing this version's files."""
        return f"{self.root}/{self.number}"

    def is_published(self, spark: SparkSession) -> bool:
        """Return whether the version passed validation and was published."""
        return files.exists(spark, f"{self.folder}/{_PUBLISHED}")

    def commit(self, spark: SparkSession, publish: bool = True) -> None:
        """Mark the version complete and, if `publish` is true, published. Idempotent."""
        for marker in (_COMPLETE, _PUBLISHED) if publish else (_COMPLETE,):
            files.write_bytes(spark, f"{self.folder}/{marker}", b"")
        logger.info(
            "%s is complete and %s",
            self.folder,
            "published" if publish else "held back",
        )


def _list_version_numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted(
        int(name) for name in files.list_names(spark, root) if name.isdecimal()
    )


def get_next_version(spark: SparkSession, root: str) -> Version:
    """Return a version newer than all existing ones, for the caller to write and commit."""
    now_ms = time.time_ns() // 1_000_000
    return Version(
        root,
        max([now_ms, *(number + 1 for number in _list_version_numbers(spark, root))]),
    )


def export_model(
    spark: SparkSession, model: Saveable, root: str, publish: bool = True
) -> Version:
    """Save a model as a new version. Only published versions are used for scoring."""
    version = get_next_version(spark, root)
    model.save(spark, version.folder)
    version.commit(spark, publish)
    return version


def get_latest_version(
    spark: SparkSession, root: str, published: bool = True
) -> Version:
    """Return the latest published version, or the latest complete one if `published` is false."""
    marker = _PUBLISHED if published else _COMPLETE
    for number in reversed(_list_version_numbers(spark, root)):
        if files.exists(spark, f"{root}/{number}/{marker}"):
            return Version(root, number)
    raise FileNotFoundError(
        f"no {'published' if published else 'complete'} version in {root}"
    )
