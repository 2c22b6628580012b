"""Ingest headerless census CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from modelmill.functions.categories import UNKNOWN_INDEX
from modelmill.plans.census.schema import (
    CENSUS_CSV,
    FEATURES,
    LABEL,
    UNUSED_COLUMN,
    label_index,
)
from modelmill.session import new_scratch_path
from modelmill.sources.csv_records import decode_lines
from modelmill.sources.landing import (
    SPLIT_FILE_GLOB,
    Lines,
    read_archived_lines,
    read_lines,
    read_split_lines,
    restore_and_read_lines,
)
from modelmill.sources.quarantine import accepted, write_outcomes


def _decode(lines: DataFrame) -> DataFrame:
    return (
        decode_lines(lines, CENSUS_CSV)
        .withColumn("label", label_index())
        .drop(LABEL, UNUSED_COLUMN)
    )


def ingest_census_files(spark: SparkSession, files: Lines, output: str) -> DataFrame:
    """Parse `train*` and `test*` files and write typed records to `<output>/records`, partitioned by split.

    Empty fields are filled with defaults and the income bracket is encoded as the `label` index.
    Malformed lines are quarantined.
    """
    decoded = _decode(read_split_lines(spark, files))
    return accepted(write_outcomes(decoded, f"{output}/records", ["split"]))


def ingest_for_training(
    spark: SparkSession, train_files: Lines, eval_files: Lines, output: str
) -> DataFrame:
    """Ingest files as 'train' and 'test' splits, quarantining malformed lines and records with unknown labels."""
    train = read_lines(spark, train_files).withColumn("split", lit("train"))
    test = read_lines(spark, eval_files).withColumn("split", lit("test"))
    reject_reason = coalesce(
        "reject_reason", when(col("label") == UNKNOWN_INDEX, "unknown_label")
    )
    decoded = _decode(train.unionByName(test)).withColumn(
        "reject_reason", reject_reason
    )
    return accepted(write_outcomes(decoded, f"{output}/records", ["split"]))


def load_archived_splits(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the archived census lines as train and test DataFrames."""
    lines = read_split_lines(spark, read_archived_lines(spark, sf_dir, "census"))
    return lines.filter(col("split") == "train"), lines.filter(col("split") == "test")


def census_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore and ingest the census feed files, returning the valid train and test records."""
    lines = restore_and_read_lines(
        spark, sf_dir, "census", name_pattern=SPLIT_FILE_GLOB
    )
    records = ingest_census_files(
        spark, lines, new_scratch_path(spark, "census-ingest")
    )
    return records.select("split", *FEATURES, "label")
