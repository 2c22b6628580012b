"""Ride file ingestion and dataset splitting for training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelmill.functions.text import last_segment
from modelmill.operators import splits
from modelmill.operators.cleaning import select_features_and_label
from modelmill.operators.ordering import with_shuffled_positions
from modelmill.plans.bikes.schema import (
    KEY,
    LABEL,
    RIDE_COLUMNS,
    RIDE_CSV,
    TYPE_OVERRIDES,
    VERSION,
    load_rides,
    filter_split,
)
from modelmill.session import new_scratch_path
from modelmill.sources import datasets
from modelmill.sources.csv_records import CsvSchema, Scalar, decode_lines, split_lines
from modelmill.sources.landing import (
    SPLIT_FILE_GLOB,
    Lines,
    read_archived_lines,
    read_lines,
    read_split_lines,
    restore_and_read_lines,
)
from modelmill.sources.quarantine import accepted, write_outcomes
from modelmill.sources.tables import Source, group_folder, read_source, write_table


def ingest_ride_files(spark: SparkSession, files: Lines, output: str) -> DataFrame:
    """Parse `train*` and `test*` files and write typed rides to `<output>/rides`, partitioned by split.

    Empty fields are filled with schema defaults, the duration is renamed to `label` and `bike_id`
    is dropped. Malformed lines are quarantined.
    """
    decoded_df = decode_lines(read_split_lines(spark, files), RIDE_CSV)
    labelled_df = select_features_and_label(decoded_df, LABEL, exclude=["bike_id"])
    return accepted(write_outcomes(labelled_df, f"{output}/rides", ["split"]))


def add_version(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Ingest a directory of `train*` and `test*` files as a dataset version in `<output>/rides`.

    The table has one partition per data directory and is the input to the profiling, training and
    retraining jobs. Empty fields stay null so that profiling reports them as missing. Re-ingesting
    a directory overwrites its partition. Malformed lines are quarantined under `<output>/deliveries`.
    """
    schema = CsvSchema(
        [Scalar(name, dtype) for name, dtype in RIDE_COLUMNS.items()], header=True
    )
    decoded_df = decode_lines(read_lines(spark, [data_dir], SPLIT_FILE_GLOB), schema)
    rides_df = accepted(
        write_outcomes(decoded_df, group_folder(f"{output}/deliveries", data_dir))
    ).select(
        col("line_id").alias(KEY),
        lit(data_dir.rstrip("/") + "/").alias(VERSION),
        last_segment("file_path").alias("file_name"),
        *RIDE_COLUMNS,
    )
    return write_table(
        rides_df, f"{output}/rides", [VERSION], partitionOverwriteMode="dynamic"
    )


def import_rides(
    spark: SparkSession,
    name: str,
    root: str,
    table: Source | None = None,
    files: Lines | None = None,
    overrides: datasets.Overrides = TYPE_OVERRIDES,
    target: str = LABEL,
    time: str | None = "ts",
    field_names: Sequence[str] = tuple(RIDE_COLUMNS),
) -> DataFrame:
    """Import a table, or CSV files with headers, as the dataset `name` under `root`.

    Lines that cannot be split into `field_names` are skipped.
    """
    if (table is None) == (files is None):
        raise ValueError("give either a table or files")
    if table is not None:
        df = read_source(spark, table)
    else:
        records_df = read_lines(spark, files).filter(~col("first_line"))
        fields = col("fields")
        df = (
            split_lines(records_df, len(field_names))
            .filter(fields.isNotNull())
            .select(*[fields[i].alias(field) for i, field in enumerate(field_names)])
        )
    roles = {target: "target"} | ({time: "time"} if time else {})
    return datasets.import_dataset(df, root, name, overrides, roles)


def write_halves(
    spark: SparkSession, rides: Source, output: str, time: str = "ts"
) -> DataFrame:
    """Split rides at the median timestamp and write each half to `<output>/halves/half=<half>`."""
    halves_df = splits.split_at_median_time(read_source(spark, rides), time)
    return write_table(halves_df, f"{output}/halves", ["half"])


def bike_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore and ingest the ride feed's files, returning the valid training and test rides."""
    lines = restore_and_read_lines(
        spark, sf_dir, "rides", RIDE_CSV.header_line, SPLIT_FILE_GLOB
    )
    rides_df = ingest_ride_files(spark, lines, new_scratch_path(spark, "ride-ingest"))
    return rides_df.select(
        "split", *rides_df.drop("split", "line_id", "file_path").columns
    )


def bike_dataset_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the ride feed as a dataset, reload it by name and return its column types and roles."""
    root = new_scratch_path(spark, "datasets")
    import_rides(
        spark, "rides", root, files=read_archived_lines(spark, sf_dir, "rides")
    )
    return datasets.describe_dataset(datasets.load_dataset(spark, root, "rides")).drop(
        "nullable"
    )


def chronological_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each ride to the older or newer half of the dataset."""
    halves_df = write_halves(
        spark, load_rides(spark, sf_dir), new_scratch_path(spark, "halves")
    )
    return halves_df.select(KEY, "ts", "cut_ts", "half")


def epoch_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign training rides to batches of 64, reshuffling for each of three epochs."""
    train_df = filter_split(load_rides(spark, sf_dir), "train").select(KEY)
    return splits.assign_epoch_batches(train_df, KEY, epochs=3, batch_size=64)


def seeded_shuffle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ride's position in a seeded random permutation of the whole table."""
    return with_shuffled_positions(load_rides(spark, sf_dir).select(KEY), KEY).drop(
        "group_size"
    )
