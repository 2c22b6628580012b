"""Extract trips from the warehouse table: time windows, deterministic splits and trial samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, translate

from modelmill.functions import hashing
from modelmill.functions.numbers import finite
from modelmill.functions.times import Instant, calendar_fields, strictly_between
from modelmill.operators import splits
from modelmill.operators.ordering import first_rows
from modelmill.plans.taxi.schema import KEY, START_TIME_COLUMN, TRIP_CSV, load_trips
from modelmill.session import new_scratch_path
from modelmill.sources.tables import Source, read_csv, read_source, write_csv

SPLITS = ("train", "eval")
THREE_YEARS = ("2013-01-01", "2016-03-01")
LAST_MONTH = ("2016-02-01", "2016-03-01")


def extract_trips(
    trips: DataFrame, after: Instant | None = None, before: Instant | None = None
) -> DataFrame:
    """Return trips with a non-null pickup latitude in the CSV schema, plus their key and `split`.

    A third of the keys hash to 'eval'. The optional time bounds are both exclusive.
    """
    if (after is None) != (before is None):
        raise ValueError("give both time bounds or neither")
    trips = trips.filter(isnotnull("pickup_latitude"))
    if after is not None:
        trips = trips.filter(strictly_between(START_TIME_COLUMN, after, before))
    calendar_columns = calendar_fields(START_TIME_COLUMN, "trip_start")
    columns = [
        calendar_columns.get(field.name, col(field.name))
        .cast(field.kind)
        .alias(field.name)
        for field in TRIP_CSV.features
    ]
    return trips.select(KEY, hashing.hash_split(KEY).alias("split"), *columns)


def export_stages(extract: DataFrame, output: str, stage: str | None = None) -> None:
    """Write CSV with headers to `<output>/csv/split=<stage>`, for one split or both in a single pass.

    To ensure every trip can be re-ingested, NaN and infinite values are written as empty fields,
    like nulls, and line breaks in strings are replaced with spaces.
    """
    sanitizers = {
        "double": finite,
        "string": lambda name: translate(name, "\r\n", "  "),
    }
    fields = [field for field in TRIP_CSV.features if field.kind in sanitizers]
    extract = extract.withColumns(
        {field.name: sanitizers[field.kind](field.name) for field in fields}
    )
    if stage is None:
        write_csv(extract.drop(KEY), f"{output}/csv", partition_by=["split"])
    else:
        split_df = extract.filter(col("split") == stage).drop(KEY, "split")
        write_csv(split_df, f"{output}/csv/split={stage}")


def read_export(
    spark: SparkSession, output: str, stage: str | None = None
) -> DataFrame:
    """Read a CSV export, or one of its splits, using the trip schema."""
    schema = ", ".join(f"{field.name} {field.kind}" for field in TRIP_CSV.features)
    csv_dir = f"{output}/csv" if stage is None else f"{output}/csv/split={stage}"
    return read_csv(spark, csv_dir, schema).drop("split")


def export_training_extract(
    spark: SparkSession,
    table: Source,
    output: str,
    after: Instant | None = None,
    before: Instant | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Export a time window of trips as train and eval CSV files, or only the split named by `stage`."""
    if stage not in (None, *SPLITS):
        raise ValueError(f"the stage is one of {SPLITS}, not {stage!r}")
    extract = extract_trips(read_source(spark, table), after, before)
    export_stages(extract, output, stage)
    return extract if stage is None else extract.filter(col("split") == stage)


def trial_extract(
    spark: SparkSession, source: Source, max_rows: int = 10_000
) -> DataFrame:
    """Sample a table or query deterministically by taking the usable trips with the lowest keys."""
    usable_trips = read_source(spark, source).filter(isnotnull("pickup_latitude"))
    return extract_trips(first_rows(usable_trips, [KEY], max_rows))


def taxi_training_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split three years of trips into train and eval sets and export them as CSV."""
    output = new_scratch_path(spark, "taxi-extract")
    return export_training_extract(
        spark, load_trips(spark, sf_dir), output, *THREE_YEARS
    )


def csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all usable trips to CSV and read them back."""
    output = new_scratch_path(spark, "taxi-export")
    export_training_extract(spark, load_trips(spark, sf_dir), output)
    return read_export(spark, output)


def time_range_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return usable trips that start within the last month, with both bounds exclusive."""
    return extract_trips(load_trips(spark, sf_dir), *LAST_MONTH).drop("split")


def hash_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each trip to a split by key hash, which is stable across extracts and runs."""
    return load_trips(spark, sf_dir).select(KEY, hashing.hash_split(KEY).alias("split"))


def row_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return up to 10,000 trips for a quick trial run."""
    trips = trial_extract(spark, load_trips(spark, sf_dir))
    return trips.select(
        KEY, START_TIME_COLUMN, "fare", "tips", "payment_type", "company"
    )


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out 20% of the trips, stratified by payment type."""
    trips = load_trips(spark, sf_dir).select(KEY, "payment_type")
    return splits.stratified_split(trips, KEY, "payment_type")
