"""Ingest taxi CSV files: parse them into typed records and validate them against the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelmill.operators import validation
from modelmill.plans.taxi.schema import TRIP_CSV
from modelmill.session import new_scratch_path
from modelmill.sources.csv_records import decode_lines
from modelmill.sources.landing import (
    Lines,
    read_archived_lines,
    read_lines,
    restore_and_read_lines,
)
from modelmill.sources.quarantine import accepted, write_outcomes
from modelmill.sources.tables import write_table

# Required fields and allowed payment types for incoming trips.
REQUIRED_FIELDS = (
    "pickup_community_area",
    "fare",
    "trip_start_month",
    "trip_start_hour",
    "trip_start_day",
    "trip_start_timestamp",
    "pickup_latitude",
    "pickup_longitude",
    "trip_miles",
    "payment_type",
    "tips",
)
DOMAINS = {
    "payment_type": ["Cash", "Credit Card", "Dispute", "No Charge", "Pcard", "Unknown"]
}

TRIP_CONSTRAINTS = [
    validation.Constraint(
        ordinal,
        field.name,
        validation.FEATURE_TYPES[field.kind],
        required=field.name in REQUIRED_FIELDS,
        domain_values=DOMAINS.get(field.name),
    )
    for ordinal, field in enumerate(TRIP_CSV.features)
]


def ingest_trip_files(spark: SparkSession, files: Lines, output: str) -> DataFrame:
    """Parse trip CSV files with headers into `<output>/trips`, quarantining malformed lines."""
    parsed_df = decode_lines(read_lines(spark, files), TRIP_CSV)
    return accepted(write_outcomes(parsed_df, f"{output}/trips"))


def ingest_split_files(
    spark: SparkSession, train_files: Lines, eval_files: Lines, output: str
) -> DataFrame:
    """Ingest train and eval files together, tagging each trip with its `split`."""
    train_lines = read_lines(spark, train_files).withColumn("split", lit("train"))
    eval_lines = read_lines(spark, eval_files).withColumn("split", lit("eval"))
    parsed_df = decode_lines(train_lines.unionByName(eval_lines), TRIP_CSV)
    return accepted(write_outcomes(parsed_df, f"{output}/trips", ["split"]))


def read_archived_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the archived taxi lines as separate train and eval DataFrames."""
    lines = read_archived_lines(spark, data_dir, "taxi")
    path = col("file_path")
    return lines.filter(path.startswith("taxi/train/")), lines.filter(
        path.startswith("taxi/eval/")
    )


def validate_files(
    spark: SparkSession, files: Lines, schema_path: str, output: str
) -> DataFrame:
    """Validate CSV files against a saved schema and write anomaly counts to `<output>/anomalies`.

    Files must have a header row. The `checked` column gives each anomaly's location: 'header' or 'records'.
    """
    constraints = validation.load_constraints(spark, schema_path)
    lines = read_lines(spark, files)
    is_header = col("first_line")
    header_anomalies = validation.find_header_anomalies(
        lines.filter(is_header), constraints
    )
    record_anomalies = validation.find_record_anomalies(
        lines.filter(~is_header), constraints
    )
    report = header_anomalies.withColumn("checked", lit("header")).unionByName(
        record_anomalies.withColumn("checked", lit("records"))
    )
    return write_table(report, f"{output}/anomalies")


def taxi_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore and ingest the taxi feed's files, returning the well-formed trips."""
    lines = restore_and_read_lines(spark, sf_dir, "taxi", TRIP_CSV.header_line)
    return ingest_trip_files(spark, lines, new_scratch_path(spark, "taxi-ingest")).drop(
        "line_id"
    )


def validate_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records that violate each schema constraint, per taxi file."""
    scratch_dir = new_scratch_path(spark, "taxi-validation")
    validation.save_constraints(spark, TRIP_CONSTRAINTS, f"{scratch_dir}/schema")
    report = validate_files(
        spark,
        read_archived_lines(spark, sf_dir, "taxi"),
        f"{scratch_dir}/schema",
        scratch_dir,
    )
    return report.filter(col("checked") == "records").drop("checked")
