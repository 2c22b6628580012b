"""Taxi trip schema, label definition and evaluation slices for tip models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelmill.operators.slices import OVERALL, SliceSpec
from modelmill.sources.csv_records import CsvSchema, Scalar
from modelmill.sources.tables import load_table

KEY = "unique_key"
START_TIME_COLUMN = "trip_start_timestamp"
COORDINATE_COLUMNS = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)
MEASURE_COLUMNS = ("trip_miles", "fare", "trip_seconds")
NUMERIC_COLUMNS = (*MEASURE_COLUMNS, "tips", *COORDINATE_COLUMNS)
CATEGORICAL_COLUMNS = ("payment_type", "company")
ZONE_COLUMNS = (
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_community_area",
    "dropoff_community_area",
)

# Schema of the trip CSV files, with fields in file order.
TRIP_CSV = CsvSchema(
    [
        Scalar("pickup_community_area"),
        Scalar("fare", "double"),
        Scalar("trip_start_month", "long"),
        Scalar("trip_start_hour", "long"),
        Scalar("trip_start_day", "long"),
        Scalar("trip_start_timestamp", "long"),
        Scalar("pickup_latitude", "double"),
        Scalar("pickup_longitude", "double"),
        Scalar("dropoff_latitude", "double"),
        Scalar("dropoff_longitude", "double"),
        Scalar("trip_miles", "double"),
        Scalar("pickup_census_tract"),
        Scalar("dropoff_census_tract"),
        Scalar("payment_type"),
        Scalar("company"),
        Scalar("trip_seconds", "double"),
        Scalar("dropoff_community_area"),
        Scalar("tips", "double"),
    ],
    header=True,
)

BY_HOUR = SliceSpec("hour", ["trip_start_hour"])
BY_COMPANY = SliceSpec("company", ["company"])
TRIP_SLICES = (
    OVERALL,
    BY_HOUR,
    SliceSpec("day_month", ["trip_start_day", "trip_start_month"]),
    BY_COMPANY,
    SliceSpec("hour_12", fixed={"trip_start_hour": 12}),
    SliceSpec("day_hour_12", ["trip_start_day"], {"trip_start_hour": 12}),
)

GENEROUS_TIP_RATIO = 0.2
MODEST_TIP_RATIO = 0.05


def tip_condition_sql(ratio: float = GENEROUS_TIP_RATIO) -> str:
    """Build a SQL predicate for `tips > fare * ratio`. Nulls count as zero; any NaN makes it false."""
    exceeds_ratio = f"coalesce(tips, 0) > coalesce(fare, 0) * {float(ratio)!r}D"
    return f"NOT isnan(tips) AND NOT isnan(fare) AND {exceeds_ratio}"


def load_trips(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load the taxi trips table from the warehouse."""
    return load_table(spark, warehouse_dir, "taxi_trips")
