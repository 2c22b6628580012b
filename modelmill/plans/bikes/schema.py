"""Ride schema and helpers for deriving train/test splits from source file names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from modelmill.functions.numbers import is_finite
from modelmill.functions.text import matching_prefix
from modelmill.sources.csv_records import CsvSchema, Scalar
from modelmill.sources.tables import load_table

KEY = "ride_id"
VERSION = "data_dir"
LABEL = "duration"
SPLITS = ("train", "test")
MISSING_STRING = "na"

# Ride column names and types, in file order.
RIDE_COLUMNS = {
    "duration": "double",
    "end_station_id": "string",
    "bike_id": "string",
    "ts": "double",
    "day_of_week": "string",
    "start_station_id": "string",
    "start_latitude": "double",
    "start_longitude": "double",
    "end_latitude": "double",
    "end_longitude": "double",
    "euclidean": "double",
    "loc_cross": "string",
    "prcp": "double",
    "temp_max": "double",
    "temp_min": "double",
    "temp_mean": "double",
    "dewp": "double",
}
NUMERIC_COLUMNS = tuple(
    name for name, dtype in RIDE_COLUMNS.items() if dtype == "double"
)
STRING_COLUMNS = tuple(
    name for name, dtype in RIDE_COLUMNS.items() if dtype == "string"
)
WEATHER_COLUMNS = ("prcp", "temp_max", "temp_min", "temp_mean", "dewp")
DISTANCE_AND_WEATHER_COLUMNS = ("euclidean", *WEATHER_COLUMNS)

RIDE_CSV = CsvSchema(
    [
        Scalar(name, dtype, default=MISSING_STRING if dtype == "string" else 0.0)
        for name, dtype in RIDE_COLUMNS.items()
    ],
    header=True,
)

# These IDs look numeric but are categorical.
TYPE_OVERRIDES = dict.fromkeys(
    ["end_station_id", "start_station_id", "loc_cross", "bike_id"], "category"
)
# Models also treat the day of week as categorical.
MODEL_TYPES = dict.fromkeys(STRING_COLUMNS, "category")


def load_rides(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the rides for all dataset versions."""
    return load_table(spark, sf_dir, "bike_rides")


def split_from_file_name() -> Column:
    """Return 'train' or 'test' based on the file name prefix, or null if neither matches."""
    return matching_prefix("file_name", SPLITS)


def filter_split(rides: DataFrame, split: str) -> DataFrame:
    """Return the rides in the given split."""
    return rides.filter(col("file_name").startswith(split))


def get_labelled_splits(rides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test splits, keeping only rides with a finite duration."""
    labelled = rides.filter(is_finite(LABEL))
    return filter_split(labelled, "train"), filter_split(labelled, "test")
