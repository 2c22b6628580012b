"""Build ride datasets from the raw rental log."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofweek, lit

from modelmill.functions import geo
from modelmill.functions.hashing import hash_split
from modelmill.functions.numbers import finite
from modelmill.functions.times import (
    Instant,
    epoch_seconds,
    in_trailing_window,
    to_utc,
    utc_literal,
)
from modelmill.operators.joins import lookup_join, require_unique
from modelmill.plans.bikes.schema import NUMERIC_COLUMNS, WEATHER_COLUMNS, RIDE_COLUMNS
from modelmill.session import run_concurrently, new_scratch_path
from modelmill.sources.tables import (
    Source,
    load_table,
    materialize,
    read_source,
    write_split_csv,
    write_table,
)

WEATHER_STATION = "WX01"
# Durations outside this range indicate docking faults or lost bikes.
VALID_DURATION_SECONDS = (1, 7200)
START_POINT = geo.Point("start_latitude", "start_longitude")
END_POINT = geo.Point("end_latitude", "end_longitude")


def with_weather(rentals: DataFrame, weather: DataFrame, station: str) -> DataFrame:
    """Join rentals to one station's daily weather on start date, dropping unmatched rentals."""
    daily_weather = weather.filter(col("weather_station") == station).select(
        "obs_date", *WEATHER_COLUMNS
    )
    require_unique(daily_weather, ["obs_date"])
    rentals_with_date = rentals.withColumn("obs_date", col("start_date").cast("date"))
    return lookup_join(rentals_with_date, daily_weather, ["obs_date"])


def build_rides(
    rentals: DataFrame, weather: DataFrame, station: str = WEATHER_STATION
) -> DataFrame:
    """Convert deduplicated rentals with valid durations to the ride schema, keeping `rental_id`."""
    valid_rentals = rentals.filter(col("duration").between(*VALID_DURATION_SECONDS))
    derived_cols = {
        "ts": epoch_seconds("start_date"),
        "day_of_week": dayofweek("start_date"),
        "euclidean": geo.great_circle_metres(START_POINT, END_POINT),
        "loc_cross": geo.location_cross(START_POINT, END_POINT),
    }
    typed_cols = [
        derived_cols.get(name, col(name)).cast(dtype).alias(name)
        for name, dtype in RIDE_COLUMNS.items()
    ]
    return with_weather(valid_rentals.distinct(), weather, station).select(
        "rental_id", *typed_cols
    )


def filter_window_as_of(
    rentals: DataFrame, run_time: Instant, days: float
) -> DataFrame:
    """Return rentals that started in the `days` up to `run_time` and were loaded by `run_time`."""
    run_time_utc = to_utc(run_time)
    loaded_rentals = rentals.filter(col("loaded_at") <= utc_literal(run_time_utc))
    return loaded_rentals.filter(
        in_trailing_window("start_date", run_time_utc, timedelta(days=days))
    )


def build_ride_dataset(
    spark: SparkSession,
    rentals: Source,
    weather: Source,
    output: str,
    station: str = WEATHER_STATION,
    test_one_in: int = 5,
) -> DataFrame:
    """Build rides from valid, deduplicated rentals and export them as CSV to `<output>/rides`.

    Files are named `train-*` and `test-*`. The split assignment depends only on `rental_id`.
    """
    unsplit_rides = build_rides(
        read_source(spark, rentals), read_source(spark, weather), station
    )
    split = hash_split("rental_id", test_one_in, "test").alias("split")
    rides = materialize(
        unsplit_rides.select("rental_id", split, *RIDE_COLUMNS), "rides"
    )
    # Downstream readers treat "NaN" as a malformed number, so write non-finite values as empty fields.
    export_df = rides.drop("rental_id").withColumns(
        {name: finite(name) for name in NUMERIC_COLUMNS}
    )
    write_split_csv(export_df, f"{output}/rides")
    return rides


def refresh_trailing_window(
    spark: SparkSession,
    rentals: Source,
    run_time: Instant,
    output: str,
    days: float = 28,
) -> DataFrame:
    """Write the last `days` of rentals, as of `run_time`, to `<output>/run-<time>`.

    The result does not depend on wall-clock time, so reruns are idempotent and do not affect other runs.
    """
    run_time_utc = to_utc(run_time)
    window_rentals = filter_window_as_of(
        read_source(spark, rentals), run_time, days
    ).select(
        lit(run_time_utc.date()).alias("run_date"),
        "rental_id",
        epoch_seconds("start_date").alias("ts"),
        "duration",
        "start_station_id",
    )
    return write_table(
        window_rentals.distinct(), f"{output}/run-{run_time_utc:%Y%m%dT%H%M%S}"
    )


def _load_rentals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "bike_rentals")


def bike_dataset_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the ride dataset from the rental log, adding weather, weekday, distance and route features."""
    rentals = _load_rentals(spark, sf_dir)
    weather = load_table(spark, sf_dir, "daily_weather")
    return build_ride_dataset(
        spark, rentals, weather, new_scratch_path(spark, "ride-dataset")
    )


def daily_enrichment_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weather readings for each rental's start date, including outlier rentals."""
    rentals = _load_rentals(spark, sf_dir).select("rental_id", "start_date").distinct()
    joined = with_weather(
        rentals, load_table(spark, sf_dir, "daily_weather"), WEATHER_STATION
    )
    return joined.select("rental_id", "obs_date", *WEATHER_COLUMNS)


def great_circle_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distance in metres between each rental's start and end stations."""
    distance = geo.great_circle_metres(START_POINT, END_POINT).alias("euclidean")
    return _load_rentals(spark, sf_dir).select("rental_id", distance).distinct()


def location_cross(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feature cross of each rental's approximate start and end locations."""
    route = geo.location_cross(START_POINT, END_POINT).alias("loc_cross")
    return _load_rentals(spark, sf_dir).select("rental_id", route).distinct()


def trailing_window_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run three weekly refreshes of the four-week trailing window and union the results."""
    rentals = _load_rentals(spark, sf_dir)
    output = new_scratch_path(spark, "windows")
    runs = [
        partial(refresh_trailing_window, spark, rentals, run_date, output)
        for run_date in ("2019-06-01", "2019-06-08", "2019-06-15")
    ]
    return reduce(DataFrame.union, run_concurrently(spark, runs))
