"""Data profiling, category validation and drift detection for the taxi trips table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, inline, isnotnull

from modelmill.functions.times import Instant, month_start, utc_literal
from modelmill.operators import drift, profiling, validation
from modelmill.plans.taxi.features import HISTORY_END
from modelmill.plans.taxi.schema import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    START_TIME_COLUMN,
    ZONE_COLUMNS,
    load_trips,
)
from modelmill.session import new_scratch_path
from modelmill.sources.tables import Source, read_source, write_table

_MONTH_FORMAT = "yyyy-MM"


def overview_of(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of a table or SQL query."""
    return profiling.table_overview(read_source(spark, source))


def report_new_categories(
    spark: SparkSession,
    table: Source,
    since: Instant,
    output: str,
    features: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Save the feature domains of trips before `since` and report later out-of-domain values by month."""
    trips = read_source(spark, table)
    is_new = col(START_TIME_COLUMN) >= utc_literal(since)
    inferred_domains = validation.infer_domains(trips.filter(~is_new), features)
    domains = write_table(inferred_domains, f"{output}/domains")
    new_trips = trips.filter(is_new).withColumn(
        "batch_month", month_start(START_TIME_COLUMN)
    )
    anomalies = validation.find_out_of_domain_values(
        new_trips, domains, features, "batch_month"
    )
    report = anomalies.withColumn(
        "batch_month", date_format("batch_month", _MONTH_FORMAT)
    )
    return write_table(report, f"{output}/anomalies")


def table_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the type, missing rate and approximate distinct count of each trip column."""
    return overview_of(spark, load_trips(spark, sf_dir))


def numeric_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts, mean, standard deviation and range of each numeric trip column."""
    return profiling.numeric_profile(load_trips(spark, sf_dir), NUMERIC_COLUMNS)


def numeric_quantile_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum, maximum and deciles of each numeric trip column."""
    profile = profiling.quantile_profile(load_trips(spark, sf_dir), NUMERIC_COLUMNS)
    decile = col("quantile_no").alias("decile")
    return profile.select("feature", decile, "value_count", "quantile_value")


def categorical_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent values and summary statistics of each categorical trip column."""
    profile = profiling.categorical_profile(
        load_trips(spark, sf_dir), [*CATEGORICAL_COLUMNS, *ZONE_COLUMNS]
    )
    top_values = inline("top_values").alias("value_rank", "feature_value", "frequency")
    return profile.select(
        "feature", top_values, "missing_count", "distinct_count", "mean_length"
    )


def validate_new_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report payment types and companies not seen in historical trips, by month."""
    output = new_scratch_path(spark, "new-categories")
    return report_new_categories(spark, load_trips(spark, sf_dir), HISTORY_END, output)


def categorical_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute month-over-month drift for payment types, companies and pickup areas."""
    trips = load_trips(spark, sf_dir).filter(isnotnull(START_TIME_COLUMN))
    monthly_trips = trips.withColumn("month", month_start(START_TIME_COLUMN))
    return drift.categorical_drift(
        monthly_trips, [*CATEGORICAL_COLUMNS, "pickup_community_area"], "month"
    ).select(
        date_format("month", _MONTH_FORMAT).alias("batch_month"),
        "feature",
        date_format("baseline", _MONTH_FORMAT).alias("baseline_month"),
        "divergence",
        drift.has_drifted(col("divergence")).alias("drifted"),
    )
