"""Evaluation reports and a deployment gate for scored test rides exported by a training service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc_nulls_last,
    get,
    stddev_samp,
)

from modelmill.functions.numbers import finite
from modelmill.operators.gates import Thresholds, with_deploy_decision
from modelmill.operators.ordering import top_rows
from modelmill.operators.regression_metrics import regression_metrics
from modelmill.operators.slices import OVERALL, SliceSpec, aggregate_slices
from modelmill.plans.bikes.schema import LABEL
from modelmill.session import new_scratch_path
from modelmill.sources.tables import Source, load_table, read_source, write_table

MAE_THRESHOLD = {"mean_absolute_error": 480}
WEEKDAY_SLICES = (OVERALL, SliceSpec("day", ["day_of_week"]))

# Daily maximum temperature thresholds in Fahrenheit: cold is below COLD_DAY, hot is above HOT_DAY.
COLD_DAY, HOT_DAY = 40, 70


def with_predictions(evaluated: DataFrame) -> DataFrame:
    """Add `predicted` (the first nested prediction) and `actual`, replacing non-finite values with null."""
    prediction = get("predicted_duration", 0)["tables"]["value"]
    return evaluated.withColumns(
        {"predicted": finite(prediction), "actual": finite(LABEL)}
    )


def gate_regressor(
    spark: SparkSession,
    evaluated: Source,
    output: str,
    thresholds: Thresholds = None,
    specs: Sequence[SliceSpec] = WEEKDAY_SLICES,
) -> DataFrame:
    """Write each slice's error metrics and deployment decision to `<output>/decisions`."""
    rides = with_predictions(read_source(spark, evaluated)).dropna(
        subset=["predicted", "actual"]
    )
    metrics = aggregate_slices(
        rides, specs, **regression_metrics("predicted", "actual")
    )
    return write_table(with_deploy_decision(metrics, thresholds), f"{output}/decisions")


def _load_one_way_rides(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load scored rides with a positive, finite distance, since round trips carry no distance information."""
    distance = col("euclidean")
    rides = load_table(spark, sf_dir, "evaluated_rides")
    return with_predictions(rides.filter((distance > 0) & (distance < float("inf"))))


def _aggregate_means(rides: DataFrame, group_col: str) -> DataFrame:
    means = rides.groupBy(group_col).agg(
        avg("predicted").alias("mean_predicted"), avg("actual").alias("mean_actual")
    )
    sort_order = [desc_nulls_last("mean_actual"), asc_nulls_last(group_col)]
    return top_rows(means, sort_order, 10_000, "sort_position")


def nested_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each exported ride's nested prediction and compute its residual."""
    rides = with_predictions(load_table(spark, sf_dir, "evaluated_rides"))
    residual = (col("predicted") - col("actual")).alias("residual")
    return rides.select("start_station_id", "ts", "predicted", "actual", residual)


def predicted_vs_actual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mean predicted and actual duration per day of week, sorted by actual duration descending."""
    return _aggregate_means(_load_one_way_rides(spark, sf_dir), "day_of_week")


def predicted_vs_actual_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mean predicted and actual duration by maximum temperature for hot and cold days."""
    # Plain comparisons support predicate pushdown, unlike `finite`.
    temperature = col("temp_max")
    is_extreme = (temperature > HOT_DAY) | (temperature < COLD_DAY)
    is_extreme &= (temperature > float("-inf")) & (temperature < float("inf"))
    return _aggregate_means(
        _load_one_way_rides(spark, sf_dir).filter(is_extreme), "temp_max"
    )


def residual_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 1,000 start stations by residual standard deviation."""
    residual = col("predicted") - col("actual")
    station_stats = (
        _load_one_way_rides(spark, sf_dir)
        .groupBy("start_station_id")
        .agg(
            stddev_samp(residual).alias("residual_stddev"),
            avg(residual).alias("residual_mean"),
        )
    )
    sort_order = [
        F.round("residual_stddev", 6).desc_nulls_last(),
        asc_nulls_last("start_station_id"),
    ]
    return top_rows(station_stats, sort_order, 1000, "sort_position")


def regression_metric_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute overall and per-weekday error metrics and check MAE against the eight-minute threshold."""
    evaluated = load_table(spark, sf_dir, "evaluated_rides")
    return gate_regressor(
        spark, evaluated, new_scratch_path(spark, "regression-gate"), MAE_THRESHOLD
    )
