"""Linear regression and feature attribution for ride duration predictions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from modelmill.functions.numbers import all_finite
from modelmill.learning.linear import LinearModel
from modelmill.operators import attribution
from modelmill.operators.regression_metrics import regression_metrics
from modelmill.plans.bikes.schema import (
    DISTANCE_AND_WEATHER_COLUMNS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    SPLITS,
    split_from_file_name,
    load_rides,
    filter_split,
)
from modelmill.session import new_scratch_path
from modelmill.sources.tables import Source, read_source, create_local_table, spread
from modelmill.sources.versions import Version, export_model


def train_linear_model(
    spark: SparkSession,
    rides: Source,
    models: str,
    features: Sequence[str] = DISTANCE_AND_WEATHER_COLUMNS,
) -> Version:
    """Fit a duration model on training rides with no missing values and publish it as a version in `models`."""
    train_df = filter_split(read_source(spark, rides), "train")
    return export_model(spark, LinearModel.fit(train_df, features, LABEL), models)


def _filter_complete_rides(
    rides: DataFrame, split: str, features: Sequence[str]
) -> DataFrame:
    return filter_split(rides, split).filter(all_finite(features))


def _prepare_model_and_test_rides(
    rides: DataFrame, features: Sequence[str]
) -> tuple[LinearModel, DataFrame]:
    """Return a fitted linear model and the test rides to explain.

    A model fitted on zero rows has no meaningful attributions, so its test set is empty.
    """
    model = LinearModel.fit(filter_split(rides, "train"), features, LABEL)
    return model, _filter_complete_rides(rides, "test", features).filter(
        lit(model.row_count > 0)
    )


def explain_model(
    rides: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    features: Sequence[str] = DISTANCE_AND_WEATHER_COLUMNS,
) -> DataFrame:
    """Compute model-agnostic Shapley values per test ride, using training feature means as the baseline."""
    means = (
        _filter_complete_rides(rides, "train", features)
        .agg(*map(avg, features))
        .first()
    )
    test_df = _filter_complete_rides(rides, "test", features).filter(
        lit(None not in means)
    )
    baseline = dict(zip(features, means))
    return attribution.shapley_attributions(spread(test_df), [KEY], score_fn, baseline)


def rule_of_thumb(rides: DataFrame) -> DataFrame:
    """Predict duration with a nonlinear heuristic that increases with distance and warm, dry weather."""
    distance, precipitation, temp_max, temp_min, temp_mean, dew_point = map(
        col, DISTANCE_AND_WEATHER_COLUMNS
    )
    temp_factor = 1 + 0.01 * greatest(temp_mean - 50, lit(0))
    travel_time = (200 + 0.3 * distance) * temp_factor / (1 + F.abs(precipitation))
    weather_adjustment = 0.5 * (temp_max - temp_min) * F.abs(temp_mean - dew_point)
    return rides.withColumn("predicted", travel_time + weather_adjustment)


def linear_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a linear model, then return its coefficients with training and test RMSE."""
    rides = load_rides(spark, sf_dir)
    version = train_linear_model(spark, rides, new_scratch_path(spark, "linear-model"))
    model = LinearModel.load(spark, version.folder)
    metrics_df = (
        model.score(rides.filter(all_finite([LABEL, *DISTANCE_AND_WEATHER_COLUMNS])))
        .groupBy(split_from_file_name())
        .agg(F.count("*"), regression_metrics("predicted", LABEL)["rmse"])
    )
    summary = {f"{split}_count": 0 for split in SPLITS}
    for split, count, rmse in metrics_df.collect():
        summary |= {f"{split}_count": count, f"{split}_rmse": rmse}
    coefficients = {"intercept": model.intercept, **model.weights}
    return create_local_table(
        spark,
        [
            {"term": term, "coefficient": value, **summary}
            for term, value in coefficients.items()
        ],
        "term string, coefficient double, train_count long, train_rmse double, "
        "test_count long, test_rmse double",
    )


def local_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the contribution of each distance and weather feature to each test ride's linear prediction."""
    model, test_df = _prepare_model_and_test_rides(
        load_rides(spark, sf_dir), DISTANCE_AND_WEATHER_COLUMNS
    )
    return attribution.additive_attributions(
        test_df, KEY, model.contributions(), model.label_mean
    )


def global_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the linear model's top ten numeric features by global importance."""
    features = [name for name in NUMERIC_COLUMNS if name != LABEL]
    model, test_df = _prepare_model_and_test_rides(load_rides(spark, sf_dir), features)
    return attribution.global_importance(test_df, model.contributions(), top=10)


def shapley_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-feature Shapley values for each test ride's `rule_of_thumb` prediction."""
    return explain_model(load_rides(spark, sf_dir), rule_of_thumb)
