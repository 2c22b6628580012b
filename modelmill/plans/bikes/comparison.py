"""Per-slice comparison of model versions on a shared test set of rides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit

from modelmill.functions.numbers import all_finite
from modelmill.learning.linear import LinearModel, score_by_group
from modelmill.operators.comparison import rank_models
from modelmill.operators.regression_metrics import regression_metrics
from modelmill.operators.slices import OVERALL, SliceSpec, aggregate_slices
from modelmill.plans.bikes.schema import (
    DISTANCE_AND_WEATHER_COLUMNS,
    LABEL,
    VERSION,
    get_labelled_splits,
    load_rides,
)
from modelmill.session import new_scratch_path
from modelmill.sources.tables import (
    Source,
    group_folder,
    read_source,
    create_local_table,
    write_groups,
    write_table,
)

SLICE_COLUMNS = (VERSION, "day_of_week", "start_station_id")

_RESULT_SCHEMA = "model_dir string, slice_spec string, slice_value string, example_count long, mae double, rmse double"


def evaluate_versions(
    spark: SparkSession,
    rides: Source,
    output: str,
    slice_columns: Sequence[str] = SLICE_COLUMNS,
) -> list[str]:
    """Fit a linear model per dataset version and evaluate each on the test rides of all versions.

    Uses three scans regardless of the number of versions. Versions without a unique solution are
    skipped. Writes each model's slice metrics to its own directory under `<output>/slice_metrics`
    and returns those paths in version order.
    """
    train_df, test_df = get_labelled_splits(
        read_source(spark, rides).filter(all_finite(DISTANCE_AND_WEATHER_COLUMNS))
    )
    fitted_models = LinearModel.fit_each(
        train_df, VERSION, DISTANCE_AND_WEATHER_COLUMNS, LABEL
    )
    models = {
        version: model for version, model in fitted_models.items() if model.unique
    }
    if not models:
        return []
    scored_df = score_by_group(
        test_df.withColumn("model_dir", explode(lit(list(models)))), "model_dir", models
    )
    specs = [OVERALL, *(SliceSpec(name, [name]) for name in slice_columns)]
    metrics_df = aggregate_slices(
        scored_df, specs, ["model_dir"], **regression_metrics("predicted", LABEL)
    )
    slice_value = coalesce(*[col(name).cast("string") for name in slice_columns]).alias(
        "slice_value"
    )
    results_df = metrics_df.select(
        "model_dir", "slice_spec", slice_value, "example_count", "mae", "rmse"
    )
    write_groups(results_df, f"{output}/slice_metrics", "model_dir")
    return [group_folder(f"{output}/slice_metrics", version) for version in models]


def compare_results(
    spark: SparkSession,
    results: Sequence[Source],
    output: str,
    keys: Sequence[str] = ("slice_spec", "slice_value"),
    metrics: Sequence[str] = ("mae",),
) -> DataFrame:
    """Rank saved regression or classification results (given oldest first) and write `<output>/comparison`."""
    ranked_df = rank_models(
        [read_source(spark, result) for result in results], keys, metrics
    )
    return write_table(ranked_df, f"{output}/comparison")


def model_version_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each dataset version's model per slice and report its change from the previous version."""
    output = new_scratch_path(spark, "version-comparison")
    result_paths = evaluate_versions(spark, load_rides(spark, sf_dir), output)
    return compare_results(
        spark, result_paths or [create_local_table(spark, [], _RESULT_SCHEMA)], output
    )
