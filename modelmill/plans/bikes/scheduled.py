"""Scheduled pipeline that trains a duration model on recent rentals and applies a deployment gate."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelmill.functions.times import Instant, to_utc
from modelmill.learning.registry import load_model
from modelmill.operators.gates import Thresholds
from modelmill.plans.auto_model import build_model
from modelmill.plans.bikes.rentals import filter_window_as_of, build_rides
from modelmill.plans.bikes.reports import MAE_THRESHOLD
from modelmill.plans.bikes.schema import LABEL, MODEL_TYPES
from modelmill.session import run_concurrently, new_scratch_path
from modelmill.sources import files
from modelmill.sources.datasets import load_dataset
from modelmill.sources.tables import Source, load_table, materialize, read_source
from modelmill.sources.versions import get_latest_version

_DATASET = "rides"


def select_on_window(
    spark: SparkSession,
    rentals: Source,
    weather: Source,
    run_time: Instant,
    output: str,
    days: float = 365,
    target: str = LABEL,
    time_column: str = "ts",
    budget: int = 3,
    thresholds: Thresholds = MAE_THRESHOLD,
) -> DataFrame:
    """Run model selection and the deployment gate on the last `days` of rentals as of `run_time`.

    The split is chronological to match production use: candidates are trained on the oldest rides, then
    validated and tested on the newest. All `build_model` output goes to `<output>/run-<time>`, so a rerun
    overwrites only its own results. Returns every ride in the window with its split and prediction.
    """
    run_time_utc = to_utc(run_time)
    run_dir = f"{output}/run-{run_time_utc:%Y%m%dT%H%M%S}"
    window_rentals = filter_window_as_of(
        read_source(spark, rentals), run_time_utc, days
    )
    rides = materialize(
        build_rides(window_rentals, read_source(spark, weather)), "window-rides"
    )
    settings = {"budget": budget, "thresholds": thresholds, "time_column": time_column}
    build_model(
        spark, rides, "rental_id", target, run_dir, _DATASET, MODEL_TYPES, **settings
    )

    version = get_latest_version(spark, f"{run_dir}/models", published=False)
    scored = load_model(spark, version.folder).score(
        load_dataset(spark, f"{run_dir}/datasets", _DATASET)
    )
    return scored.withColumns(
        {
            "run_date": lit(run_time_utc.date()),
            "model_family": lit(
                files.read_json(spark, f"{run_dir}/candidates.json")[0]["family"]
            ),
            "test_mae": lit(
                files.read_json(spark, f"{run_dir}/metrics.json")["mae"]
            ).cast("double"),
            "deployed": lit(version.is_published(spark)),
        }
    )


def scheduled_window_model_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rides from two runs six months apart, each scored by its run's selected model."""
    rentals, weather = (
        load_table(spark, sf_dir, name) for name in ("bike_rentals", "daily_weather")
    )
    output = new_scratch_path(spark, "scheduled-selection")
    runs = [
        partial(select_on_window, spark, rentals, weather, day, output)
        for day in ("2019-01-01", "2019-07-01")
    ]
    output_cols = ["split", LABEL, "predicted", "model_family", "test_mae", "deployed"]
    scored = reduce(DataFrame.unionByName, run_concurrently(spark, runs))
    return scored.select("run_date", "rental_id", col("ts").cast("long"), *output_cols)
