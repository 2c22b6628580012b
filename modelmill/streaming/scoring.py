"""Streaming inference of ride durations for incoming scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from modelmill.learning.registry import load_latest_model
from modelmill.plans.bikes.explanations import train_linear_model
from modelmill.plans.bikes.schema import load_rides
from modelmill.plans.feature_files import REQUEST_COLUMNS
from modelmill.session import new_scratch_path
from modelmill.sources.json_instances import decode_instances
from modelmill.sources.landing import ARCHIVE_SCHEMA
from modelmill.sources.quarantine import accepted, unless_rejected, with_outcome
from modelmill.streaming import core
from modelmill.streaming.core import MicroBatchConfig

_PREDICTION_SCHEMA = (
    "line_id long, file_path string, instance_no int, predicted double, line_text string, "
    "reject_reason string, outcome string"
)


def start_scoring(
    spark: SparkSession,
    source: str,
    models: str,
    output: str,
    cadence: MicroBatchConfig = MicroBatchConfig(),
    feed: str | None = None,
) -> StreamingQuery:
    """Score incoming JSON requests with the latest published model, regardless of model type.

    `source` receives text files with one request per line or, if `feed` is set, Parquet files of
    archived lines. Predictions are written to the accepted partition of `<output>/predictions` and
    malformed lines to the quarantined partition. Scoring is stateless and requires no shuffle.
    """
    if feed is None:
        lines_df = core.read_line_stream(spark, source, cadence)
    else:
        lines_df = core.read_parquet_stream(
            spark, source, ARCHIVE_SCHEMA, cadence
        ).filter(col("feed") == feed)
    scored_df = load_latest_model(spark, models).score(
        decode_instances(lines_df, REQUEST_COLUMNS)
    )
    prediction_col = unless_rejected("predicted")
    predictions_df = scored_df.select(
        "line_id",
        "file_path",
        "instance_no",
        prediction_col,
        "line_text",
        "reject_reason",
    )
    return core.append_to_table(
        with_outcome(predictions_df), output, "predictions", cadence, ["outcome"]
    )


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions and quarantined lines written so far."""
    return core.read_output(spark, f"{output}/predictions", _PREDICTION_SCHEMA)


def stream_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the linear model and predict a duration for every valid instance in the requests feed."""
    output = new_scratch_path(spark, "scoring")
    models = f"{output}/models"
    train_linear_model(spark, load_rides(spark, sf_dir), models)
    core.replay_table(
        spark,
        sf_dir,
        "file_lines",
        start_scoring,
        models=models,
        output=output,
        feed="requests",
    )
    return accepted(read_predictions(spark, output)).select(
        "line_id", "instance_no", "predicted"
    )
