"""Training, export and batch scoring for the wide-and-deep tip classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from modelmill.learning.evaluation import evaluate
from modelmill.learning.network import LOGISTIC
from modelmill.learning.tabular import InputLayout, TabularModel, decaying_layer_sizes
from modelmill.learning.trainer import Schedule, TrainingSet, resume_or_start, train
from modelmill.operators.transforms import (
    Definition,
    FeatureTransform,
    QuantileBuckets,
    Vocabulary,
    ZScore,
)
from modelmill.plans.taxi.extract import extract_trips
from modelmill.plans.taxi.preprocess import LABEL, build_tip_features, write_transformed
from modelmill.plans.taxi.schema import KEY, TRIP_CSV, load_trips, tip_condition_sql
from modelmill.session import new_scratch_path
from modelmill.sources import files
from modelmill.sources.csv_records import decode_lines
from modelmill.sources.examples import read_examples
from modelmill.sources.landing import Lines, read_archived_lines, read_lines
from modelmill.sources.quarantine import accepted, unless_rejected, write_outcomes
from modelmill.sources.versions import Version, export_model, get_latest_version

HIDDEN_UNITS = decaying_layer_sizes(first=100, count=4, factor=0.7)
# Calendar values are used directly as category IDs. Days and months are 1-based; 0 means unknown.
_CALENDAR_CARDINALITIES = {
    "trip_start_hour_xf": 24,
    "trip_start_day_xf": 8,
    "trip_start_month_xf": 13,
}


def _build_input_layout(transform: FeatureTransform) -> InputLayout:
    """Use categorical IDs as wide (linear) inputs and scaled numeric features as deep inputs."""
    numeric, wide = [], {}
    for name, step in transform.steps.items():
        if isinstance(step, ZScore):
            numeric.append(name)
        elif isinstance(step, Vocabulary):
            wide[name] = step.size + step.extra_buckets
        elif isinstance(step, QuantileBuckets):
            wide[name] = step.buckets
        elif name in _CALENDAR_CARDINALITIES:
            wide[name] = _CALENDAR_CARDINALITIES[name]
    return InputLayout(numeric, wide=wide)


def train_tip_model(
    spark: SparkSession,
    train_shards: str,
    eval_shards: str,
    transform_folder: str,
    output: str,
    epochs: int = 3,
    hidden_units: Sequence[int] = HIDDEN_UNITS,
    learning_rate: float = 0.03,
    schedule: Schedule = Schedule(),
) -> Version:
    """Train on example shards and export the model and its transform to `<output>/models`.

    An interrupted job resumes from its last completed epoch. Checkpoints are keyed by transform because
    the weights depend on its category IDs. Evaluation loss and accuracy are written to `metrics.json`.
    """
    transform = FeatureTransform.load(spark, transform_folder).without(LABEL)
    layout = _build_input_layout(transform)
    train_df = read_examples(spark, train_shards, transform_folder)
    eval_df = read_examples(spark, eval_shards, transform_folder)

    checkpoint_dir = f"{output}/checkpoints/{transform.fingerprint()}"
    key = train_df.columns[0]
    training_set = TrainingSet.prepare(
        layout.examples(train_df, LABEL, key), key, schedule
    )
    initial_run, _ = resume_or_start(
        training_set,
        layout.network(LOGISTIC, hidden_units),
        learning_rate,
        epochs,
        checkpoint_dir,
    )
    (run,) = train(training_set, [initial_run], epochs)

    (metrics,) = evaluate({"eval_": layout.examples(eval_df, LABEL)}, [run.model])
    files.write_json(spark, f"{output}/metrics.json", metrics)
    return export_model(
        spark, TabularModel(transform, layout, run.model), f"{output}/models"
    )


def preprocess_and_train(
    trips: DataFrame, key: str, definition: Definition, folder: str
) -> TabularModel:
    """Preprocess already-split trips, train and export a model under `folder`, then load it."""
    spark = trips.sparkSession
    # Skip the shuffle: only the trainer reads these shards, and it shuffles its own input.
    write_transformed(trips, key, definition, folder, folder, shuffle=False)
    shard_paths = [f"{folder}/examples/split={split}" for split in ("train", "eval")]
    version = train_tip_model(spark, *shard_paths, f"{folder}/transform", folder)
    return TabularModel.load(spark, version.folder)


def score_trip_files(
    spark: SparkSession, models: str, trip_files: Lines, output: str
) -> DataFrame:
    """Score trip CSV files with the latest model version and write to `<output>/scores`.

    Malformed lines are quarantined in the same table.
    """
    version = get_latest_version(spark, models)
    trips = decode_lines(read_lines(spark, trip_files), TRIP_CSV).drop("tips")
    scored_trips = TabularModel.load(spark, version.folder).score(trips)
    scores = scored_trips.select(
        *["line_id", "file_path", "line_text", "reject_reason"],
        lit(version.number).cast("long").alias("model_version"),
        *map(unless_rejected, ["logit", "probability", "predicted"]),
    )
    return accepted(write_outcomes(scores, f"{output}/scores"))


def taxi_tip_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a tip model on the train split and return the label and score of every trip."""
    trips = extract_trips(load_trips(spark, sf_dir))
    model = preprocess_and_train(
        trips, KEY, build_tip_features(), new_scratch_path(spark, "tip-model")
    )
    label = expr(tip_condition_sql()).cast("int").alias("label")
    return model.score(trips).select(KEY, "split", label, "probability", "predicted")


def taxi_batch_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the archived taxi feed with a model trained on the warehouse trips."""
    scratch_dir = new_scratch_path(spark, "batch-score")
    preprocess_and_train(
        extract_trips(load_trips(spark, sf_dir)), KEY, build_tip_features(), scratch_dir
    )
    lines = read_archived_lines(spark, sf_dir, "taxi")
    return score_trip_files(spark, f"{scratch_dir}/models", lines, scratch_dir).drop(
        "file_path"
    )
