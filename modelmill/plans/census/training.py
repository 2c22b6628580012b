"""Training, hyperparameter tuning and batch scoring for the wide-and-deep income classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelmill.learning.evaluation import evaluate
from modelmill.learning.network import LOGISTIC
from modelmill.learning.search import (
    Interval,
    SearchSpace,
    Trial,
    draw_trials,
    rank_trials,
    run_trials,
)
from modelmill.learning.tabular import InputLayout, TabularModel, decaying_layer_sizes
from modelmill.learning.trained import TrainedNetwork
from modelmill.learning.trainer import (
    Run,
    Schedule,
    TrainingSet,
    resume_or_start,
    train,
)
from modelmill.operators.gates import lower_is_better
from modelmill.operators.transforms import FeatureTransform, ZScore, fit_and_save
from modelmill.plans.census.features import (
    CATEGORY_IDS,
    DEEP_ONE_HOT_SIZES,
    WIDE_HASHED_SIZES,
    WIDE_INDEXED_SIZES,
)
from modelmill.plans.census.ingest import load_archived_splits, ingest_for_training
from modelmill.plans.census.schema import CENSUS_CSV, INSTANCE_TYPES, NUMERIC_FEATURES
from modelmill.session import new_scratch_path
from modelmill.sources import files
from modelmill.sources.csv_records import decode_lines
from modelmill.sources.json_instances import decode_complete_objects
from modelmill.sources.landing import Lines, read_numbered_lines
from modelmill.sources.quarantine import accepted, unless_rejected, write_outcomes
from modelmill.sources.tables import load_table, compute_table_digest, write_report
from modelmill.sources.versions import export_model, get_latest_version

HIDDEN_UNITS = decaying_layer_sizes(first=100, count=4, factor=0.7)
LEARNING_RATE = 0.01
SCHEDULE = Schedule(batch_size=16)
SEARCH_SPACE = {
    "first_layer_size": range(50, 401),
    "num_layers": range(1, 11),
    "scale_factor": Interval(0.1, 0.9, scale="reverse_log"),
}

ENCODING = {**CATEGORY_IDS, **{f"{name}_xf": ZScore(name) for name in NUMERIC_FEATURES}}
LAYOUT = InputLayout(
    numeric=[f"{name}_xf" for name in NUMERIC_FEATURES],
    one_hot=DEEP_ONE_HOT_SIZES,
    wide={**WIDE_INDEXED_SIZES, **WIDE_HASHED_SIZES},
    embedded={
        name: WIDE_HASHED_SIZES[name] for name in ("native_country_id", "occupation_id")
    },
    embedding_size=8,
)
_SCORE_COLUMNS = ("logit", "probability", "predicted")
_TRIAL_SCHEMA = (
    "trial_no int, first_layer_size int, num_layers int, scale_factor double, "
    "hidden_units array<int>, eval_count long, accuracy double, loss double, trial_rank int"
)


def _prepare_training_data(
    records_df: DataFrame, job_folder: str, schedule: Schedule
) -> tuple[FeatureTransform, TrainingSet, DataFrame]:
    """Return the feature transform (reused on restart), the training set and the evaluation examples."""
    if FeatureTransform.is_saved(records_df.sparkSession, job_folder):
        transform = FeatureTransform.load(records_df.sparkSession, job_folder)
    else:
        transform = fit_and_save(
            records_df.filter(col("split") == "train"), ENCODING, job_folder
        )
    examples_df = LAYOUT.examples(
        transform.apply(records_df), "label", "line_id", "split"
    )
    train_df, eval_df = (
        examples_df.filter(col("split") == split).drop("split")
        for split in ("train", "test")
    )
    return transform, TrainingSet.prepare(train_df, "line_id", schedule), eval_df


def train_income_model(
    spark: SparkSession,
    train_files: Lines,
    eval_files: Lines,
    job_folder: str,
    hidden_units: Sequence[int] = HIDDEN_UNITS,
    epochs: int = 4,
    schedule: Schedule = SCHEDULE,
) -> DataFrame:
    """Train, evaluate and export a model to `<job_folder>/models`, and return the scored eval records.

    An interrupted job resumes from `<job_folder>/checkpoints` unless the training data has changed.
    Evaluation accuracy and loss are written to `metrics.json`. Invalid lines are quarantined in `records`.
    """
    records_df = ingest_for_training(spark, train_files, eval_files, job_folder)
    transform, training_set, eval_df = _prepare_training_data(
        records_df, job_folder, schedule
    )
    checkpoint_folder = f"{job_folder}/checkpoints"
    initial_run, _ = resume_or_start(
        training_set,
        LAYOUT.network(LOGISTIC, hidden_units),
        LEARNING_RATE,
        epochs,
        checkpoint_folder,
    )
    (run,) = train(training_set, [initial_run], epochs)

    (metrics,) = evaluate({"": eval_df}, [run.model])
    files.write_json(spark, f"{job_folder}/metrics.json", metrics)
    version = export_model(
        spark, TabularModel(transform, LAYOUT, run.model), f"{job_folder}/models"
    )
    return TabularModel.load(spark, version.folder).score(
        records_df.filter(col("split") == "test")
    )


def search_income_model(
    spark: SparkSession,
    train_files: Lines,
    eval_files: Lines,
    job_folder: str,
    space: SearchSpace = SEARCH_SPACE,
    goal: str = "accuracy",
    trial_count: int = 6,
    epochs: int = 4,
    schedule: Schedule = SCHEDULE,
) -> DataFrame:
    """Run a random search over layer sizes, ranking trials by highest eval 'accuracy' or lowest 'loss'.

    Each trial's model is saved to `<job_folder>/trials/<trial_no>`, and the ranking is written to
    `<job_folder>/report`.
    """
    if goal not in ("accuracy", "loss"):
        raise ValueError(f"the goal is 'accuracy' or 'loss', not {goal!r}")
    records_df = ingest_for_training(spark, train_files, eval_files, job_folder)
    transform, training_set, eval_df = _prepare_training_data(
        records_df, job_folder, schedule
    )
    eval_count = eval_df.count()

    def create_run(trial: Trial) -> Run:
        layer_sizes = decaying_layer_sizes(
            trial["first_layer_size"], trial["num_layers"], trial["scale_factor"]
        )
        return Run(
            TrainedNetwork.untrained(LAYOUT.network(LOGISTIC, layer_sizes)),
            LEARNING_RATE,
        )

    def train_and_evaluate(trial_batch: Sequence[Trial]) -> list[dict]:
        models = [
            run.model
            for run in train(training_set, list(map(create_run, trial_batch)), epochs)
        ]
        for trial, model in zip(trial_batch, models):
            trial_folder = f"{job_folder}/trials/{trial['trial_no']}"
            TabularModel(transform, LAYOUT, model).save(spark, trial_folder)
        return [
            {"hidden_units": model.network.hidden, "eval_count": eval_count, **metrics}
            for model, metrics in zip(models, evaluate({"": eval_df}, models))
        ]

    conditions = [
        training_set.recipe,
        compute_table_digest(eval_df.drop("line_id")),
        epochs,
    ]
    trials = run_trials(
        spark,
        draw_trials(space, trial_count),
        train_and_evaluate,
        f"{job_folder}/trials",
        conditions=conditions,
    )
    ranked_trials = rank_trials(trials, goal, maximize=not lower_is_better(goal))
    return write_report(spark, ranked_trials, _TRIAL_SCHEMA, f"{job_folder}/report")


def score_instances(
    spark: SparkSession,
    models: str,
    instances: Lines,
    output: str,
    file_format: str = "json",
) -> DataFrame:
    """Score unlabeled 'json' or 'csv' instances with the latest model and write to `<output>/scores`.

    Each JSON line must be one object with all features. Each CSV line must be a full record; its label is ignored.
    Invalid lines are quarantined in the same table, with their file path and line number.
    """
    lines_df = read_numbered_lines(spark, instances)
    if file_format == "json":
        decoded_df = decode_complete_objects(lines_df, INSTANCE_TYPES)
    elif file_format == "csv":
        decoded_df = decode_lines(lines_df, CENSUS_CSV)
    else:
        raise ValueError(f"the format is 'json' or 'csv', not {file_format!r}")
    version = get_latest_version(spark, models)
    scores_df = (
        TabularModel.load(spark, version.folder)
        .score(decoded_df)
        .select(
            *["line_id", "file_path", "line_no", "line_text", "reject_reason"],
            lit(version.number).cast("long").alias("model_version"),
            *map(unless_rejected, _SCORE_COLUMNS),
        )
    )
    return accepted(write_outcomes(scores_df, f"{output}/scores"))


def census_income_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the census training split and return the scored test records."""
    job_folder = new_scratch_path(spark, "income-model")
    scored_df = train_income_model(
        spark, *load_archived_splits(spark, sf_dir), job_folder
    )
    return scored_df.select("line_id", "label", "logit", "probability", "predicted")


def census_hyperparameter_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank six income model architectures by test accuracy."""
    job_folder = new_scratch_path(spark, "income-search")
    return search_income_model(
        spark, *load_archived_splits(spark, sf_dir), job_folder
    ).drop("loss")


def census_instances_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and export a census model, then score all valid JSON and CSV instances."""
    job_folder = new_scratch_path(spark, "income-scoring")
    train_income_model(spark, *load_archived_splits(spark, sf_dir), job_folder)
    instances_df = load_table(spark, sf_dir, "census_instances").withColumnRenamed(
        "instance_id", "line_id"
    )

    def score_by_format(file_format: str) -> DataFrame:
        lines_df = instances_df.filter(col("file_format") == file_format)
        scores_df = score_instances(
            spark,
            f"{job_folder}/models",
            lines_df,
            f"{job_folder}/{file_format}",
            file_format,
        )
        source_columns = [
            col("line_id").alias("instance_id"),
            lit(file_format).alias("file_format"),
        ]
        return scores_df.select(*source_columns, "model_version", *_SCORE_COLUMNS)

    return score_by_format("json").union(score_by_format("csv"))
