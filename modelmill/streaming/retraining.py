"""Handle retraining requests from the drift monitor: train, validate and publish the duration model.

In addition to the monitor's tables, the output directory contains `models` (model versions per dataset),
`answers` (the model version for each request) and `trainings`. Each training run's directory is named
by a hash of its rides and settings, and contains its checkpoints, `history.json` and `outcome.json`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from modelmill.functions.hashing import rows_digest, settings_digest
from modelmill.functions.numbers import is_finite
from modelmill.learning.tabular import TabularModel
from modelmill.learning.trainer import Schedule, resume_or_start
from modelmill.operators.drift import DRIFT_THRESHOLD
from modelmill.operators.gates import Thresholds, passes
from modelmill.plans.bikes.schema import (
    KEY,
    LABEL,
    RIDE_COLUMNS,
    VERSION,
    split_from_file_name,
    get_labelled_splits,
    load_rides,
)
from modelmill.plans.bikes.training import RMSE_GATE, DurationTask
from modelmill.session import run_concurrently, new_scratch_path
from modelmill.sources import files
from modelmill.sources.tables import (
    Source,
    group_folder,
    read_source,
    create_local_table,
    write_table,
)
from modelmill.sources.versions import Version, get_next_version
from modelmill.streaming import core
from modelmill.streaming.core import MicroBatchConfig
from modelmill.streaming.drift_monitor import TRIGGER_BUCKET, watch_triggers

DEFAULT_HYPERPARAMETERS = {
    "num_hidden_layers": 3,
    "hidden_size": 64,
    "learning_rate": 0.01,
}

_OUTCOME_SCHEMA = (
    "data_dir string, model_version long, train_rmse double, published boolean"
)
_SCORED_SCHEMA = (
    "ride_id long, data_dir string, split string, duration double, predicted double, request_count long, "
    "train_rmse double, published boolean"
)


def get_models_path(output: str, data_dir: str) -> str:
    """Return the directory that holds a dataset's model versions."""
    return group_folder(f"{output}/models", data_dir)


@dataclass(frozen=True)
class Retrainer:
    """Handles retraining requests, training one model per combination of dataset contents and settings."""

    output: str
    hyperparameters: Mapping[str, Any]
    epochs: int
    thresholds: Thresholds
    schedule: Schedule

    def answer(self, requests: DataFrame, rides: DataFrame) -> DataFrame:
        """Join each request to its dataset's training outcome, training only if no outcome exists yet."""
        requested_dirs = [
            name for (name,) in requests.select(VERSION).distinct().collect()
        ]
        train_df = get_labelled_splits(rides.filter(col(VERSION).isin(requested_dirs)))[
            0
        ]
        digests = (
            train_df.groupBy(VERSION).agg(rows_digest(KEY, *RIDE_COLUMNS)).collect()
        )
        outcomes = run_concurrently(
            rides.sparkSession, [partial(self._outcome, rides, *row) for row in digests]
        )
        return requests.join(
            create_local_table(rides.sparkSession, outcomes, _OUTCOME_SCHEMA),
            VERSION,
            "left",
        )

    def _outcome(
        self, rides: DataFrame, data_dir: str, content_digest: str
    ) -> dict[str, Any]:
        spark = rides.sparkSession
        models_path = get_models_path(self.output, data_dir)
        run_dir = f"{self.output}/trainings/{settings_digest(data_dir, content_digest, asdict(self))}"
        if not files.exists(spark, f"{run_dir}/outcome.json"):
            model = self._train(rides.filter(col(VERSION) == data_dir), run_dir)
            metrics = model.trained.history[-1]
            version = get_next_version(spark, models_path)
            model.save(spark, version.folder)
            published = metrics["rmse"] is not None and passes(metrics, self.thresholds)
            outcome = {
                "model_version": version.number,
                "train_rmse": metrics["rmse"],
                "published": published,
            }
            files.write_json(
                spark, f"{run_dir}/outcome.json", {VERSION: data_dir, **outcome}
            )
        # Commit after recording the outcome so that a replay does not create a duplicate model version.
        outcome = files.read_json(spark, f"{run_dir}/outcome.json")
        Version(models_path, outcome["model_version"]).commit(
            spark, outcome["published"]
        )
        return outcome

    def _train(self, rides: DataFrame, run_dir: str) -> TabularModel:
        task = DurationTask.of(rides, self.schedule)
        params = self.hyperparameters
        network = task.network(params["num_hidden_layers"], params["hidden_size"])
        initial_run, _ = resume_or_start(
            task.data,
            network,
            params["learning_rate"],
            self.epochs,
            f"{run_dir}/checkpoints",
        )
        (run,) = task.train_fully([initial_run], self.epochs)
        files.write_json(
            rides.sparkSession, f"{run_dir}/history.json", run.model.history
        )
        return task.model(run.model)


def start_retraining(
    spark: SparkSession,
    source: str,
    rides: Source,
    output: str,
    hyperparameters: Mapping[str, Any] = DEFAULT_HYPERPARAMETERS,
    epochs: int = 3,
    thresholds: Thresholds = RMSE_GATE,
    schedule: Schedule = Schedule(),
    cadence: MicroBatchConfig = MicroBatchConfig(),
    bucket: str = TRIGGER_BUCKET,
    drift_threshold: float = DRIFT_THRESHOLD,
) -> StreamingQuery:
    """Check incoming triggers for drift, retrain on request and publish models that pass the quality gate.

    `hyperparameters` is one entry of the `best_settings.json` written by tuning. Duplicate or replayed
    requests reuse the existing model unless the training data or settings have changed. A restarted
    job resumes its last micro-batch, continuing each training run from its last epoch.
    """
    if epochs < 1:
        raise ValueError(f"train for at least one epoch, not {epochs}")
    retrainer = Retrainer(output, hyperparameters, epochs, thresholds, schedule)

    def process_requests(requests: DataFrame, batch_id: int) -> None:
        write_table(
            retrainer.answer(requests, read_source(spark, rides)),
            f"{output}/answers/batch={batch_id}",
        )

    return watch_triggers(
        spark, source, rides, output, cadence, bucket, drift_threshold, process_requests
    )


def read_retrain_results(spark: SparkSession, output: str) -> DataFrame:
    """Read the retraining requests processed so far, each with its model version."""
    return core.read_output(
        spark, f"{output}/answers", f"event_id long, {_OUTCOME_SCHEMA}"
    )


def stream_triggered_retrain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the triggers and score the rides of each retrained dataset with that dataset's model."""
    rides = load_rides(spark, sf_dir)
    output = new_scratch_path(spark, "triggered-retraining")
    core.replay_table(
        spark, sf_dir, "storage_events", start_retraining, rides=rides, output=output
    )
    outcomes_df = (
        read_retrain_results(spark, output)
        .groupBy(VERSION, "model_version", "train_rmse", "published")
        .count()
    )
    labelled_df = (
        rides.filter(is_finite(LABEL))
        .withColumn("split", split_from_file_name())
        .dropna(subset="split")
    )
    result_dfs = [create_local_table(spark, [], _SCORED_SCHEMA)]
    for (
        data_dir,
        model_version,
        train_rmse,
        published,
        request_count,
    ) in outcomes_df.collect():
        model = TabularModel.load(
            spark, Version(get_models_path(output, data_dir), model_version).folder
        )
        scored_df = model.score(labelled_df.filter(col(VERSION) == data_dir))
        summary_cols = map(lit, [request_count, train_rmse, published])
        result_dfs.append(
            scored_df.select(KEY, VERSION, "split", LABEL, "predicted", *summary_cols)
        )
    return reduce(DataFrame.union, result_dfs)
