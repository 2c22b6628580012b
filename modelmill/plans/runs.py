"""Training run log analysis: deployment gates, early stopping and top trials per study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    isnotnull,
    min_by,
    size,
    sort_array,
    struct,
)

from modelmill.functions.columns import evaluate_once
from modelmill.functions.histories import (
    DEFAULT_PATIENCE,
    early_stopping,
    last_value,
    lowest_value,
)
from modelmill.operators.gates import Thresholds, failed_thresholds
from modelmill.operators.ordering import top_per_group
from modelmill.session import new_scratch_path
from modelmill.sources.tables import (
    Source,
    load_table,
    read_source,
    safe_overwrite_writer,
    write_table,
)

HYPERPARAMETERS = ("num_hidden_layers", "hidden_size", "learning_rate")
ERROR_THRESHOLDS = '{"root_mean_squared_error": 2000, "mae": 480}'


def gate_runs(
    spark: SparkSession, runs: Source, thresholds: Thresholds = ERROR_THRESHOLDS
) -> DataFrame:
    """Check each run's final epoch against thresholds on any of the metrics in its `history`.

    Adds `last` (a struct of the final metric values), `failed_metrics` and a `deploy` flag.
    """
    df = read_source(spark, runs)
    metric_names = df.schema["history"].dataType.names
    final_metrics = struct(
        *[last_value(col("history")[name]).alias(name) for name in metric_names]
    )
    failed_metrics = failed_thresholds(
        {name: col("last")[name] for name in metric_names}, thresholds
    )
    return (
        df.withColumn("last", final_metrics)
        .withColumn("failed_metrics", failed_metrics)
        .withColumn("deploy", size("failed_metrics") == 0)
    )


def stopping_points(
    spark: SparkSession,
    runs: Source,
    metric: str = "val_loss",
    patience: int = DEFAULT_PATIENCE,
) -> DataFrame:
    """Return the early stopping epoch and best epoch for each run that logged the metric."""
    losses = col("history")[metric]
    runs_with_metric = read_source(spark, runs).filter(size(losses) > 0)
    return (
        evaluate_once(runs_with_metric, {"stop": early_stopping(losses, patience)})
        .select("run_id", "stop.*")
        .withColumnRenamed("best_loss", f"best_{metric}")
    )


def write_best_trials(
    spark: SparkSession,
    runs: Source,
    output: str,
    count: int = 2,
    metric: str = "val_mae",
) -> DataFrame:
    """Rank each study's trials by the mean of the per-run metric minimum, and keep the top `count`.

    Writes the ranking to `<output>/ranking`, and one JSON line per study, with its hyperparameters
    in rank order, to `<output>/best_settings`.
    """
    results = read_source(spark, runs).withColumn(
        "result", lowest_value(col("history")[metric])
    )
    trials = (
        results.filter(isnotnull("result"))
        .groupBy("study_id", "trial_id")
        .agg(
            F.count("*").cast("int").alias("run_count"),
            avg("result").alias(metric),
            *[min_by(name, "run_id").alias(name) for name in HYPERPARAMETERS],
        )
    )
    best_trials = top_per_group(
        trials, ["study_id"], [metric, "trial_id"], count, "trial_rank"
    )
    columns = [
        "study_id",
        "trial_rank",
        "trial_id",
        "run_count",
        metric,
        *HYPERPARAMETERS,
    ]
    ranking_df = write_table(best_trials.select(*columns), f"{output}/ranking")
    ranked_settings = sort_array(collect_list(struct("trial_rank", *HYPERPARAMETERS)))
    settings = ranking_df.groupBy("study_id").agg(
        ranked_settings.alias("best_settings")
    )
    path = f"{output}/best_settings"
    safe_overwrite_writer(settings, path).json(path, ignoreNullFields=False)
    return ranking_df


def last_epoch_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each run's final training RMSE and MAE meet the deployment thresholds."""
    return gate_runs(spark, load_table(spark, sf_dir, "training_runs")).select(
        "run_id",
        col("last.root_mean_squared_error").alias("last_rmse"),
        col("last.mae").alias("last_mae"),
        "failed_metrics",
        "deploy",
    )


def best_epoch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's early stopping epoch and best epoch, using validation loss with a patience of five."""
    return stopping_points(spark, load_table(spark, sf_dir, "training_runs"))


def top_trials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the two best hyperparameter configurations for each study."""
    runs = load_table(spark, sf_dir, "training_runs")
    return write_best_trials(spark, runs, new_scratch_path(spark, "best-trials"))
