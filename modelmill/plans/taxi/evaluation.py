"""Evaluate tip models on their logged predictions, overall and by slice."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    dayofweek,
    expr,
    hour,
    month,
    try_divide,
    when,
)

from modelmill.functions.columns import named
from modelmill.functions.numbers import is_finite
from modelmill.functions.predictions import DEFAULT_CONFIDENCE, predict_label
from modelmill.operators import binary_metrics
from modelmill.operators.comparison import compare_models
from modelmill.operators.gates import Thresholds, with_deploy_decision
from modelmill.operators.joins import lookup_join
from modelmill.operators.slices import (
    OVERALL,
    SliceSpec,
    expand_slices,
    slice_columns,
    slice_keys,
)
from modelmill.plans.taxi.schema import (
    BY_COMPANY,
    BY_HOUR,
    KEY,
    START_TIME_COLUMN,
    TRIP_SLICES,
    load_trips,
    tip_condition_sql,
)
from modelmill.session import new_scratch_path
from modelmill.sources.tables import (
    Source,
    load_table,
    read_source,
    write_groups,
    write_table,
)

MODEL_COLUMN = "model_name"
HOURLY_SLICES = (OVERALL, BY_HOUR)


def has_score() -> Column:
    """Return a predicate for scores in [0, 1], as the log also contains other models' outputs."""
    return col("score").between(0.0, 1.0)


def get_trip_labels(trips: DataFrame, features: Sequence[str] = ()) -> DataFrame:
    """Return each trip's `example_key`, ground-truth `label` and requested raw or calendar features."""
    calendar_columns = {
        "trip_start_hour": hour(START_TIME_COLUMN),
        "trip_start_day": dayofweek(START_TIME_COLUMN),
        "trip_start_month": month(START_TIME_COLUMN),
    }
    return trips.select(
        col(KEY).alias("example_key"),
        expr(tip_condition_sql()).cast("int").alias("label"),
        *named({name: calendar_columns.get(name, col(name)) for name in features}),
    )


def get_logged_examples(
    log_df: DataFrame, trips: DataFrame, features: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate logged predictions, which may be redelivered, and join them to their trip labels."""
    scores = log_df.filter(has_score()).select(
        "prediction_id", MODEL_COLUMN, "example_key", "score"
    )
    labels = get_trip_labels(trips, features)
    return lookup_join(scores.distinct(), labels, ["example_key"], key_source=scores)


def write_sliced_metrics(
    spark: SparkSession,
    examples: Source,
    output: str,
    specs: Sequence[SliceSpec] = TRIP_SLICES,
    ranking: bool = True,
    **extra_metrics: Column,
) -> DataFrame:
    """Evaluate scored examples by slice into `<output>/slice_metrics`, one folder per model.

    The results of other models stay as they are, and the returned table holds those too.
    """
    scored_df = read_source(spark, examples)
    metrics = binary_metrics.evaluate_slices(
        scored_df, specs, [MODEL_COLUMN], ranking, **extra_metrics
    )
    return write_groups(metrics, f"{output}/slice_metrics", MODEL_COLUMN)


def compare_evaluated(
    spark: SparkSession,
    slice_metrics: Source,
    models: Mapping[str, str],
    specs: Sequence[SliceSpec] = TRIP_SLICES,
    metrics: Sequence[str] = ("accuracy", "log_loss"),
) -> DataFrame:
    """Compare the saved slice metrics of two models. `models` maps column suffixes to model names."""
    metrics_df = read_source(spark, slice_metrics)
    results = {
        suffix: metrics_df.filter(col(MODEL_COLUMN) == name)
        for suffix, name in models.items()
    }
    return compare_models(results, slice_keys(specs), metrics)


def gate_classifiers(
    spark: SparkSession,
    examples: Source,
    output: str,
    thresholds: Thresholds,
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Write each model's exact metrics and deployment decision to `<output>/decisions`."""
    metrics = binary_metrics.ranking_metrics(
        read_source(spark, examples), [MODEL_COLUMN], confidence
    )
    return write_table(with_deploy_decision(metrics, thresholds), f"{output}/decisions")


def _load_logged_examples(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    log_df = load_table(spark, data_dir, "prediction_log")
    return get_logged_examples(log_df, load_trips(spark, data_dir), features)


def taxi_sliced_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each tip model's metrics overall and for five slice specs over the raw trips."""
    keys = slice_keys(TRIP_SLICES)
    examples = _load_logged_examples(spark, sf_dir, *keys[1:])
    metrics = write_sliced_metrics(
        spark, examples, new_scratch_path(spark, "sliced-evaluation")
    )
    return metrics.drop("f1_score")


def binary_metric_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each tip model meets the deployment threshold of 0.9 PR AUC."""
    output = new_scratch_path(spark, "binary-gate")
    decisions = gate_classifiers(
        spark, _load_logged_examples(spark, sf_dir), output, {"au_prc": 0.9}
    )
    metric_columns = [
        "example_count",
        "au_roc",
        "au_prc",
        "log_loss",
        "precision",
        "recall",
        "f1_score",
    ]
    return decisions.select(MODEL_COLUMN, *metric_columns, "deploy")


def sliced_auc_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each tip model's ROC AUC per pickup area using fixed-width score bins."""
    area_col = "pickup_community_area"
    return binary_metrics.binned_roc_auc(
        _load_logged_examples(spark, sf_dir, area_col), [MODEL_COLUMN, area_col]
    )


def roc_pr_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confusion matrix counts and rates at 1% threshold steps, overall and by hour."""
    examples = expand_slices(
        _load_logged_examples(spark, sf_dir, "trip_start_hour"), HOURLY_SLICES
    )
    return binary_metrics.threshold_curve(
        examples, [MODEL_COLUMN, *slice_columns(HOURLY_SLICES)]
    ).select(
        MODEL_COLUMN,
        *slice_keys(HOURLY_SLICES),
        col("step").alias("threshold_pct"),
        *[
            "tp",
            "fp",
            "tn",
            "fn",
            "precision",
            "recall",
            "false_positive_rate",
            "f1_score",
        ],
    )


def operating_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select three decision thresholds per tip model, for confidence, precision and recall targets."""
    return binary_metrics.select_operating_points(
        _load_logged_examples(spark, sf_dir), [MODEL_COLUMN]
    )


def calibration_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean score and mean label in ten score bins, overall and by hour."""
    examples = expand_slices(
        _load_logged_examples(spark, sf_dir, "trip_start_hour"), HOURLY_SLICES
    )
    return binary_metrics.calibration_bins(
        examples, [MODEL_COLUMN, *slice_columns(HOURLY_SLICES)]
    )


def model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and compare the metrics of the one-month and three-year models, overall and by company."""
    specs = (OVERALL, BY_COMPANY)
    output = new_scratch_path(spark, "model-comparison")
    examples = _load_logged_examples(spark, sf_dir, "company")
    metrics_df = write_sliced_metrics(spark, examples, output, specs, ranking=False)
    return compare_evaluated(
        spark, metrics_df, {"month": "tip_month", "years": "tip_years"}, specs
    )


def custom_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute custom slice metrics: Brier score, calibration ratio and fare-weighted accuracy."""
    score, label = col("score"), col("label")
    fare_weight = when(is_finite("fare") & (col("fare") > 0), col("fare"))
    is_correct = (predict_label(score) == label).cast("int")
    extra_metrics = {
        "brier_score": avg((score - label) * (score - label)),
        "calibration_ratio": try_divide(F.sum(score), F.sum(label)),
        "fare_weighted_accuracy": try_divide(
            F.sum(fare_weight * is_correct), F.sum(fare_weight)
        ),
    }
    examples = _load_logged_examples(spark, sf_dir, "trip_start_hour", "fare")
    metrics = binary_metrics.evaluate_slices(
        examples, HOURLY_SLICES, [MODEL_COLUMN], ranking=False, **extra_metrics
    )
    return metrics.select(
        MODEL_COLUMN, *slice_keys(HOURLY_SLICES), "example_count", *extra_metrics
    )
