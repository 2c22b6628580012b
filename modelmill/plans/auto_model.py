"""AutoML pipeline for tabular data: model selection, evaluation, explanation and deployment gating."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from modelmill.functions.columns import column
from modelmill.functions.hashing import hash_split
from modelmill.learning import selection
from modelmill.learning.registry import BASELINE_FILE
from modelmill.learning.trainer import Schedule
from modelmill.operators.attribution import compute_baseline
from modelmill.operators.cleaning import choose_features
from modelmill.operators.gates import Thresholds, passes
from modelmill.operators.splits import split_by_time
from modelmill.plans.bikes import schema as rides
from modelmill.plans.bikes.reports import MAE_THRESHOLD
from modelmill.plans.census import ingest as census
from modelmill.session import run_concurrently, new_scratch_path
from modelmill.sources import datasets, files
from modelmill.sources.tables import Source, read_source, write_table
from modelmill.sources.versions import get_next_version

_TEST_SPLIT_MODULUS = 10
_VALIDATION_SPLIT_MODULUS = 5
_TIME_SPLIT_WEIGHTS = {"train": 8, "validation": 1, "test": 1}


def _split_rows(df: DataFrame, key: str, by_time: bool) -> list[DataFrame]:
    """Split the dataset into training, validation and test DataFrames."""
    split = col("split")
    split_group = when(split.isin(*_TIME_SPLIT_WEIGHTS), split).when(
        split.isNotNull(), "other"
    )
    found_splits = dict(df.groupBy(split_group).agg(F.min(split)).collect())
    if "other" in found_splits:
        raise ValueError(
            f"a split is one of {list(_TIME_SPLIT_WEIGHTS)} or null, not {found_splits['other']!r}"
        )
    train_df, validation_df, test_df = (
        df.filter(split == name) for name in _TIME_SPLIT_WEIGHTS
    )
    if by_time or "validation" in found_splits:
        return [train_df, validation_df, test_df]
    is_holdout = (
        hash_split(key, _VALIDATION_SPLIT_MODULUS, "validation") == "validation"
    )
    remaining_df = train_df.filter(~is_holdout)
    return [
        train_df if remaining_df.isEmpty() else remaining_df,
        train_df.filter(is_holdout),
        test_df,
    ]


def build_model(
    spark: SparkSession,
    table: Source,
    key: str,
    target: str,
    output: str,
    name: str = "training",
    overrides: datasets.Overrides | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    objective: str = "rmse",
    budget: int = 6,
    thresholds: Thresholds = None,
    time_column: str | None = None,
    categories: selection.CategoryEncoding = selection.CategoryEncoding(),
    schedule: Schedule = Schedule(),
    importance_orders: int | None = 1,
) -> DataFrame:
    """Import a table as the dataset `name`, then select, evaluate and gate a model for `target`.

    `objective` determines whether the task is regression or classification (0/1 target). The `split`
    column assigns rows to fitting ('train'), model selection ('validation', falling back to 20% of
    the training rows) or final evaluation only ('test'). If `time_column` is set, the split is
    generated chronologically as 80/10/10. With neither column, rows are split by a hash of `key`.

    Writes `datasets`, `candidates.json`, `metrics.json`, `predictions`, `importances` and `models`
    under `output`. Importances use `importance_orders` feature permutations per test row, or are
    exact if it is None. The best model is saved with a baseline of typical training values, and is
    published only if it was fitted on at least one row and its test metrics pass `thresholds`.
    Returns the scored test rows.
    """
    df = read_source(spark, table)
    roles = {key: "key", target: "target", "split": "split"}
    if time_column:
        df = split_by_time(df, time_column, _TIME_SPLIT_WEIGHTS)
        roles = {**roles, time_column: "time"}
    elif "split" not in df.columns:
        df = df.withColumn("split", hash_split(key, _TEST_SPLIT_MODULUS, "test"))
    key_override = {key: datasets.CATEGORY} if dict(df.dtypes)[key] == "string" else {}
    type_overrides = {target: datasets.NUMERIC, **key_override, **(overrides or {})}
    dataset_df = datasets.import_dataset(
        df, f"{output}/datasets", name, type_overrides, roles
    )

    specs = {spec.column_name: spec for spec in datasets.get_column_specs(dataset_df)}
    if specs[target].invalid_count and specs[target].inferred_type != datasets.NUMERIC:
        raise ValueError(
            f"the target {target} must hold numbers; give two classes as 0 and 1"
        )
    candidate_features = [
        feature
        for feature, spec in specs.items()
        if spec.column_role in ("feature", "time")
    ]
    features = [
        specs[feature]
        for feature in choose_features(candidate_features, include, exclude)
    ]
    label = column(target)
    labelled_df = dataset_df.filter(label.isNotNull())
    train_df, validation_df, test_df = _split_rows(
        labelled_df, key, by_time=bool(time_column)
    )
    model, leaderboard = selection.select_model(
        train_df,
        validation_df,
        key,
        features,
        label,
        objective,
        budget,
        categories,
        schedule,
    )
    baseline = compute_baseline(
        labelled_df.filter(col("split") == "train"),
        [spec.column_name for spec in features],
    )
    files.write_json(spark, f"{output}/candidates.json", leaderboard)

    version = get_next_version(spark, f"{output}/models")
    files.write_json(spark, f"{version.folder}/{BASELINE_FILE}", baseline)
    predictions_df, _, _ = run_concurrently(
        spark,
        [
            lambda: write_table(model.score(test_df), f"{output}/predictions"),
            lambda: write_table(
                selection.feature_importances(
                    model, test_df, key, baseline, importance_orders
                ),
                f"{output}/importances",
            ),
            lambda: model.save(spark, version.folder),
        ],
    )
    metrics = selection.measure(predictions_df, label, objective)
    files.write_json(spark, f"{output}/metrics.json", metrics)
    should_deploy = leaderboard[0]["fitted_rows"] > 0 and passes(metrics, thresholds)
    version.commit(spark, should_deploy)
    return predictions_df.withColumns(
        {
            "model_family": lit(leaderboard[0]["family"]),
            **{
                f"test_{metric}": lit(value).cast("double")
                for metric, value in metrics.items()
            },
            "deployed": lit(should_deploy),
        }
    )


def build_duration_model(
    spark: SparkSession, delivered: DataFrame, output: str, **settings: Any
) -> DataFrame:
    """Run `build_model` to predict ride duration, deriving each ride's split from its file name."""
    rides_df = delivered.select(
        rides.KEY, rides.split_from_file_name().alias("split"), *rides.RIDE_COLUMNS
    )
    return build_model(
        spark,
        rides_df,
        rides.KEY,
        rides.LABEL,
        output,
        "rides",
        rides.MODEL_TYPES,
        **settings,
    )


def bike_auto_model_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict test ride durations with the best of six candidate models."""
    output = new_scratch_path(spark, "auto-model")
    scored_df = build_duration_model(
        spark, rides.load_rides(spark, sf_dir), output, thresholds=MAE_THRESHOLD
    )
    return scored_df.select(
        rides.KEY, rides.LABEL, "predicted", "model_family", "test_mae", "deployed"
    )


def census_auto_model_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each test record's high-income probability using the model family with the best ROC AUC."""
    output = new_scratch_path(spark, "auto-model")
    census_df = census.ingest_for_training(
        spark, *census.load_archived_splits(spark, sf_dir), output
    )
    scored_df = build_model(
        spark,
        census_df,
        key="line_id",
        target="label",
        output=output,
        exclude=["file_path"],
        objective="au_roc",
        budget=4,
        thresholds={"au_roc": 0.8},
    )
    return scored_df.select(
        "line_id", "label", "probability", "model_family", "test_au_roc", "deployed"
    )
