"""Experiments that compare tip models across label rules and training windows.

Each variant stores its transform, example shards, checkpoints and published models under
`<output>/<name>`. Slice metrics for all variants are written to `<output>/slice_metrics`.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from modelmill.functions.times import Instant
from modelmill.learning.tabular import TabularModel
from modelmill.operators.transforms import Definition
from modelmill.plans.taxi.evaluation import MODEL_COLUMN, write_sliced_metrics
from modelmill.plans.taxi.extract import (
    LAST_MONTH,
    THREE_YEARS,
    export_stages,
    extract_trips,
    read_export,
)
from modelmill.plans.taxi.ingest import read_archived_splits, ingest_split_files
from modelmill.plans.taxi.preprocess import CALENDAR_COLUMNS, LABEL, build_tip_features
from modelmill.plans.taxi.schema import (
    GENEROUS_TIP_RATIO,
    KEY,
    MODEST_TIP_RATIO,
    load_trips,
)
from modelmill.plans.taxi.training import preprocess_and_train
from modelmill.session import run_concurrently, new_scratch_path
from modelmill.sources.datasets import dataset_path
from modelmill.sources.landing import Lines
from modelmill.sources.tables import Source, read_source, write_table


def _label_column(definition: Definition) -> Column:
    return definition[LABEL].apply().cast("int").alias("label")


def _score_examples(
    name: str,
    model: TabularModel,
    trips: DataFrame,
    definition: Definition,
    *extra_cols: str,
) -> DataFrame:
    score = col("probability").alias("score")
    return model.score(trips).select(
        lit(name).alias(MODEL_COLUMN),
        *extra_cols,
        *CALENDAR_COLUMNS,
        "company",
        _label_column(definition),
        score,
    )


def compare_definitions(
    spark: SparkSession,
    train_files: Lines,
    eval_files: Lines,
    definitions: Mapping[str, Definition],
    output: str,
) -> DataFrame:
    """Train, evaluate and publish one model per named definition; return their eval scores.

    The files are parsed once and reused by all variants.
    """
    trips = ingest_split_files(spark, train_files, eval_files, output)
    eval_df = trips.filter(col("split") == "eval")

    def train_and_score(name: str, definition: Definition) -> DataFrame:
        model = preprocess_and_train(
            trips, "line_id", definition, dataset_path(output, name)
        )
        return _score_examples(name, model, eval_df, definition, "line_id")

    scored_dfs = run_concurrently(
        spark, [partial(train_and_score, *entry) for entry in definitions.items()]
    )
    scores = write_table(reduce(DataFrame.unionByName, scored_dfs), f"{output}/scores")
    write_sliced_metrics(spark, scores, output)
    return scores


def compare_windows(
    spark: SparkSession,
    table: Source,
    windows: Mapping[str, tuple[Instant, Instant]],
    output: str,
) -> DataFrame:
    """Train and publish one model per named time window, and evaluate all on the first window.

    Split assignment is independent of the window, so eval trips cannot leak into any training set.
    Returns the first window's trips with each model's score as `probability_<name>`.
    """
    trips = read_source(spark, table)
    definition = build_tip_features()
    extracts = {name: extract_trips(trips, *bounds) for name, bounds in windows.items()}
    comparison_df = next(iter(extracts.values()))
    train_tasks = [
        partial(
            preprocess_and_train, extract, KEY, definition, dataset_path(output, name)
        )
        for name, extract in extracts.items()
    ]
    *models, _ = run_concurrently(
        spark, [*train_tasks, partial(export_stages, comparison_df, output, "eval")]
    )

    eval_df = read_export(spark, output, "eval")
    scored_dfs = [
        _score_examples(*named_model, eval_df, definition)
        for named_model in zip(windows, models)
    ]
    write_sliced_metrics(spark, reduce(DataFrame.unionByName, scored_dfs), output)

    for name, model in zip(windows, models):
        comparison_df = model.score(comparison_df).withColumnRenamed(
            "probability", f"probability_{name}"
        )
    return comparison_df.select(
        KEY, "split", _label_column(definition), *[f"probability_{n}" for n in windows]
    )


def taxi_label_rule_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the eval scores of two models trained to predict tips above 20% and above 5%."""
    definitions = {
        "tip_20": build_tip_features(GENEROUS_TIP_RATIO),
        "tip_5": build_tip_features(MODEST_TIP_RATIO),
    }
    output = new_scratch_path(spark, "label-rules")
    scores = compare_definitions(
        spark, *read_archived_splits(spark, sf_dir), definitions, output
    )
    tip_percent = (
        substring_index(MODEL_COLUMN, "_", -1).cast("int").alias("tip_percent")
    )
    return scores.select(
        tip_percent, "line_id", "label", col("score").alias("probability")
    )


def taxi_training_window_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the last month's trips with models trained on that month and on three years of data."""
    windows = {"month": LAST_MONTH, "years": THREE_YEARS}
    output = new_scratch_path(spark, "training-windows")
    return compare_windows(spark, load_trips(spark, sf_dir), windows, output)
