"""Retrain the duration model only when a new dataset version has drifted.

The output directory contains `stats` (one snapshot per version), `models` and `decisions` (one small
JSON file per version). Versions with a recorded decision are not reprocessed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from modelmill.functions.columns import named
from modelmill.learning.linear import LinearModel, score_by_group
from modelmill.operators.cleaning import fill_non_finite
from modelmill.operators.drift import DRIFT_THRESHOLD, drift_from_histogram
from modelmill.operators.gates import Thresholds, passes
from modelmill.operators.regression_metrics import regression_metrics
from modelmill.plans.bikes.schema import (
    DISTANCE_AND_WEATHER_COLUMNS,
    LABEL,
    VERSION,
    get_labelled_splits,
    load_rides,
)
from modelmill.plans.bikes.statistics import (
    label_baselines,
    label_counts,
    save_snapshots,
)
from modelmill.plans.bikes.training import RMSE_GATE
from modelmill.session import new_scratch_path
from modelmill.sources import files
from modelmill.sources.tables import (
    Source,
    group_folder,
    materialize,
    read_source,
    create_local_table,
)
from modelmill.sources.versions import Version, get_next_version

logger = logging.getLogger(__name__)

NO_BASELINE = "none"

_DECISION_SCHEMA = (
    "data_dir string, row_count long, baseline_dir string, divergence double, retrained boolean, "
    "train_rmse double, published boolean"
)


def stats_path(output: str, data_dir: str) -> str:
    """Return the path to a version's statistics, for use as a later version's baseline."""
    return group_folder(f"{output}/stats", data_dir)


def retrain_on_drift(
    spark: SparkSession,
    rides: Source,
    output: str,
    baseline_stats: str = NO_BASELINE,
    drift_threshold: float = DRIFT_THRESHOLD,
    thresholds: Thresholds = RMSE_GATE,
) -> DataFrame:
    """Process each dataset version in `rides` in order and return the retraining decisions.

    A version triggers retraining if there is no baseline yet, or if its training durations have drifted
    from the saved baseline statistics; it then becomes the new baseline. Its model is published if it
    passes `thresholds`, which may reference any error metric. Drift is computed from duration counts and
    all models are fitted together, so the number of scans does not grow with the number of versions.
    """
    df = read_source(spark, rides)
    models_dir = f"{output}/models"
    counts = materialize(label_counts(df), "duration-counts")
    version_sizes = dict(sorted(counts.groupBy(VERSION).sum("weight").collect()))
    decision_paths = {
        name: f"{group_folder(f'{output}/decisions', name)}/decision.json"
        for name in version_sizes
    }
    decisions = {
        name: files.read_json(spark, path)
        for name, path in decision_paths.items()
        if files.exists(spark, path)
    }
    pending = [name for name in version_sizes if name not in decisions]
    if pending:
        save_snapshots(spark, df.filter(col(VERSION).isin(pending)), f"{output}/stats")
    saved_baselines = _load_baselines(
        spark, [stats_path(output, name) for name in version_sizes]
    )
    initial_baselines = _load_baselines(
        spark, [] if baseline_stats == NO_BASELINE else [baseline_stats]
    )

    baseline = initial_baselines[max(initial_baselines)] if initial_baselines else None
    drift = None
    for name, row_count in version_sizes.items():
        if name in pending:
            decisions[name] = {
                VERSION: name,
                "row_count": row_count,
                "retrained": True,
                "published": False,
            }
            if baseline:
                drift = drift or drift_from_histogram(
                    counts.filter(col(VERSION) >= name), VERSION, *baseline[1:]
                )
                drifted = drift[name] >= drift_threshold
                decisions[name] |= {
                    "baseline_dir": baseline[0],
                    "divergence": drift[name],
                    "retrained": drifted,
                }
        if decisions[name]["retrained"]:
            baseline, drift = saved_baselines[name], None

    for name, model, metrics in _retrain(
        df, [name for name in pending if decisions[name]["retrained"]]
    ):
        model_version = get_next_version(spark, models_dir)
        model.save(spark, model_version.folder)
        published = passes(metrics, thresholds)
        decisions[name] |= {
            "model_version": model_version.number,
            "train_rmse": model.rmse,
            "published": published,
        }
    for name in pending:
        files.write_json(spark, decision_paths[name], decisions[name])
        logger.info("decided %s", decisions[name])
    # Commit only after recording the decision so that a rerun cannot create a duplicate model.
    for decision in decisions.values():
        if decision["retrained"]:
            Version(models_dir, decision["model_version"]).commit(
                spark, decision["published"]
            )
    return create_local_table(
        spark, [decisions[name] for name in version_sizes], _DECISION_SCHEMA
    )


def _load_baselines(spark: SparkSession, paths: Sequence[str]) -> dict[str, Row]:
    """Load the saved duration histograms from `paths`, keyed by dataset version."""
    rows = label_baselines(spark.read.parquet(*paths)).collect() if paths else []
    return {row.baseline: row for row in rows}


def _retrain(
    rides: DataFrame, versions: Sequence[str]
) -> list[tuple[str, LinearModel, dict]]:
    """Fit one model per dataset version and return (version, model, training metrics) tuples."""
    if not versions:
        return []
    train = fill_non_finite(
        get_labelled_splits(rides)[0].filter(col(VERSION).isin(*versions)),
        DISTANCE_AND_WEATHER_COLUMNS,
    )
    models = LinearModel.fit_each(train, VERSION, DISTANCE_AND_WEATHER_COLUMNS, LABEL)
    metrics = (
        score_by_group(train, VERSION, models)
        .groupBy(VERSION)
        .agg(*named(regression_metrics("predicted", LABEL)))
    )
    return [
        (row[VERSION], models[row[VERSION]], row.asDict())
        for row in sorted(metrics.collect())
    ]


def bike_drift_gated_retrain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run drift-triggered retraining and return each version's drift, retraining and publication status."""
    return retrain_on_drift(
        spark, load_rides(spark, sf_dir), new_scratch_path(spark, "retraining")
    )
