"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from modelmill.learning.search import Interval
from modelmill.learning.selection import CategoryEncoding
from modelmill.learning.trainer import Schedule
from modelmill.operators.slices import SliceSpec
from modelmill.operators.transforms import parse_definition
from modelmill.plans import auto_model, feature_files, messages, runs
from modelmill.plans.bikes import (
    comparison,
    datasets,
    explanations,
    rentals,
    reports,
    retraining,
    statistics,
)
from modelmill.plans.bikes.scheduled import select_on_window
from modelmill.plans.bikes.serving import answer_requests
from modelmill.plans.bikes.training import train_duration_model
from modelmill.plans.bikes.tuning import tune_duration_model
from modelmill.plans.census import training as income
from modelmill.plans.census.ingest import ingest_census_files
from modelmill.plans.images import classifiers, manifests, pixels, shards
from modelmill.plans.images.evaluation import write_confusion_matrices
from modelmill.plans.issues import corpus, requests, summarizer
from modelmill.plans.taxi import (
    evaluation,
    experiments,
    extract,
    ingest,
    preprocess,
    quality,
)
from modelmill.plans.taxi.training import score_trip_files, train_tip_model
from modelmill.session import build_session
from modelmill.sources.csv_records import parse_schema
from modelmill.streaming import drift_monitor, file_events, metrics, replies, scoring
from modelmill.streaming.core import MicroBatchConfig
from modelmill.streaming.retraining import start_retraining

JOBS: dict[str, Callable[..., Any]] = {
    "taxi-extract": extract.export_training_extract,
    "taxi-trial": extract.trial_extract,
    "taxi-ingest": ingest.ingest_trip_files,
    "taxi-preprocess": preprocess.preprocess_table,
    "taxi-preprocess-files": preprocess.preprocess_files,
    "taxi-train": train_tip_model,
    "taxi-score": score_trip_files,
    "taxi-compare-definitions": experiments.compare_definitions,
    "taxi-compare-windows": experiments.compare_windows,
    "taxi-new-categories": quality.report_new_categories,
    "bikes-build": rentals.build_ride_dataset,
    "bikes-refresh": rentals.refresh_trailing_window,
    "bikes-ingest": datasets.ingest_ride_files,
    "bikes-add-version": datasets.add_version,
    "bikes-import": datasets.import_rides,
    "bikes-halves": datasets.write_halves,
    "bikes-profile": statistics.save_snapshots,
    "bikes-schemas": statistics.save_schemas,
    "bikes-validate": statistics.validate_rides,
    "bikes-drift": statistics.gate_on_drift,
    "bikes-train": train_duration_model,
    "bikes-train-linear": explanations.train_linear_model,
    "bikes-tune": tune_duration_model,
    "bikes-retrain": retraining.retrain_on_drift,
    "bikes-gate": reports.gate_regressor,
    "bikes-requests": feature_files.scan_requests,
    "bikes-answer": answer_requests,
    "bikes-select-window": select_on_window,
    "bikes-evaluate-versions": comparison.evaluate_versions,
    "census-ingest": ingest_census_files,
    "census-train": income.train_income_model,
    "census-search": income.search_income_model,
    "census-score": income.score_instances,
    "issues-prepare": corpus.prepare_corpus,
    "issues-train": summarizer.train_summarizer,
    "issues-title": summarizer.write_titles,
    "images-shard": shards.prepare_shards,
    "images-archive": shards.archive_images,
    "images-audit": shards.audit_shards,
    "images-import": manifests.import_images,
    "images-train": classifiers.train_from_shards,
    "images-train-pixels": classifiers.train_pixel_classifier,
    "images-pretrain": classifiers.pretrain_backbone,
    "images-train-head": classifiers.train_linear_head,
    "images-train-labels": manifests.train_on_manifests,
    "images-score": pixels.score_images,
    "images-confusion": write_confusion_matrices,
    "messages-export": messages.export_labels,
    "runs-gate": runs.gate_runs,
    "runs-stopping": runs.stopping_points,
    "runs-best": runs.write_best_trials,
    "overview": quality.overview_of,
    "decode": feature_files.decode_files,
    "validate": ingest.validate_files,
    "transform": preprocess.apply_definition,
    "auto-model": auto_model.build_model,
    "evaluate": evaluation.write_sliced_metrics,
    "compare": evaluation.compare_evaluated,
    "rank": comparison.compare_results,
    "gate": evaluation.gate_classifiers,
    "export-instances": requests.export_instances,
    "stream-arrivals": file_events.start_run_requests,
    "stream-catalog": file_events.start_catalog,
    "stream-drift": drift_monitor.start_drift_monitor,
    "stream-retrain": start_retraining,
    "stream-replies": replies.start_replies,
    "stream-score": scoring.start_scoring,
    "stream-metrics": metrics.start_sliced_metrics,
}

# Converters that deserialize JSON arguments into Python objects, keyed by parameter name.
_JSON_CONVERTERS: dict[str, Callable[[Any], Any]] = {
    "cadence": lambda settings: MicroBatchConfig(**settings),
    "categories": lambda settings: CategoryEncoding(**settings),
    "definition": parse_definition,
    "definitions": lambda specs: {
        name: parse_definition(spec) for name, spec in specs.items()
    },
    "schedule": lambda settings: Schedule(**settings),
    "schema": parse_schema,
    "space": lambda space: {
        k: Interval(**v) if isinstance(v, dict) else v for k, v in space.items()
    },
    "specs": lambda specs: [SliceSpec(**spec) for spec in specs],
}
_TEXT_TYPES = {"str", "Source", "Lines", "Instant", "Thresholds"}


def _get_value_parser(parameter: inspect.Parameter) -> Callable[[str], Any]:
    if parameter.annotation.endswith("Loader"):
        return pkgutil.resolve_name
    if _TEXT_TYPES.intersection(parameter.annotation.split(" | ")):
        return str

    def json_value(text: str) -> Any:
        return _JSON_CONVERTERS.get(parameter.name, lambda value: value)(
            json.loads(text)
        )

    return json_value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="modelmill",
        description="Run one job. Paths, names and times are plain text, code is named as "
        "module:function, and every other value is JSON.",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is not parameter.VAR_KEYWORD:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=_get_value_parser(parameter),
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {parameter.default}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print a preview of its result, or wait for its stream to terminate."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("modelmill").setLevel(logging.INFO)
    name = options.pop("job")
    settings = dict(entry.split("=", 1) for entry in options.pop("conf"))
    result = JOBS[name](
        build_session(f"modelmill {name}", settings=settings), **options
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    else:
        print(result)
