"""Score ride requests with the selected model and compute feature attributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelmill.learning.registry import BASELINE_FILE, load_model
from modelmill.learning.selection import explain_rows
from modelmill.plans.auto_model import build_duration_model
from modelmill.plans.bikes.schema import get_labelled_splits, load_rides
from modelmill.plans.feature_files import scan_requests
from modelmill.session import new_scratch_path
from modelmill.sources import files
from modelmill.sources.landing import Lines, read_archived_lines
from modelmill.sources.tables import create_local_table, write_table
from modelmill.sources.versions import get_latest_version

_INSTANCE_KEYS = ("line_id", "instance_no")
_ATTRIBUTION_SCHEMA = (
    "line_id long, instance_no int, feature string, attribution double, predicted double, "
    "baseline_prediction double"
)


def answer_requests(
    spark: SparkSession,
    models: str,
    requests: Lines,
    output: str,
    explain: bool = True,
    orders: int | None = 2,
) -> DataFrame:
    """Score JSON requests with the latest published model of any family and write `<output>/predictions`.

    Malformed lines are quarantined in `<output>/instances`. If `explain` is true, Shapley values relative
    to the model's saved baseline are written to `<output>/attributions` and returned instead of the
    predictions. They are estimated from `orders` feature permutations per instance, or exact if it is None.
    """
    model_dir = get_latest_version(spark, models).folder
    model = load_model(spark, model_dir)
    instances = scan_requests(spark, requests, output)
    predictions = write_table(
        model.score(instances).select(*_INSTANCE_KEYS, "predicted"),
        f"{output}/predictions",
    )
    if not explain:
        return predictions
    baseline = files.read_json(spark, f"{model_dir}/{BASELINE_FILE}")
    attributions = explain_rows(model, instances, _INSTANCE_KEYS, baseline, orders)
    return write_table(attributions, f"{output}/attributions")


def bike_requests_explain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feature attributions for each request's predicted duration, using the best of three model families."""
    train = get_labelled_splits(load_rides(spark, sf_dir))[0]
    output = new_scratch_path(spark, "explained-requests")
    if train.isEmpty():
        return create_local_table(spark, [], _ATTRIBUTION_SCHEMA)
    build_duration_model(spark, train, output, budget=3)
    return answer_requests(
        spark,
        f"{output}/models",
        read_archived_lines(spark, sf_dir, "requests"),
        f"{output}/answers",
    )
