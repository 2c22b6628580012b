"""Test that model training, comparison and refresh jobs succeed and return no rows on empty input tables."""

import pyarrow.parquet as pq
import pytest

from modelmill.plans.bikes.comparison import model_version_comparison
from modelmill.plans.bikes.retraining import bike_drift_gated_retrain
from modelmill.plans.bikes.scheduled import scheduled_window_model_select
from modelmill.plans.bikes.serving import bike_requests_explain
from modelmill.plans.census.training import census_instances_score
from modelmill.plans.images.classifiers import pretrained_image_features
from modelmill.plans.issues.summarizer import issue_title_summarizer
from modelmill.streaming.metrics import stream_sliced_metrics
from modelmill.streaming.retraining import stream_triggered_retrain

EMPTY_TABLES = (
    "bike_rides",
    "bike_rentals",
    "census_instances",
    "images",
    "issues",
    "taxi_trips",
)
POPULATED_TABLES = ("daily_weather", "file_lines", "prediction_log", "storage_events")


@pytest.fixture(scope="module")
def empty_tables(small_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in (*EMPTY_TABLES, *POPULATED_TABLES):
        table = pq.read_table(f"{small_tables}/{name}.parquet")
        pq.write_table(
            table[:0] if name in EMPTY_TABLES else table, folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        bike_drift_gated_retrain,
        bike_requests_explain,
        census_instances_score,
        issue_title_summarizer,
        model_version_comparison,
        pretrained_image_features,
        scheduled_window_model_select,
        stream_sliced_metrics,
        stream_triggered_retrain,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
