"""Test stream recovery with out-of-order, overlapping batches separated by a stop and a simulated crash."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from modelmill.plans.bikes.explanations import train_linear_model
from modelmill.plans.bikes.schema import DISTANCE_AND_WEATHER_COLUMNS, load_rides
from modelmill.plans.duckdb_sql import REQUEST_INSTANCES
from modelmill.sources.quarantine import accepted, quarantined
from modelmill.streaming import drift_monitor, file_events, metrics, replies, scoring
from modelmill.streaming import duckdb_sql as sql
from tests.plans.test_bikes import fit_least_squares
from tests.support import assert_matches_sql, query_pandas, collect_tuples, values


def _ingest_with_restarts(table_path, work_dir: Path, start_query):
    """Run `start_query(source, output)` after each of two input batches; return the output directory."""
    rows = pq.read_table(table_path)
    rows = rows.take(np.random.default_rng(0).permutation(len(rows)))
    source = work_dir / "arrivals"
    output = work_dir / "output"
    source.mkdir()

    pq.write_table(rows[: len(rows) * 2 // 3], source / "first.parquet")
    start_query(str(source), str(output)).awaitTermination()
    # Delete the commit log to simulate a crash just after the batch was written.
    for commit_file in (output / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    pq.write_table(rows[len(rows) // 3 :], source / "second.parquet")
    start_query(str(source), str(output)).awaitTermination()
    return str(output)


@pytest.mark.parametrize(
    ("name", "start", "read", "statement"),
    [
        (
            "storage_events",
            file_events.start_run_requests,
            file_events.read_run_requests,
            sql.RUN_REQUESTS,
        ),
        (
            "storage_events",
            file_events.start_catalog,
            file_events.read_catalog,
            sql.CURRENT_FILES,
        ),
        ("photo_messages", replies.start_replies, replies.read_replies, sql.REPLIES),
    ],
    ids=["run requests", "catalog", "replies"],
)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, rough_tables, tmp_path, name, start, read, statement
):
    table_path = f"{rough_tables}/{name}.parquet"
    output = _ingest_with_restarts(
        table_path, tmp_path, lambda *paths: start(spark, *paths)
    )
    assert_matches_sql(read(spark, output), rough_tables, statement)


def test_restart_does_not_double_count_predictions(spark, rough_tables, tmp_path):
    def start_query(source, output):
        return metrics.start_sliced_metrics(
            spark, source, f"{rough_tables}/taxi_trips.parquet", output
        )

    output = _ingest_with_restarts(
        f"{rough_tables}/prediction_log.parquet", tmp_path, start_query
    )
    assert_matches_sql(
        metrics.read_metrics(spark, output), rough_tables, sql.DAILY_COMPANY_METRICS
    )


def test_each_trigger_emits_one_decision_and_at_most_one_request(
    spark, tables, tmp_path
):
    def start_query(source, output):
        return drift_monitor.start_drift_monitor(
            spark, source, load_rides(spark, tables), output
        )

    output = _ingest_with_restarts(
        f"{tables}/storage_events.parquet", tmp_path, start_query
    )
    decisions = drift_monitor.read_decisions(spark, output)
    assert_matches_sql(decisions, tables, sql.TRIGGER_DECISIONS)
    request_event_ids = values(
        spark.read.parquet(f"{output}/retrain_requests"), "event_id"
    )
    assert sorted(request_event_ids) == sorted(
        values(decisions.where("retrain"), "event_id")
    )


def _expected_predictions(tables):
    _, intercept, weights = fit_least_squares(tables, DISTANCE_AND_WEATHER_COLUMNS)
    instances = query_pandas(tables, REQUEST_INSTANCES).set_index(
        ["line_id", "instance_no"]
    )
    return (
        intercept + instances[list(DISTANCE_AND_WEATHER_COLUMNS)].fillna(0) @ weights
    ).to_dict()


def test_streaming_predictions_match_least_squares(spark, rough_tables):
    rows = collect_tuples(scoring.stream_score(spark, rough_tables))
    expected = _expected_predictions(rough_tables)
    assert len(rows) == len(expected)
    assert {row[:2]: row[2] for row in rows} == pytest.approx(expected)


def test_scoring_processes_each_delivered_line_exactly_once(
    spark, rough_tables, tmp_path
):
    models_path = str(tmp_path / "models")
    train_linear_model(spark, load_rides(spark, rough_tables), models_path)
    output = _ingest_with_restarts(
        f"{rough_tables}/file_lines.parquet",
        tmp_path,
        lambda source, output: scoring.start_scoring(
            spark, source, models_path, output, feed="requests"
        ),
    )
    delivery_counts = (
        pq.read_table(tmp_path / "arrivals").to_pandas().line_id.value_counts()
    )
    predictions = scoring.read_predictions(spark, output)
    counts = {
        row[:2]: row[2]
        for row in collect_tuples(
            accepted(predictions).groupBy("line_id", "instance_no").count()
        )
    }
    assert counts == {
        key: delivery_counts[key[0]] for key in _expected_predictions(rough_tables)
    }
    assert quarantined(predictions).count() > 0
