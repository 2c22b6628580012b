"""Tests for model selection, explanation, version comparison and scheduled refresh."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from modelmill.learning import selection
from modelmill.learning.registry import load_latest_model
from modelmill.operators.splits import split_by_time
from modelmill.plans import auto_model
from modelmill.plans.bikes import comparison, scheduled, serving
from modelmill.plans.bikes.duckdb_sql import RIDES_OF_RENTALS
from modelmill.plans.bikes.schema import DISTANCE_AND_WEATHER_COLUMNS, LABEL, load_rides
from modelmill.plans.duckdb_sql import REQUEST_INSTANCES
from tests.plans.test_bikes import rides_of
from tests.support import NAN, query_pandas, get_physical_plan, rmse, table, values


def _make_linear_dataset(spark, split_expr):
    return spark.range(200).selectExpr(
        "id", "id % 17 AS x", "3 * (id % 17) AS y", f"{split_expr} AS split"
    )


def test_budget_exceeding_presets_is_filled_with_distinct_candidates():
    candidates = selection.candidates_for(30)
    assert candidates[:12] == selection.candidates_for(12)
    assert len({json.dumps(candidate) for candidate in candidates}) == 30


def test_all_candidates_within_budget_are_fitted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        selection, "FAMILIES", dict.fromkeys(selection.FAMILIES, _quick_fit)
    )
    auto_model.build_model(
        spark,
        _make_linear_dataset(spark, "if(id < 180, 'train', 'test')"),
        "id",
        "y",
        str(tmp_path),
        budget=12,
    )
    trials = json.loads((tmp_path / "candidates.json").read_text())
    assert sorted(trial["trial_no"] for trial in trials) == list(range(1, 13))


def _quick_fit(problem, fit=selection.FAMILIES["wide_and_deep"], **_):
    return fit(problem, hidden=[], epochs=1)


def test_unfitted_model_is_not_published_and_unknown_split_is_rejected(spark, folder):
    scored = auto_model.build_model(
        spark, _make_linear_dataset(spark, "'test'"), "id", "y", folder
    )
    assert set(values(scored, "deployed")) == {False}
    with pytest.raises(FileNotFoundError):
        load_latest_model(spark, f"{folder}/models")
    with pytest.raises(ValueError, match="TRAIN"):
        auto_model.build_model(
            spark,
            _make_linear_dataset(spark, "if(id < 180, 'TRAIN', 'test')"),
            "id",
            "y",
            folder,
        )


def test_tied_timestamps_at_cutoff_go_to_earlier_split(spark):
    timestamps = [1.0, 2.0, 3.0, 3.0, 4.0, 5.0, NAN, None]
    split_df = split_by_time(
        table(spark, "ts double", [(ts,) for ts in timestamps]),
        "ts",
        {"a": 2, "b": 1, "c": 1},
    )
    assert values(split_df, "split") == ["a", "a", "a", "a", "b", "c", None, None]


def test_each_run_holds_out_latest_rides_in_its_window(spark, tables):
    actual = scheduled.scheduled_window_model_select(spark, tables).toPandas()
    assert actual.run_date.nunique() == 2 and np.isfinite(actual.predicted).all()
    for day, run in actual.groupby("run_date"):
        window_filter = f"loaded_at <= DATE '{day}' AND start_date <= DATE '{day}' AND start_date > DATE '{day}' - 365"
        window_query = f"SELECT rental_id FROM bike_rentals WHERE {window_filter}"
        rides = query_pandas(
            tables, f"FROM ({RIDES_OF_RENTALS}) WHERE rental_id IN ({window_query})"
        )
        cutoffs = np.sort(rides.ts)[
            [-(-decile * len(rides) // 10) - 1 for decile in (8, 9)]
        ]
        splits = np.array(["train", "validation", "test"])[
            cutoffs.searchsorted(rides.ts)
        ]
        assert sorted(zip(run.rental_id, run.ts, run.split)) == sorted(
            zip(rides.rental_id, rides.ts, splits)
        )
        train, test = (run[run.split == name] for name in ("train", "test"))
        np.testing.assert_allclose(
            run.test_mae, (test.predicted - test[LABEL]).abs().mean()
        )
        assert (run.deployed == (run.test_mae <= 480)).all()
        assert rmse(test.predicted, test[LABEL]) < 0.88 * rmse(
            train[LABEL].mean(), test[LABEL]
        )


def test_request_attributions_sum_to_prediction_minus_baseline(spark, tables):
    actual = serving.bike_requests_explain(spark, tables).toPandas()
    key_columns = ["line_id", "instance_no"]
    requests = (
        query_pandas(tables, REQUEST_INSTANCES).set_index(key_columns).sort_index()
    )
    attributions = actual.pivot(
        index=key_columns, columns="feature", values="attribution"
    )
    scored = actual.groupby(key_columns).first()
    assert attributions.index.tolist() == requests.index.tolist() and set(
        attributions
    ) == set(requests)
    np.testing.assert_allclose(
        attributions.sum(axis=1),
        scored.predicted - scored.baseline_prediction,
        atol=1e-6,
    )

    is_baseline_day = (
        requests.day_of_week
        == rides_of(tables, "train", [LABEL]).day_of_week.mode().min()
    )
    assert (
        is_baseline_day.any()
        and attributions.day_of_week[is_baseline_day].abs().max() < 1e-6
    )
    has_distance = requests.euclidean > 0
    assert (
        min(
            requests.euclidean[has_distance].corr(series[has_distance])
            for series in (scored.predicted, attributions.euclidean)
        )
        > 0.5
    )


def test_versions_with_nonsingular_fits_are_ranked_on_all_test_rides(
    spark, tables, folder
):
    prcp_zeroed_in_ds3 = when(col("data_dir") == "rides/ds3/", 0.0).otherwise(
        col("prcp")
    )
    results = comparison.evaluate_versions(
        spark, load_rides(spark, tables).withColumn("prcp", prcp_zeroed_in_ds3), folder
    )
    actual = comparison.compare_results(spark, results, folder)

    features = list(DISTANCE_AND_WEATHER_COLUMNS)
    train, test = (rides_of(tables, split) for split in ("train", "test"))
    for rides in (train, test):
        rides.loc[rides.data_dir == "rides/ds3/", "prcp"] = 0
    train, test = (
        rides[np.isfinite(rides[[LABEL, *features]]).all(axis=1)].assign(one=1)
        for rides in (train, test)
    )
    expected_mae = {}
    for data_dir, version_rides in train[train.data_dir != "rides/ds3/"].groupby(
        "data_dir"
    ):
        weights = np.linalg.lstsq(
            version_rides[["one", *features]], version_rides[LABEL]
        )[0]
        expected_mae[data_dir] = (
            (test[["one", *features]] @ weights - test[LABEL])[test.day_of_week == "2"]
            .abs()
            .mean()
        )
    monday_metrics = (
        actual.where("slice_spec = 'day_of_week' AND slice_value = '2'")
        .orderBy("model_dir")
        .toPandas()
    )
    assert dict(zip(monday_metrics.model_dir, monday_metrics.mae)) == pytest.approx(
        expected_mae
    )
    np.testing.assert_allclose(monday_metrics.mae_change, monday_metrics.mae.diff())
    assert monday_metrics.mae_rank.tolist() == monday_metrics.mae.rank().tolist()
    assert set(
        values(
            actual.groupBy("model_dir", "slice_spec").sum("example_count"),
            "sum(example_count)",
        )
    ) == {len(test)}


def test_scheduled_run_computes_network_importances_without_exploding_coalitions(
    spark, tables, folder, monkeypatch
):
    original_write_table = auto_model.write_table
    physical_plans = {}

    def capture_plan_and_write(df, path):
        physical_plans[path] = get_physical_plan(df)
        return original_write_table(df, path)

    monkeypatch.setattr(auto_model, "write_table", capture_plan_and_write)
    monkeypatch.setattr(
        selection,
        "candidates_for",
        lambda budget: [("wide_and_deep", {"hidden": [8], "epochs": 1})],
    )
    source_paths = [
        f"{tables}/{name}.parquet" for name in ("bike_rentals", "daily_weather")
    ]
    scheduled.select_on_window(spark, *source_paths, "2019-07-01", folder)
    path = f"{folder}/run-20190701T000000/importances"
    assert "_step" not in physical_plans[path]
    importances = values(spark.read.parquet(path), "importance")
    assert len(importances) == 16 and min(importances) >= 0 and max(importances) > 0
