import itertools
import json

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, floor, lit
from modelmill.plans import auto_model
from modelmill.plans.bikes import (
    datasets,
    explanations,
    rentals,
    retraining,
    statistics,
)
from modelmill.plans.bikes import duckdb_sql as sql
from modelmill.plans.bikes.schema import (
    DISTANCE_AND_WEATHER_COLUMNS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    load_rides,
)
from modelmill.sources.tables import load_table
from modelmill.sources.versions import get_latest_version
from tests.support import (
    assert_matches_sql,
    finite_values,
    query_pandas,
    rmse,
    collect_tuples,
    values,
)


def rides_of(tables, split, finite_columns=()):
    """Return the rides in a split that have finite values in all of the given columns."""
    rides = query_pandas(
        tables, f"FROM bike_rides WHERE starts_with(file_name, '{split}')", KEY
    )
    return rides[np.isfinite(rides[list(finite_columns)]).all(axis=1)]


def fit_least_squares(tables, features):
    """Fit least squares with NumPy on the complete training rides; return the rides, intercept and weights."""
    train = rides_of(tables, "train", [LABEL, *features])
    means = train[list(features)].mean()
    weights = np.linalg.lstsq(
        train[list(features)] - means, train[LABEL] - train[LABEL].mean()
    )[0]
    return train, train[LABEL].mean() - means @ weights, weights


def _relative_rmse(tables, scored, column):
    """Return a model's test RMSE relative to a baseline that always predicts the training mean."""
    test = rides_of(tables, "test", [LABEL])
    assert sorted(scored[KEY]) == sorted(test.index)
    mean = rides_of(tables, "train", [LABEL])[LABEL].mean()
    return rmse(scored[column], scored[LABEL]) / rmse(mean, test[LABEL])


def test_ride_dataset_round_trips_through_ingestion(spark, rough_tables, folder):
    rentals_df, weather_df = (
        load_table(spark, rough_tables, name)
        for name in ("bike_rentals", "daily_weather")
    )
    rides = rentals.build_ride_dataset(spark, rentals_df, weather_df, folder)
    assert_matches_sql(rides.drop("split"), rough_tables, sql.RIDES_OF_RENTALS)
    ingested = datasets.ingest_ride_files(spark, f"{folder}/rides", f"{folder}/again")
    split_counts = [
        dict(collect_tuples(df.groupBy("split").count())) for df in (rides, ingested)
    ]
    assert split_counts[0] == split_counts[1] and set(split_counts[0]) == {
        "train",
        "test",
    }
    with pytest.raises(ValueError, match="more than one row"):
        rentals.build_ride_dataset(
            spark, rentals_df, weather_df.union(weather_df), folder
        )


def test_input_directories_are_versioned_and_checked_for_drift(
    spark, small_tables, folder
):
    rentals_df, weather_df = (
        load_table(spark, small_tables, name)
        for name in ("bike_rentals", "daily_weather")
    )
    drifted_df = rentals_df.withColumn("duration", floor(col("duration") / 2))
    row_counts = {}
    for name, source in (
        ("a", rentals_df),
        ("b", rentals_df),
        ("c", rentals_df),
        ("c", drifted_df),
    ):
        data_dir = f"{folder}/{name}/rides/"
        row_counts[data_dir] = rentals.build_ride_dataset(
            spark, source, weather_df, f"{folder}/{name}"
        ).count()
        rides = datasets.add_version(spark, data_dir, folder)
    assert (
        dict(collect_tuples(rides.groupBy("data_dir").agg(count_distinct(KEY))))
        == row_counts
    )
    decisions = statistics.gate_on_drift(
        spark, f"{folder}/rides", {LABEL: 0.01}
    ).orderBy("data_dir")
    assert values(decisions, "retrain") == [True, False, True]


def test_rerun_overwrites_only_its_own_window(spark, tables, folder):
    rentals_df = load_table(spark, tables, "bike_rentals")
    first_window = rentals.refresh_trailing_window(
        spark, rentals_df, "2019-06-01", folder
    )
    second_count = rentals.refresh_trailing_window(
        spark, rentals_df, "2019-06-08", folder
    ).count()
    first_count = first_window.count()
    assert (
        0
        < rentals.refresh_trailing_window(
            spark, rentals_df, "2019-06-08", folder, days=7
        ).count()
        < second_count
    )
    assert first_window.count() == first_count


def test_epochs_and_shuffles_cover_every_ride_once(spark, small_tables):
    batches = datasets.epoch_batches(spark, small_tables).toPandas()
    train_ids = sorted(rides_of(small_tables, "train").index)
    assert batches.groupby("epoch")[KEY].apply(sorted).to_dict() == dict.fromkeys(
        range(3), train_ids
    )
    positions = values(datasets.seeded_shuffle(spark, small_tables), "position")
    assert sorted(positions) == list(range(load_rides(spark, small_tables).count()))


def test_reprofiling_a_version_preserves_other_snapshots(spark, small_tables, folder):
    rides = load_rides(spark, small_tables)
    is_second_version = col("data_dir") == "rides/ds2/"
    before = statistics.save_snapshots(spark, rides, folder).toPandas()
    assert len(before) == 8 * 2 * 17
    assert (before.histogram.notna() != before.top_values.notna()).all()
    train_rides = rides.where(is_second_version & col("file_name").startswith("train"))
    after = statistics.save_snapshots(spark, train_rides, folder)
    assert (after.count(), after.where(is_second_version).count()) == (
        len(before) - 17,
        17,
    )


def test_all_nan_column_has_no_histogram(spark, small_tables, folder):
    rides = load_rides(spark, small_tables).withColumn("dewp", lit(float("nan")))
    rides.write.parquet(f"{folder}/bike_rides.parquet")
    assert set(values(statistics.feature_histograms(spark, folder), "feature")) == set(
        NUMERIC_COLUMNS
    ) - {"dewp"}


def test_linear_regression_matches_numpy_least_squares(spark, rough_tables):
    actual = explanations.linear_regression(spark, rough_tables).toPandas()
    train, intercept, weights = fit_least_squares(
        rough_tables, DISTANCE_AND_WEATHER_COLUMNS
    )
    np.testing.assert_allclose(actual.coefficient, [intercept, *weights], rtol=1e-7)
    for split, rides in (
        ("train", train),
        (
            "test",
            rides_of(rough_tables, "test", [LABEL, *DISTANCE_AND_WEATHER_COLUMNS]),
        ),
    ):
        expected_rmse = rmse(
            intercept + rides[list(DISTANCE_AND_WEATHER_COLUMNS)] @ weights,
            rides[LABEL],
        )
        assert set(actual[f"{split}_count"]) == {len(rides)}
        np.testing.assert_allclose(actual[f"{split}_rmse"], expected_rmse)


def test_linear_attributions_equal_weights_times_centered_features(spark, rough_tables):
    actual = explanations.local_attribution(spark, rough_tables).toPandas()
    train, _, weights = fit_least_squares(rough_tables, DISTANCE_AND_WEATHER_COLUMNS)
    test = rides_of(rough_tables, "test", DISTANCE_AND_WEATHER_COLUMNS).sort_index()
    features = list(DISTANCE_AND_WEATHER_COLUMNS)
    attributions = actual.pivot(index=KEY, columns="feature", values="attribution")[
        features
    ]
    np.testing.assert_allclose(
        attributions, (test[features] - train[features].mean()) * weights, atol=1e-6
    )
    prediction_deltas = (
        (actual.predicted - actual.baseline_prediction).groupby(actual[KEY]).first()
    )
    np.testing.assert_allclose(attributions.sum(axis=1), prediction_deltas, atol=1e-6)


def test_importance_equals_mean_absolute_attribution(spark, tables):
    features = [name for name in NUMERIC_COLUMNS if name != LABEL]
    train, _, weights = fit_least_squares(tables, features)
    attributions = (
        rides_of(tables, "test", features)[features] - train[features].mean()
    ) * weights
    expected = attributions.abs().mean().nlargest(10)
    actual = (
        explanations.global_importance(spark, tables)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert actual.feature.tolist() == expected.index.tolist()
    np.testing.assert_allclose(actual.importance, expected, rtol=1e-6)


def test_shapley_values_equal_mean_contribution_over_all_permutations(
    spark, small_tables
):
    def predict_duration(
        distance, precipitation, max_temp, min_temp, mean_temp, dew_point
    ):
        base_duration = (
            (200 + 0.3 * distance)
            * (1 + 0.01 * np.maximum(mean_temp - 50, 0))
            / (1 + abs(precipitation))
        )
        return base_duration + 0.5 * (max_temp - min_temp) * abs(mean_temp - dew_point)

    features = list(DISTANCE_AND_WEATHER_COLUMNS)
    test = rides_of(small_tables, "test", features).sort_index()[features].to_numpy()
    baseline = rides_of(small_tables, "train", features)[features].mean().to_numpy()
    expected = np.zeros_like(test)
    for permutation in itertools.permutations(range(6)):
        inputs = np.tile(baseline, (len(test), 1))
        for feature_index in permutation:
            expected[:, feature_index] -= predict_duration(*inputs.T) / 720
            inputs[:, feature_index] = test[:, feature_index]
            expected[:, feature_index] += predict_duration(*inputs.T) / 720
    actual = explanations.shapley_attribution(spark, small_tables).toPandas()
    attributions = actual.pivot(index=KEY, columns="feature", values="attribution")[
        features
    ]
    np.testing.assert_allclose(attributions, expected, atol=1e-6)


def _jensen_shannon_divergence(baseline, current):
    def compute_bin_probabilities(samples):
        in_range_bins = np.minimum(
            np.floor(
                10 * (samples - baseline.min()) / (baseline.max() - baseline.min())
            ),
            9,
        )
        bins = np.select(
            [samples < baseline.min(), samples > baseline.max()],
            [-1, 10],
            in_range_bins,
        )
        return np.bincount(bins.astype(int) + 1, minlength=12) / len(samples)

    p = compute_bin_probabilities(baseline)
    q = compute_bin_probabilities(current)
    return sum(
        (x[x > 0] * np.log2(2 * x[x > 0] / (p + q)[x > 0])).sum() / 2 for x in (p, q)
    )


def test_retraining_is_gated_on_drift_and_idempotent(spark, tables, tmp_path):
    rides = load_rides(spark, tables)
    folder = str(tmp_path)
    decisions = retraining.retrain_on_drift(spark, rides, folder).collect()
    by_version = rides_of(tables, "train").groupby("data_dir")[LABEL]
    durations = {data_dir: finite_values(group) for data_dir, group in by_version}
    baseline = None
    for decision, (data_dir, version_durations) in zip(
        decisions, durations.items(), strict=True
    ):
        divergence = baseline and _jensen_shannon_divergence(
            durations[baseline], version_durations
        )
        assert decision[:4] == (
            data_dir,
            len(version_durations),
            baseline,
            pytest.approx(divergence),
        )
        assert (
            decision.retrained
            == decision.published
            == (baseline is None or divergence >= 0.01)
        )
        if decision.retrained:
            assert decision.train_rmse < version_durations.std()
            baseline = data_dir

    assert retraining.retrain_on_drift(spark, rides, folder).collect() == decisions
    assert (
        len(list((tmp_path / "models").iterdir()))
        == sum(d.retrained for d in decisions)
        < 8
    )


def test_drift_check_needs_only_saved_baseline_statistics(spark, small_tables, folder):
    first_version = load_rides(spark, small_tables).where("data_dir = 'rides/ds1/'")
    (first_decision,) = retraining.retrain_on_drift(
        spark, first_version, folder, thresholds={"rmse": 1}
    ).collect()
    assert (first_decision.retrained, first_decision.published) == (True, False)
    copied_version = first_version.withColumn("data_dir", lit("rides/copy/"))
    baseline_path = retraining.stats_path(folder, "rides/ds1/")
    (no_drift_decision,) = retraining.retrain_on_drift(
        spark, copied_version, folder, baseline_path
    ).collect()
    assert (no_drift_decision.baseline_dir, no_drift_decision.divergence) == (
        "rides/ds1/",
        0,
    )
    assert (no_drift_decision.retrained, no_drift_decision.train_rmse) == (False, None)


@pytest.mark.parametrize(("limit", "published"), [(1e9, True), (1, False)])
def test_retrained_model_is_published_only_within_mae_threshold(
    spark, small_tables, folder, limit, published
):
    first_version = load_rides(spark, small_tables).where("data_dir = 'rides/ds1/'")
    assert values(
        retraining.retrain_on_drift(
            spark, first_version, folder, thresholds={"mae": limit}
        ),
        "published",
    ) == [published]


def test_selected_model_outperforms_mean_baseline(spark, tables):
    scored = auto_model.bike_auto_model_select(spark, tables).toPandas()
    assert _relative_rmse(tables, scored, "predicted") < 0.82
    np.testing.assert_allclose(
        scored.test_mae, (scored.predicted - scored[LABEL]).abs().mean()
    )
    assert (scored.deployed == (scored.test_mae <= 480)).all()
