import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, isnan

from modelmill.learning.registry import load_latest_model
from modelmill.plans.taxi import (
    evaluation,
    experiments,
    extract,
    features,
    ingest,
    preprocess,
)
from modelmill.plans.taxi import duckdb_sql as sql
from modelmill.plans.taxi import quality, training
from modelmill.plans.taxi.schema import (
    COORDINATE_COLUMNS,
    KEY,
    MEASURE_COLUMNS,
    CATEGORICAL_COLUMNS,
    ZONE_COLUMNS,
    load_trips,
    tip_condition_sql,
)
from modelmill.sources.landing import read_archived_lines
from tests.support import (
    NAN,
    assert_binomial_count,
    assert_matches_sql,
    finite_values,
    query_pandas,
    get_physical_plan,
    roc_auc,
    settings,
    table,
    collect_tuples,
    values,
)


def _assert_approx_quantile(sorted_values, value, quantile, tolerance):
    min_rank = np.searchsorted(sorted_values, value) + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    rank_error = tolerance * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_error
        <= quantile * len(sorted_values)
        <= max_rank + rank_error
    )


def _assert_transformed(examples, raw):
    """Check transformed examples against reference transforms fitted on the raw training rows."""
    assert len(examples) == len(raw)
    raw = raw.loc[examples.index]
    is_train = examples.split == "train"
    numeric = (
        raw[[*MEASURE_COLUMNS, *COORDINATE_COLUMNS]]
        .replace([np.inf, -np.inf], 0)
        .fillna(0)
    )
    for name in MEASURE_COLUMNS:
        scaled = (numeric[name] - numeric[name][is_train].mean()) / numeric[name][
            is_train
        ].std(ddof=0)
        np.testing.assert_allclose(examples[f"{name}_xf"], scaled, atol=1e-9)
    for name in CATEGORICAL_COLUMNS:
        terms = raw[name].fillna("")
        ids = examples[f"{name}_xf"]
        counts = Counter(terms[is_train])
        vocabulary = sorted(counts, key=lambda term: (-counts[term], term.encode()))[
            :1000
        ]
        expected = terms.map({term: index for index, term in enumerate(vocabulary)})
        assert (ids == expected)[expected.notna()].all()
        assert (ids[expected.isna()] - len(vocabulary)).between(0, 9).all()
    for name in COORDINATE_COLUMNS:
        buckets = numeric[name].groupby(examples[f"{name}_xf"])
        assert 5 < buckets.ngroups <= 10
        assert (buckets.max().to_numpy()[:-1] < buckets.min().to_numpy()[1:]).all()
    for name in (*preprocess.CALENDAR_COLUMNS, *ZONE_COLUMNS):
        assert (
            examples[f"{name}_xf"]
            == raw[name].fillna("" if name in ZONE_COLUMNS else 0)
        ).all()
    assert (examples.tips_xf == raw.label).all()


def _load_labelled_rows(tables, statement, key, tip_ratio=0.2):
    return query_pandas(
        tables,
        f"SELECT *, {sql.tip_label_sql(tip_ratio)} AS label FROM ({statement})",
        key,
    )


def test_tip_label_treats_null_as_zero_and_nan_as_false(spark):
    rows = [
        (10.0, 2.0),
        (10.0, 2.01),
        (NAN, 5.0),
        (None, 1.0),
        (10.0, NAN),
        (-5.0, None),
    ]
    labels = values(
        table(spark, "fare double, tips double", rows), expr(tip_condition_sql())
    )
    assert labels == [False, True, False, True, False, True]


def test_extract_pushes_down_time_filter_and_splits_by_key(spark, rough_tables):
    trips = extract.taxi_training_extract(spark, rough_tables)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = get_physical_plan(trips).partition("PushedFilters: ")[2]
    assert (
        "GreaterThanOrEqual(trip_start_timestamp" in pushed_filters
        and "LessThan(trip_start_timestamp" in pushed_filters
    )
    assert "Exchange" not in get_physical_plan(trips)
    assert_matches_sql(
        trips.drop("split"), rough_tables, sql.trips_between_sql(*extract.THREE_YEARS)
    )
    splits = dict(collect_tuples(trips.select(KEY, "split")))
    assert (
        splits.items()
        <= dict(collect_tuples(extract.hash_split(spark, rough_tables))).items()
    )
    assert_binomial_count(Counter(splits.values())["eval"], len(splits), 1 / 3)


def test_exporting_one_stage_overwrites_only_that_stage(spark, small_tables, folder):
    trips = load_trips(spark, small_tables)
    full_export = extract.export_training_extract(spark, trips, folder)
    month_export = extract.export_training_extract(
        spark, trips, folder, *extract.LAST_MONTH, stage="eval"
    )
    assert (
        extract.read_export(spark, folder, "eval").count() == month_export.count() > 0
    )
    assert (
        extract.read_export(spark, folder, "train").count()
        == full_export.where("split = 'train'").count()
    )
    with pytest.raises(ValueError, match="both time bounds"):
        extract.extract_trips(trips, after="2016-01-01")


def test_ingesting_export_preserves_row_count(spark, rough_tables, folder):
    exported = extract.export_training_extract(
        spark, load_trips(spark, rough_tables), folder
    )
    assert not exported.where(isnan("fare")).isEmpty()
    assert (
        ingest.ingest_trip_files(spark, f"{folder}/csv", f"{folder}/again").count()
        == exported.count()
    )


def test_accepted_rejected_and_header_counts_sum_to_line_count(
    spark, rough_tables, folder
):
    lines = read_archived_lines(spark, rough_tables, "taxi")
    accepted_count = ingest.ingest_trip_files(spark, lines, folder).count()
    rejected_count = spark.read.parquet(f"{folder}/trips/outcome=quarantined").count()
    assert (
        rejected_count > 0
        and accepted_count + rejected_count + lines.where("first_line").count()
        == lines.count()
    )


def test_warehouse_preprocessing_fits_on_train_rows(spark, rough_tables):
    examples = preprocess.taxi_preprocess(spark, rough_tables).toPandas().set_index(KEY)
    _assert_transformed(
        examples, _load_labelled_rows(rough_tables, sql.USABLE_TRIPS, KEY)
    )


def test_csv_preprocessing_fits_on_train_files(spark, rough_tables):
    examples = (
        preprocess.taxi_csv_preprocess(spark, rough_tables)
        .toPandas()
        .set_index("line_id")
    )
    raw = _load_labelled_rows(rough_tables, sql.TRIP_RECORDS, "line_id")
    _assert_transformed(examples, raw)
    assert (raw.file_path.str.split("/").str[1][examples.index] == examples.split).all()


def test_empty_train_split_produces_no_examples(spark, small_tables, folder):
    train_df, eval_df = ingest.read_archived_splits(spark, small_tables)
    assert preprocess.preprocess_files(
        spark, train_df.limit(0), eval_df, folder, folder
    ).isEmpty()


def test_unseen_companies_map_to_oov_buckets(spark, rough_tables):
    actual = features.vocabulary_apply(spark, rough_tables).toPandas().set_index(KEY)
    trips = (
        query_pandas(rough_tables, "FROM taxi_trips", KEY)
        .loc[actual.index]
        .fillna({"company": ""})
    )
    counts = Counter(trips.company[trips.trip_start_timestamp < "2016-01-01"])
    vocabulary = sorted(counts, key=lambda term: (-counts[term], term.encode()))[:1000]
    expected = trips.company.map({term: index for index, term in enumerate(vocabulary)})
    np.testing.assert_array_equal(actual.known_id, expected)
    assert set(actual.vocabulary_size) == {len(vocabulary)}
    assert set(actual.company_id[expected.isna()] - len(vocabulary)) == set(range(10))


def test_quantile_buckets_have_exact_counts_and_decile_bounds(spark, rough_tables):
    buckets = (
        features.quantile_bucketize(spark, rough_tables)
        .toPandas()
        .sort_values("bucket_no")
    )
    trips = query_pandas(rough_tables, "FROM taxi_trips", KEY)
    for name, group in buckets.groupby("feature"):
        sorted_values = np.sort(np.nan_to_num(trips[name], posinf=0, neginf=0))
        bounds = group.upper_bound.dropna().to_numpy()
        counts = np.diff([0, *np.searchsorted(sorted_values, bounds), len(trips)])
        assert group.row_count.tolist() == counts.tolist()
        for decile in range(1, 10):
            acceptable_bounds = sorted_values[
                int((decile / 10 - 0.01) * len(trips)) : int(
                    (decile / 10 + 0.01) * len(trips)
                )
            ]
            assert np.isin(bounds, acceptable_bounds).any()


def test_deciles_are_within_rank_error(spark, rough_tables):
    profile = (
        quality.numeric_quantile_profile(spark, rough_tables)
        .toPandas()
        .sort_values("decile")
    )
    trips = query_pandas(rough_tables, "FROM taxi_trips", KEY)
    assert len(profile) == 8 * 11
    for name, group in profile.groupby("feature"):
        sorted_values = np.sort(finite_values(trips[name]))
        assert set(group.value_count) == {len(sorted_values)}
        assert (
            group.quantile_value.iloc[[0, -1]].tolist()
            == sorted_values[[0, -1]].tolist()
        )
        for decile, value in enumerate(group.quantile_value):
            _assert_approx_quantile(sorted_values, value, decile / 10, 0.001)


def test_overview_has_exact_missing_and_approximate_distinct_counts(
    spark, rough_tables
):
    trips = query_pandas(rough_tables, "FROM taxi_trips").replace(
        [np.inf, -np.inf], np.nan
    )
    overview = quality.table_overview(spark, rough_tables).collect()
    assert sorted(row.column_name for row in overview) == sorted(trips.columns)
    for row in overview:
        assert row.missing_count == trips[row.column_name].isna().sum()
        assert row.distinct_estimate == pytest.approx(
            trips[row.column_name].nunique(), rel=0.03
        )


def test_stratified_split_holds_out_20_percent_per_payment_type(spark, rough_tables):
    actual = extract.stratified_split(spark, rough_tables).toPandas()
    held_out = (actual.split == "val").groupby(actual.payment_type, dropna=False)
    assert held_out.sum().sum() == math.ceil(
        load_trips(spark, rough_tables).count() / 5
    )
    assert ((held_out.sum() - held_out.size() / 5).abs() < 1).all()


def test_reevaluating_model_preserves_metrics_of_other_models(spark, folder):
    def evaluate(rows):
        examples = table(spark, "model_name string, score double, label int", rows)
        written = evaluation.write_sliced_metrics(
            spark, examples, folder, evaluation.HOURLY_SLICES[:1], False
        )
        return dict(collect_tuples(written.select("model_name", "accuracy")))

    assert evaluate([("a", 0.9, 1), ("b", 0.9, 1)]) == {"a": 1, "b": 1}
    assert evaluate([("a", 0.9, 0)]) == {"a": 0, "b": 1}


def test_tip_model_meets_auc_threshold_on_eval_split(spark, tables):
    scored = training.taxi_tip_train(spark, tables).toPandas().set_index(KEY)
    labels = _load_labelled_rows(tables, sql.USABLE_TRIPS, KEY).label
    assert scored.label.to_dict() == labels.to_dict()
    assert (scored.predicted == (scored.probability >= 0.5)).all()
    held_out = scored[scored.split == "eval"]
    assert roc_auc(held_out.label, held_out.probability) > 0.92
    assert held_out.probability.mean() == pytest.approx(held_out.label.mean(), abs=0.03)


def test_tip_training_resumes_and_scores_without_tips_column(
    spark, rough_tables, tmp_path
):
    folder = str(tmp_path)
    trips = load_trips(spark, rough_tables)
    preprocess.preprocess_table(spark, trips, folder, folder)
    inputs = [
        f"{folder}/examples/split=train",
        f"{folder}/examples/split=eval",
        f"{folder}/transform",
    ]
    first_version = training.train_tip_model(spark, *inputs, folder, epochs=1)
    (checkpoint,) = tmp_path.rglob("*.checkpoint")
    checkpoint_mtime = checkpoint.stat().st_mtime_ns
    second_version = training.train_tip_model(spark, *inputs, folder, epochs=2)
    assert (
        second_version.number > first_version.number
        and checkpoint.stat().st_mtime_ns == checkpoint_mtime
    )
    assert json.loads((tmp_path / "metrics.json").read_text())["eval_accuracy"] > 0.7

    model = load_latest_model(spark, f"{folder}/models")
    raw = extract.read_export(spark, folder).drop("tips")
    assert len(model.trained.history) == 2
    logits = values(model.score(raw), "logit")
    assert np.isfinite(logits).all()
    assert sorted(values(model.score(raw.repartition(7)), "logit")) == sorted(logits)


def test_warehouse_model_scores_every_csv_record(spark, tables):
    scored = training.taxi_batch_score(spark, tables).toPandas().set_index("line_id")
    labels = _load_labelled_rows(tables, sql.TRIP_RECORDS, "line_id").label
    assert (
        sorted(scored.index) == sorted(labels.index)
        and scored.model_version.nunique() == 1
    )
    np.testing.assert_allclose(scored.probability, 1 / (1 + np.exp(-scored.logit)))
    assert roc_auc(labels[scored.index], scored.probability) > 0.92


def test_trains_one_model_per_label_rule(spark, tables):
    scored = (
        experiments.taxi_label_rule_experiment(spark, tables)
        .toPandas()
        .set_index("line_id")
    )
    for percent, ratio in ((20, 0.2), (5, 0.05)):
        rule_scores = scored[scored.tip_percent == percent]
        records = _load_labelled_rows(tables, sql.TRIP_RECORDS, "line_id", ratio)
        assert (
            rule_scores.label.to_dict()
            == records[records.file_path.str.contains("/eval/")].label.to_dict()
        )
        assert roc_auc(rule_scores.label, rule_scores.probability) > 0.88


def test_training_windows_are_evaluated_on_same_month(spark, tables, folder):
    windows = {"month": extract.LAST_MONTH, "years": extract.THREE_YEARS}
    scored = experiments.compare_windows(
        spark, load_trips(spark, tables), windows, folder
    ).toPandas()
    assert set(scored[KEY]) == set(query_pandas(tables, sql.LAST_MONTH_TRIPS)[KEY])
    held_out = scored[scored.split == "eval"]
    metrics = spark.read.parquet(f"{folder}/slice_metrics").toPandas()
    assert metrics.groupby("model_name").slice_spec.nunique().to_dict() == {
        "month": 6,
        "years": 6,
    }
    for row in metrics[metrics.slice_spec == "overall"].itertuples():
        auc = roc_auc(held_out.label, held_out[f"probability_{row.model_name}"])
        assert row.au_roc == pytest.approx(auc) and auc > 0.88
