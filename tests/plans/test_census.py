import json

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, sin

from modelmill.learning.registry import load_model, load_latest_model
from modelmill.plans import auto_model
from modelmill.plans.census import duckdb_sql as sql
from modelmill.plans.census import features, ingest, training
from modelmill.plans.census.schema import FEATURES, NUMERIC_FEATURES
from tests.support import query_pandas, roc_auc, collect_tuples, values


def test_wide_and_deep_inputs_are_assembled_from_category_ids(spark, rough_tables):
    assembled = (
        features.assemble_features(spark, rough_tables).toPandas().set_index("line_id")
    )
    vectors = features.one_hot(spark, rough_tables).toPandas().set_index("line_id")
    category_ids = query_pandas(rough_tables, sql.CATEGORY_INDEXES, "line_id")
    records = query_pandas(rough_tables, sql.CENSUS_RECORDS, "line_id")
    assert sorted(assembled.index) == sorted(category_ids.index)
    deep_sizes = {"workclass": 9, "education": 16, "marital_status": 7, "gender": 2}
    deep_sizes |= {"relationship": 6, "race": 5}
    wide_offsets = {
        "gender_id": 0,
        "education_id": 2,
        "workclass_id": 18,
        "marital_status_id": 27,
    }
    wide_offsets |= {"relationship_id": 34, "age_bucket": 40}
    for line_id, row in assembled.iterrows():
        ids = category_ids.loc[line_id]
        one_hot = [
            float(ids[f"{name}_id"] == index)
            for name, size in deep_sizes.items()
            for index in range(size)
        ]
        assert (
            list(row.deep_input)
            == one_hot + records.loc[line_id, list(NUMERIC_FEATURES)].tolist()
        )
        assert np.concatenate(vectors.loc[line_id].tolist()).tolist() == one_hot
        wide_indices = [
            offset + ids[name]
            for name, offset in wide_offsets.items()
            if ids[name] >= 0
        ]
        assert list(row.wide_listed) == wide_indices
        block_indices = np.searchsorted(
            [51, 151, 251, 10_251, 1_010_251, 1_020_251], row.wide_hashed, "right"
        )
        assert block_indices.tolist() == [1, 2, 3, 4, 5]


def test_feature_crosses_are_deterministic_with_few_hash_collisions(
    spark, rough_tables
):
    actual = features.feature_cross(spark, rough_tables).toPandas()
    crosses = {
        "education_occupation": (["education", "occupation"], 10_000),
        "country_occupation": (["native_country", "occupation"], 10_000),
        "age_race_occupation": (["age_bucket", "race", "occupation"], 1_000_000),
    }
    for name, (input_columns, num_buckets) in crosses.items():
        by_input = actual.groupby(input_columns)[name]
        assert (by_input.nunique() == 1).all() and actual[name].between(
            0, num_buckets - 1
        ).all()
        assert actual[name].nunique() > 0.95 * by_input.ngroups


def test_income_model_trains_and_scores_json_and_csv_identically(
    spark, tables, tmp_path
):
    folder = str(tmp_path)
    scored = training.train_income_model(
        spark, *ingest.load_archived_splits(spark, tables), folder
    ).toPandas()
    labeled_records = query_pandas(
        tables, f"FROM ({sql.CENSUS_RECORDS}) WHERE split = 'test' AND label >= 0"
    )
    assert dict(zip(scored.line_id, scored.label)) == dict(
        zip(labeled_records.line_id, labeled_records.label)
    )
    assert roc_auc(scored.label, scored.logit) > 0.8
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert metrics["accuracy"] == pytest.approx(
        (scored.predicted == scored.label).mean()
    )
    quarantined_df = spark.read.parquet(f"{folder}/records/outcome=quarantined")
    assert {"field_count", "unknown_label"} <= set(
        values(quarantined_df, "reject_reason")
    )

    # Synthetic census record.
    record = {name: "" if dtype == "string" else 0 for name, dtype in FEATURES.items()}
    record |= {
        "age": 41,
        "workclass": " Private",
        "gender": " Female",
        "hours_per_week": 5e1,
        "instances": 1,
    }
    invalid_records = [
        {**record, "age": "41"},
        {**record, "race": 0},
        {**record, "age": None},
        {"age": 41},
        [record],
    ]
    lines_by_format = {
        "json": [
            *map(json.dumps, [record, *invalid_records]),
            json.dumps(record) + "x",
            "?",
        ],
        "csv": [
            "41, Private,,,,,,,, Female,,,50,,",
            "41, Private,,,,,,,, Female,,,50,",
            "?",
        ],
    }
    logits = []
    for fmt, lines in lines_by_format.items():
        (tmp_path / f"sent.{fmt}").write_text("\n".join(lines))
        scores = training.score_instances(
            spark, f"{folder}/models", f"{folder}/sent.{fmt}", folder, fmt
        )
        logits.append(values(scores, "logit"))
        quarantined_df = spark.read.parquet(f"{folder}/scores/outcome=quarantined")
        assert (
            sorted(collect_tuples(quarantined_df.select("line_no", "line_text")))
            == list(enumerate(lines, 1))[1:]
        )
    assert len(logits[0]) == 1 and logits[0] == logits[1]


def test_trials_are_ranked_and_best_saved_model_reproduces_accuracy(
    spark, tables, folder
):
    trials = training.search_income_model(
        spark, *ingest.load_archived_splits(spark, tables), folder
    ).collect()
    trials.sort(key=lambda trial: (-trial.accuracy, trial.trial_no))
    assert [trial.trial_rank for trial in trials] == [1, 2, 3, 4, 5, 6]
    for trial in trials:
        layer_sizes = [
            int(trial.first_layer_size * trial.scale_factor**i)
            for i in range(trial.num_layers)
        ]
        assert trial.hidden_units == [max(2, size) for size in layer_sizes]
        assert 50 <= trial.first_layer_size <= 400 and 0.1 <= trial.scale_factor <= 0.9

    best_trial = trials[0]
    test_df = spark.read.parquet(f"{folder}/records/outcome=accepted/split=test")
    scored = (
        load_model(spark, f"{folder}/trials/{best_trial.trial_no}")
        .score(test_df)
        .toPandas()
    )
    assert best_trial.eval_count == len(scored)
    assert best_trial.accuracy == pytest.approx(
        (scored.predicted == scored.label).mean()
    )
    assert best_trial.accuracy > 1 - scored.label.mean() + 0.03


def test_selected_classifier_reports_test_auc_and_is_deployed(spark, tables):
    scored = auto_model.census_auto_model_select(spark, tables).toPandas()
    np.testing.assert_allclose(
        scored.test_au_roc, roc_auc(scored.label, scored.probability)
    )
    assert scored.deployed.all()


def test_build_model_saves_loadable_model_and_importances_for_generic_table(
    spark, tmp_path
):
    df = spark.range(600).select(
        concat(lit("row "), "id").alias("key"),
        (col("id") % 3).alias("kind"),
        sin("id").alias("noise"),
        (col("id") % 3 == 1).cast("int").alias("leak"),
        (col("id") % 3 == 1).cast("int").alias("target"),
    )
    scored = auto_model.build_model(
        spark,
        df,
        "key",
        "target",
        str(tmp_path),
        overrides={"kind": "category"},
        exclude=["leak"],
        objective="recall_at_precision",
        budget=2,
        thresholds={"au_roc": 0.99},
    )
    candidates = json.loads((tmp_path / "candidates.json").read_text())
    results = [
        (candidate["family"], candidate["recall_at_precision"])
        for candidate in candidates
    ]
    assert results == [("linear", 1), ("random_forest", 1)]
    importances = dict(collect_tuples(spark.read.parquet(f"{tmp_path}/importances")))
    assert (
        set(importances) == {"kind", "noise"}
        and importances["kind"] > 10 * importances["noise"]
    )
    rescored = load_latest_model(spark, f"{tmp_path}/models").score(
        scored.select("key", "kind", "noise")
    )
    assert collect_tuples(rescored.select("key", "probability")) == collect_tuples(
        scored.select("key", "probability")
    )


def test_non_numeric_target_is_rejected(spark, folder):
    df = spark.range(10).selectExpr(
        "id", "id AS x", "if(id < 5, 'low', 'high') AS target"
    )
    with pytest.raises(ValueError, match="must hold numbers"):
        auto_model.build_model(spark, df, "id", "target", folder)
