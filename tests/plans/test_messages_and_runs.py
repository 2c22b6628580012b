import json

from modelmill.plans import messages, runs
from modelmill.sources.tables import load_table, create_local_table
from tests.support import NAN, collect_tuples


def test_exported_label_lists_round_trip(spark, tmp_path):
    # Synthetic messages.
    names = ["a|b", 'say "hi", ok', "two\r\nlines", " padded "]
    scores = [1e-5, 1.0, 0.1 + 0.2, 12345678.9]
    invalid_labels = [
        None,
        {"description": "", "score": 0.5},
        {"description": "nan", "score": NAN},
    ]
    labels = invalid_labels + [
        {"description": name, "score": score} for name, score in zip(names, scores)
    ]
    rows = [
        {"message_id": 1, "num_media": 2, "label_annotations": labels},
        {"message_id": 2},
    ]
    duplicated_df = create_local_table(spark, rows * 2, messages.MESSAGE_SCHEMA)
    lines = messages.export_labels(spark, duplicated_df, str(tmp_path))

    decoded = sorted(
        collect_tuples(messages.read_exported_labels(spark, str(tmp_path)))
    )
    assert decoded == [(1, 2, names, [3, 4, 5, 6], scores), (2, None, [], [], [])]
    csv_text = b"".join(path.read_bytes() for path in tmp_path.rglob("*.csv")).decode()
    assert all(f"\n{line}\n" in csv_text for _, line in collect_tuples(lines))
    assert "0.00001|1.0|0.30000000000000004|12345678.9" in csv_text


def test_best_hyperparameters_are_written_in_rank_order(spark, tables, tmp_path):
    ranking = runs.write_best_trials(
        spark, load_table(spark, tables, "training_runs"), str(tmp_path)
    )
    lines = [
        line
        for path in tmp_path.glob("best_settings/*.json")
        for line in path.read_text().splitlines()
    ]
    written_rows = [
        (study["study_id"], *trial.values())
        for study in sorted(map(json.loads, lines), key=lambda study: study["study_id"])
        for trial in study["best_settings"]
    ]
    sorted_df = ranking.orderBy("study_id", "trial_rank")
    assert written_rows == collect_tuples(
        sorted_df.select("study_id", "trial_rank", *runs.HYPERPARAMETERS)
    )


def test_deployment_can_be_gated_on_validation_metric(spark, small_tables):
    gated_runs = runs.gate_runs(
        spark, load_table(spark, small_tables, "training_runs"), '{"val_mae": 550}'
    )
    decisions = collect_tuples(gated_runs.select("last.val_mae", "deploy"))
    assert {deploy for _, deploy in decisions} == {True, False}
    assert all(
        deploy == (val_mae is not None and val_mae <= 550)
        for val_mae, deploy in decisions
    )
