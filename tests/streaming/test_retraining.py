"""Test that triggers train one model per distinct dataset snapshot and do not reread unchanged versions."""

import json

import numpy as np
from pyspark.sql.functions import col, lit

from modelmill.learning.registry import load_latest_model
from modelmill.plans.bikes.schema import KEY, LABEL, VERSION, load_rides
from modelmill.sources.tables import create_local_table, write_table
from modelmill.streaming import retraining
from modelmill.streaming.core import MicroBatchConfig
from modelmill.streaming.drift_monitor import TRIGGER_BUCKET
from modelmill.streaming.duckdb_sql import TRIGGER_DECISIONS
from modelmill.streaming.file_events import EVENT_SCHEMA
from tests.plans.test_bikes import rides_of
from tests.support import query_pandas, rmse, collect_tuples


def test_trains_model_per_requested_dataset_and_gates_publishing_on_rmse(
    spark, small_tables
):
    actual = retraining.stream_triggered_retrain(spark, small_tables).toPandas()
    request_counts = (
        query_pandas(small_tables, TRIGGER_DECISIONS)
        .query("retrain")
        .data_dir.value_counts()
    )
    assert (
        actual.groupby(VERSION).request_count.first().to_dict()
        == request_counts.to_dict()
    )
    for split, scored in actual.groupby("split"):
        rides = rides_of(small_tables, split, [LABEL])
        assert sorted(scored[KEY]) == sorted(
            rides.index[rides.data_dir.isin(request_counts.index)]
        )
    for _, group in actual.query("split == 'train'").groupby(VERSION):
        np.testing.assert_allclose(
            group.train_rmse, rmse(group.predicted, group[LABEL]), rtol=1e-6
        )
    assert (actual.published == (actual.train_rmse <= 2000)).all()


def test_retrains_only_when_data_or_settings_change(spark, small_tables, tmp_path):
    data_dir = "rides/ds1/"
    output = tmp_path / "output"
    rides = load_rides(spark, small_tables).where(col(VERSION) == data_dir)

    def write_rides(df):
        write_table(
            df, f"{tmp_path}/rides", [VERSION], partitionOverwriteMode="dynamic"
        )

    def trigger_retraining(event_id, epochs=1):
        # Synthetic storage notification.
        event = {
            "event_id": event_id,
            "bucket_name": TRIGGER_BUCKET,
            "file_text": f"{data_dir}\nnone",
        }
        create_local_table(spark, [event], EVENT_SCHEMA).write.parquet(
            f"{tmp_path}/events", "append"
        )
        paths = [f"{tmp_path}/events", f"{tmp_path}/rides", str(output)]
        retraining.start_retraining(
            spark, *paths, epochs=epochs, cadence=MicroBatchConfig(state_partitions=1)
        ).awaitTermination()
        return set((output / "stats").rglob("*.parquet"))

    write_rides(rides)
    stats_files = trigger_retraining(1)
    # Delete the commit log to simulate a crash just after the batch was written.
    for commit_file in (output / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_rides(rides.withColumn(VERSION, lit("rides/other/")))
    assert trigger_retraining(2) == stats_files
    write_rides(rides.withColumn(LABEL, 100 * col(LABEL)))
    assert trigger_retraining(3) != stats_files
    trigger_retraining(4, epochs=2)

    results = retraining.read_retrain_results(spark, str(output)).orderBy("event_id")
    event_ids, versions, published = zip(
        *collect_tuples(results.select("event_id", "model_version", "published"))
    )
    assert (event_ids, published) == ((1, 2, 3, 4), (True, True, False, False))
    assert versions[0] == versions[1] < versions[2] < versions[3]
    assert len(list(output.rglob("network.bin"))) == 3
    assert sorted(
        len(json.loads(path.read_text())) for path in output.rglob("history.json")
    ) == [1, 1, 2]
    assert load_latest_model(
        spark, retraining.get_models_path(str(output), data_dir)
    ).trained.network.hidden == (64, 32, 16)
