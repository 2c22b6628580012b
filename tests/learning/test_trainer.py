from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, when

from modelmill.functions.hashing import uniform
from modelmill.learning import checkpoints, trainer
from modelmill.learning.descent import Optimizer
from modelmill.learning.evaluation import evaluate
from modelmill.learning.network import LOGISTIC, SQUARED, Network, pack, unpack
from modelmill.learning.trained import TrainedNetwork, as_network_input
from modelmill.learning.trainer import (
    Run,
    Schedule,
    TrainingSet,
    resume_or_start,
    train,
    train_with_early_stopping,
)
from tests.support import INF, NAN, completed_tasks, settings, table, values

NETWORK = Network(LOGISTIC, dense_width=2, hidden=(16,))
SCHEDULE = Schedule(batch_size=16, replicas=4)


def _make_quadrant_examples(spark, start, end):
    """Generate points labelled by whether their coordinates have the same sign (not linearly separable)."""
    x, y = (2 * uniform("id", seed=seed) - 1 for seed in (1, 2))
    label = (x * y > 0).cast("int").alias("label")
    return spark.range(start, end).select("id", array(x, y).alias("dense"), label)


def _make_run(**overrides):
    return Run(TrainedNetwork.untrained(NETWORK), **{"learning_rate": 0.1, **overrides})


@pytest.fixture(scope="module")
def data(spark):
    return TrainingSet.prepare(_make_quadrant_examples(spark, 0, 4000), "id", SCHEDULE)


@pytest.fixture(scope="module")
def held_out(spark):
    return _make_quadrant_examples(spark, 4000, 5000).drop("id")


def test_parameter_averaging_learns_nonlinear_boundary(data, held_out):
    (run,) = train(data, [_make_run()], 3, {"val_": held_out})
    assert [epoch["epoch"] for epoch in run.model.history] == [0, 1, 2]
    assert run.model.history[-1]["val_accuracy"] > 0.93

    logit = run.model.outputs({"dense": col("dense")})[0]
    is_correct = values(held_out, (logit >= 0).cast("int") == col("label"))
    assert np.mean(is_correct) == pytest.approx(run.model.history[-1]["val_accuracy"])


def test_resumed_run_matches_uninterrupted_run(spark, data, folder):
    train(data, [resume_or_start(data, NETWORK, 0.1, 2, folder)[0]], 1)
    restored, last_epoch = resume_or_start(data, NETWORK, 0.1, 2, folder)
    assert (restored.epochs_done, last_epoch) == (1, 2)
    assert (
        restored.model.recipe.items()
        >= {"batch_size": 16, "replicas": 4, "learning_rate": 0.1}.items()
    )
    resumed, uninterrupted = train(data, [restored, _make_run()], last_epoch)
    for name, matrix in unpack(NETWORK, uninterrupted.model.weights).items():
        np.testing.assert_array_equal(
            unpack(NETWORK, resumed.model.weights)[name], matrix
        )


def test_rejects_missing_or_shape_mismatched_checkpoint(spark, data, folder):
    train(data, [_make_run(checkpoint_folder=f"{folder}/first")], 1)
    with pytest.raises(ValueError, match="shape"):
        checkpoints.load_latest_checkpoint(
            spark, f"{folder}/first", replace(NETWORK, hidden=(8,))
        )
    with pytest.raises(FileNotFoundError):
        resume_or_start(data, NETWORK, 0.1, 1, folder, warm_start=f"{folder}/absent")


def test_tree_aggregation_matches_flat_average(data, monkeypatch):
    (flat_run,) = train(data, [_make_run()], 1)
    monkeypatch.setattr(trainer, "_MAX_FAN_IN", 2)
    (tree_run,) = train(data, [_make_run()], 1)
    for name, matrix in unpack(NETWORK, flat_run.model.weights).items():
        np.testing.assert_allclose(
            unpack(NETWORK, tree_run.model.weights)[name], matrix, atol=1e-6
        )


def test_rejects_checkpoint_from_different_data_or_settings(spark, data, folder):
    train(data, [resume_or_start(data, NETWORK, 0.1, 1, folder)[0]], 1)
    with pytest.raises(ValueError, match="learning_rate"):
        resume_or_start(data, NETWORK, 0.2, 1, folder)
    with pytest.raises(ValueError, match="examples"):
        resume_or_start(
            TrainingSet.prepare(
                _make_quadrant_examples(spark, 1, 4001), "id", SCHEDULE
            ),
            NETWORK,
            0.1,
            1,
            folder,
        )


def test_weights_are_independent_of_task_count(spark, data):
    (baseline_run,) = train(data, [_make_run()], 1)
    single_task_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    spark.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    for overrides in (single_task_conf, {"spark.sql.files.maxPartitionBytes": "9000"}):
        with settings(spark, overrides):
            repartitioned = TrainingSet.prepare(
                _make_quadrant_examples(spark, 0, 4000).repartition(3), "id", SCHEDULE
            )
            assert (
                train(repartitioned, [_make_run()], 1)[0].model.weights
                == baseline_run.model.weights
            )


def test_large_inputs_are_not_clipped_and_missing_inputs_become_zero(spark):
    network = Network(SQUARED, dense_width=1)
    weights = network.initial_weights(0)
    weights["layer0"][0] = 1
    df = table(spark, "x double", [(5.0,), (12.0,), (400.0,), (NAN,), (-INF,), (None,)])
    outputs = TrainedNetwork(network, pack(weights)).outputs({"dense": array("x")})
    assert values(df, outputs[0]) == [5, 12, 400, 0, 0, 0]


def test_outliers_do_not_stall_training(spark, held_out):
    with_outliers = when(col("id") % 500 == 0, array(lit(1e9), lit(1e9))).otherwise(
        col("dense")
    )
    data = TrainingSet.prepare(
        _make_quadrant_examples(spark, 0, 4000).withColumn("dense", with_outliers),
        "id",
        SCHEDULE,
    )
    assert (
        train(data, [_make_run()], 2, {"": held_out})[0].model.history[-1]["accuracy"]
        > 0.9
    )


def test_long_epoch_is_split_into_merge_rounds_covering_each_row_once(spark, held_out):
    data = TrainingSet.prepare(
        _make_quadrant_examples(spark, 0, 12_000),
        "id",
        replace(SCHEDULE, rows_per_merge=1000),
    )
    assert data.merges == 3 and sorted(values(data.rows, "id")) == list(range(12_000))
    assert data.rows.select("merge", "replica").distinct().count() == 12
    (run,) = train(data, [_make_run()], 1, {"": held_out})
    assert run.model.history[0]["accuracy"] > 0.9


def test_early_stopping_keeps_only_best_checkpoint(spark, data, held_out, tmp_path):
    # With flipped labels, the validation loss rises as the model learns.
    eval_sets = {"val_": held_out.withColumn("label", 1 - col("label"))}
    run = _make_run(checkpoint_folder=str(tmp_path))
    best_model, history = train_with_early_stopping(
        data, run, 20, eval_sets, patience=2
    )
    assert (len(best_model.history), len(history)) == (1, 3)
    assert [path.name for path in tmp_path.glob("*.checkpoint")] == ["best.checkpoint"]
    assert checkpoints.load_latest_checkpoint(spark, str(tmp_path)) == best_model


def test_diverged_run_has_null_metrics_and_does_not_affect_other_runs(data, held_out):
    unstable_run = Run(
        TrainedNetwork.untrained(replace(NETWORK, loss=SQUARED)), learning_rate=1e30
    )
    diverged_run, stable_run = train(
        data, [unstable_run, _make_run()], 1, {"": held_out}
    )
    assert diverged_run.model.history[0]["mae"] is None
    assert stable_run.model.history[0]["accuracy"] > 0.6


def test_empty_eval_set_has_null_metrics(held_out):
    assert evaluate({"": held_out.limit(0)}, [_make_run().model]) == [
        {"loss": None, "accuracy": None}
    ]


def test_search_parallelizes_across_runs_and_matches_individual_training(spark):
    data = TrainingSet.prepare(
        _make_quadrant_examples(spark, 0, 500), "id", replace(SCHEDULE, replicas=1)
    )
    runs = [
        Run(TrainedNetwork.untrained(replace(NETWORK, hidden=(size,))), 0.1, size)
        for size in (4, 32, 8)
    ]
    with completed_tasks(spark) as task_counts:
        parallel_runs = train(data, runs, 1)
    assert max(task_counts) >= len(runs)
    assert parallel_runs == [train(data, [run], 1)[0] for run in runs]


def test_driver_collects_one_copy_of_large_network_per_merge(data, monkeypatch):
    run = Run(TrainedNetwork.untrained(replace(NETWORK, hidden=(400, 400))), 0.01)
    original_to_arrow = type(data.rows).toArrow
    collected = []

    def to_arrow_spy(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(data.rows), "toArrow", to_arrow_spy)
    merged_on_executors = train(data, [run], 1)
    assert [len(updates) for updates in collected] == [1]
    monkeypatch.setattr(trainer, "_MAX_UNMERGED_BYTES", 2**30)
    assert (
        train(data, [run], 1) == merged_on_executors
        and len(collected[-1]) == SCHEDULE.replicas
    )


def test_rows_are_converted_in_blocks_and_split_into_disjoint_mini_batches(monkeypatch):
    row_count = 50_003
    conversions = []
    step_inputs = []
    record_batch = pa.record_batch(
        {
            "dense": np.arange(float(row_count)),
            "label": np.zeros(row_count),
            "replica": [0] * row_count,
        }
    )
    monkeypatch.setattr(
        trainer,
        "as_network_input",
        lambda batch: conversions.append(1) or as_network_input(batch),
    )
    monkeypatch.setattr(
        Optimizer,
        "step",
        lambda optimizer, batch, rate: step_inputs.append(batch.dense[:, 0]),
    )
    list(
        trainer._train_on_shards(
            iter([record_batch]),
            {0: (NETWORK, 0.1, [5])},
            [_make_run().model.weights],
            10,
        )
    )
    assert [len(inputs) for inputs in step_inputs] == [10] * 5000 + [3] and len(
        conversions
    ) == 2
    np.testing.assert_array_equal(
        np.concatenate(step_inputs),
        np.random.default_rng([5, 0]).permutation(row_count),
    )
