"""Data-parallel training by iterative parameter mixing (McDonald, Hall and Mann, 2010).

The examples are hash-partitioned by key once and written out as shards. Each replica starts from
the same weights and runs gradient descent on one shard, and the results are averaged by tree
aggregation. An epoch is one pass over all shards and may take several of these merge rounds. The
weights depend only on the examples and the `Schedule`, not on the cluster. Tasks are stateless
between rounds, so a lost executor costs only its running tasks and a checkpoint needs only weights.

The runs of a hyperparameter search are split into enough groups to keep every core busy. Runs in
the same group share each scan.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from modelmill.functions.hashing import seeded_hash
from modelmill.functions.histories import DEFAULT_PATIENCE
from modelmill.learning import checkpoints
from modelmill.learning.descent import Optimizer
from modelmill.learning.evaluation import evaluate
from modelmill.learning.network import Batch, Network, pack, unpack, weighted_sum
from modelmill.learning.trained import (
    MAX_NETWORK_BYTES,
    EpochMetrics,
    TrainedNetwork,
    as_network_input,
    select_input_columns,
    read_batch,
)
from modelmill.session import new_scratch_path
from modelmill.sources.tables import compute_table_digest, write_table

logger = logging.getLogger(__name__)

_UPDATE_SCHEMA = "run long, replica long, rows long, weights binary"

# Limits on the weights that a task or the driver averages at once.
_MAX_MERGED_BYTES = 4 * MAX_NETWORK_BYTES
_MAX_FAN_IN = 32
# Up to this size, the driver can collect replica weights without pre-aggregation, which saves a stage.
_MAX_UNMERGED_BYTES = 2**20
# Use several tasks per core so that short tasks keep cores busy while long ones finish.
_TASKS_PER_CORE = 3
# Write each shard as one row group, which Spark never splits across tasks.
_SINGLE_ROW_GROUP_OPTIONS = {"parquet.block.size": 2**30}
# The learning rate decays linearly over a shard, down to this fraction of its initial value.
_FINAL_LEARNING_RATE_FRACTION = 0.02
# Rows are gathered and converted for many steps at once, in blocks of about this many values.
_VALUES_PER_BLOCK = 2**16


@dataclass(frozen=True)
class Run:
    """A training run. If `checkpoint_folder` is set, the model is checkpointed there after every epoch."""

    model: TrainedNetwork
    learning_rate: float
    seed: int = 0
    checkpoint_folder: str | None = None

    @property
    def epochs_done(self) -> int:
        """The number of completed epochs."""
        return len(self.model.history)


@dataclass(frozen=True)
class Schedule:
    """Batching and parallelism settings for an epoch, independent of table and cluster size.

    Each of the `replicas` tasks holds up to about `rows_per_merge` rows in memory and trains on them in
    mini-batches of `batch_size` before the weights are averaged. Averaging adds no gradient steps, so
    raise `replicas` towards the core count only while each replica still gets a few thousand rows.
    """

    batch_size: int = 32
    replicas: int = 4
    rows_per_merge: int = 200_000

    def __post_init__(self) -> None:
        if min(self.batch_size, self.replicas, self.rows_per_merge) < 1:
            raise ValueError(f"every part of {self} must be positive")


@dataclass(frozen=True)
class TrainingSet:
    """Examples partitioned into one shard per replica for each of an epoch's `merges` rounds."""

    rows: DataFrame
    merges: int
    schedule: Schedule

    @classmethod
    def prepare(
        cls,
        examples: DataFrame,
        key: str,
        schedule: Schedule = Schedule(),
        row_count: int | None = None,
    ) -> TrainingSet:
        """Shard and write the examples, which need a unique `key` and the columns that `read_batch` expects.

        Pass an estimated `row_count` to avoid an extra scan when the examples are expensive to compute.
        """
        num_rows = max(1, examples.count() if row_count is None else row_count)
        num_merges = math.ceil(num_rows / (schedule.replicas * schedule.rows_per_merge))
        key_hash = seeded_hash(key, seed="training")
        shard_id = spark_partition_id()
        sharded_df = (
            examples.repartition(schedule.replicas * num_merges, key_hash)
            .withColumns(
                {
                    "merge": shard_id % num_merges,
                    "replica": floor(shard_id / num_merges),
                }
            )
            .sortWithinPartitions("merge", key_hash)
        )
        scratch_path = new_scratch_path(examples.sparkSession, "training-set")
        return cls(
            write_table(
                sharded_df, scratch_path, ["merge"], **_SINGLE_ROW_GROUP_OPTIONS
            ),
            num_merges,
            schedule,
        )

    @cached_property
    def recipe(self) -> dict[str, int | str]:
        """The schedule and a digest of the examples, used to check that saved results match this training set."""
        return {
            **asdict(self.schedule),
            "examples": compute_table_digest(select_input_columns(self.rows)),
        }


def resume_or_start(
    training_set: TrainingSet,
    network: Network,
    learning_rate: float,
    epochs: int,
    checkpoint_dir: str,
    warm_start: str | None = None,
) -> tuple[Run, int]:
    """Return the run for a job of `epochs` epochs, and the model's total epoch count on completion.

    The job starts from scratch or from the checkpoint in `warm_start`. If `checkpoint_dir` already has
    checkpoints, the job was interrupted and resumes from the latest one. Raises ValueError if the
    examples, schedule, learning rate or initial weights have changed since that checkpoint.
    """
    spark = training_set.rows.sparkSession
    model = (
        checkpoints.load_latest_checkpoint(spark, warm_start, network)
        if warm_start
        else TrainedNetwork.untrained(network)
    )
    total_epochs = len(model.history) + epochs
    config = {
        **training_set.recipe,
        "learning_rate": learning_rate,
        "start": hashlib.sha256(model.weights).hexdigest(),
    }
    if checkpoints.has_checkpoint(spark, checkpoint_dir):
        model = checkpoints.load_latest_checkpoint(spark, checkpoint_dir, network)
        if changed_keys := [
            name for name, value in config.items() if model.recipe.get(name) != value
        ]:
            raise ValueError(
                f"the checkpoints in {checkpoint_dir} differ in {changed_keys}; give this job a new folder"
            )
    return (
        Run(
            replace(model, recipe=config),
            learning_rate,
            checkpoint_folder=checkpoint_dir,
        ),
        total_epochs,
    )


def train(
    training_set: TrainingSet,
    runs: Sequence[Run],
    epochs: int,
    eval_sets: Mapping[str, DataFrame] | None = None,
    augmentations: Mapping[str, Column] | None = None,
) -> list[Run]:
    """Train each run until it has completed `epochs` epochs in total.

    After each epoch the model is evaluated on `eval_sets`, whose keys prefix the metric names in its
    history. `augmentations` replace columns of the training rows and may reference the `epoch` column.
    """
    runs = list(runs)
    while (epoch := min((run.epochs_done for run in runs), default=epochs)) < epochs:
        run_ids = _select_runs_for_scan(runs, epoch)
        active_runs = [runs[run_id] for run_id in run_ids]
        for merge_id in (
            np.random.default_rng(epoch).permutation(training_set.merges).tolist()
        ):
            round_df = training_set.rows.filter(col("merge") == merge_id)
            if augmentations:
                round_df = round_df.withColumn("epoch", lit(epoch)).withColumns(
                    dict(augmentations)
                )
            active_runs = _train_and_merge(round_df, training_set.schedule, active_runs)
        run_metrics = evaluate(eval_sets or {}, [run.model for run in active_runs])
        for run_id, run, metrics in zip(run_ids, active_runs, run_metrics):
            config = {
                **run.model.recipe,
                **asdict(training_set.schedule),
                "learning_rate": run.learning_rate,
            }
            model = replace(
                run.model,
                history=(*run.model.history, {"epoch": epoch, **metrics}),
                recipe=config,
            )
            if run.checkpoint_folder:
                checkpoints.save_epoch_checkpoint(
                    training_set.rows.sparkSession, model, run.checkpoint_folder
                )
            runs[run_id] = replace(run, model=model)
            logger.info("run %d finished epoch %d %s", run_id, epoch, metrics or "")
    return runs


def train_with_early_stopping(
    training_set: TrainingSet,
    run: Run,
    max_epochs: int,
    eval_sets: Mapping[str, DataFrame],
    augmentations: Mapping[str, Column] | None = None,
    patience: int = DEFAULT_PATIENCE,
) -> tuple[TrainedNetwork, Sequence[EpochMetrics]]:
    """Train until `val_loss` has not improved for `patience` consecutive epochs, up to `max_epochs`.

    Returns the best epoch's model, which is the only one checkpointed, and the full history. Until
    a validation loss is available, the latest epoch is treated as the best.
    """
    checkpoint_dir = run.checkpoint_folder
    best_model = run.model
    run = replace(run, checkpoint_folder=None)
    while run.epochs_done < min(max_epochs, len(best_model.history) + patience):
        (run,) = train(
            training_set, [run], run.epochs_done + 1, eval_sets, augmentations
        )
        val_loss = run.model.history[-1]["val_loss"]
        best_loss = best_model.history[-1]["val_loss"] if best_model.history else None
        if best_loss is None or (val_loss is not None and val_loss < best_loss):
            best_model = run.model
            if checkpoint_dir:
                checkpoints.save_best_checkpoint(
                    training_set.rows.sparkSession, best_model, checkpoint_dir
                )
    return best_model, run.model.history


def _select_runs_for_scan(runs: Sequence[Run], epoch: int) -> list[int]:
    """Return the indices of the runs pending for this epoch, limited to what fits in one broadcast."""
    run_ids, total_bytes = [], 0
    for run_id, run in enumerate(runs):
        if run.epochs_done == epoch:
            total_bytes += run.model.network.size_in_bytes()
            if run_ids and total_bytes > MAX_NETWORK_BYTES:
                break
            run_ids.append(run_id)
    return run_ids


def _balance_runs(runs: Sequence[Run], count: int) -> list[list[int]]:
    """Split the run indices into at most `count` groups of similar cost, most expensive group first."""
    step_costs = [run.model.network.step_cost() for run in runs]
    groups = [[] for _ in range(min(count, len(runs)))]

    def get_group_cost(run_ids: Sequence[int]) -> int:
        return sum(step_costs[run_id] for run_id in run_ids)

    for run_id in sorted(range(len(runs)), key=step_costs.__getitem__, reverse=True):
        min(groups, key=get_group_cost).append(run_id)
    return sorted(groups, key=get_group_cost, reverse=True)


def _iter_replica_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (replica, shard) for each replica in a task's input, regardless of Arrow batch boundaries."""

    def split_by_replica(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(
            np.diff(batch["replica"].to_numpy(), prepend=-1, append=-1)
        )
        return (batch[start:end] for start, end in pairwise(boundaries.tolist()))

    chunks = (chunk for batch in batches for chunk in split_by_replica(batch))
    for replica, replica_chunks in groupby(
        chunks, key=lambda chunk: chunk["replica"][0].as_py()
    ):
        yield replica, pa.concat_batches(list(replica_chunks))


def _iter_mini_batches(
    shard: Batch, order: np.ndarray, batch_size: int
) -> Iterator[Batch]:
    """Yield the shard's rows in the given order as mini-batches of network input."""
    block_size = batch_size * max(
        1, _VALUES_PER_BLOCK // (batch_size * sum(matrix.shape[1] for matrix in shard))
    )
    for block_start in range(0, len(order), block_size):
        dense, wide, embedded, label = as_network_input(
            shard.take(order[block_start : block_start + block_size])
        )
        wide = wide.astype(np.intp)
        embedded = embedded.astype(np.intp)
        for start in range(0, len(dense), batch_size):
            row_slice = slice(start, start + batch_size)
            yield Batch(
                dense[row_slice], wide[row_slice], embedded[row_slice], label[row_slice]
            )


def _train_on_shards(
    batches: Iterator[pa.RecordBatch],
    run_configs: Mapping[int, tuple[Network, float, list[int]]],
    weights: Sequence[bytes],
    batch_size: int,
) -> Iterator[pa.RecordBatch]:
    """Train each run for one pass over each shard and yield the updated weights.

    `run_configs` maps each run index to its (network, learning rate, seed).
    """
    for replica, record_batch in _iter_replica_shards(batches):
        shard = read_batch(record_batch)
        for run_id, (network, learning_rate, seed) in run_configs.items():
            optimizer = Optimizer(network, unpack(network, weights[run_id]))
            order = np.random.default_rng([*seed, replica]).permutation(
                len(record_batch)
            )
            with np.errstate(over="ignore", invalid="ignore"):
                for step, batch in enumerate(
                    _iter_mini_batches(shard, order, batch_size)
                ):
                    optimizer.step(
                        batch,
                        learning_rate
                        * max(
                            1 - step * batch_size / len(record_batch),
                            _FINAL_LEARNING_RATE_FRACTION,
                        ),
                    )
            update = {
                "run": run_id,
                "replica": replica,
                "rows": len(record_batch),
                "weights": pack(optimizer.weights),
            }
            yield pa.RecordBatch.from_pylist([update])


def _average_updates(updates: pa.Table, networks: Sequence[Network]) -> pa.Table:
    """Average one run's updates into a single update, weighted by row count."""
    records = updates.sort_by("replica").to_pylist()
    network = networks[records[0]["run"]]
    total_rows = sum(record["rows"] for record in records)
    with np.errstate(over="ignore", invalid="ignore"):
        mean_weights = weighted_sum(
            network,
            [(record["weights"], record["rows"] / total_rows) for record in records],
        )
    return pa.Table.from_pylist(
        [{**records[0], "rows": total_rows, "weights": pack(mean_weights)}]
    )


def _train_and_merge(
    rows: DataFrame, schedule: Schedule, runs: Sequence[Run]
) -> list[Run]:
    batch_size = schedule.batch_size
    networks = [run.model.network for run in runs]
    sc = rows.sparkSession.sparkContext
    broadcast_weights = sc.broadcast([run.model.weights for run in runs])
    run_configs = [
        (run.model.network, run.learning_rate, [run.seed, run.epochs_done])
        for run in runs
    ]
    shards_df = select_input_columns(rows, replica=col("replica"))

    def train_group(run_ids: Sequence[int]) -> DataFrame:
        group_configs = {run_id: run_configs[run_id] for run_id in run_ids}
        return shards_df.mapInArrow(
            lambda batches: _train_on_shards(
                batches, group_configs, broadcast_weights.value, batch_size
            ),
            _UPDATE_SCHEMA,
        )

    run_groups = _balance_runs(
        runs, math.ceil(_TASKS_PER_CORE * sc.defaultParallelism / schedule.replicas)
    )
    updates_df = reduce(DataFrame.union, map(train_group, run_groups))
    network_bytes = sum(network.size_in_bytes() for network in networks)
    fan_in = min(_MAX_MERGED_BYTES // network_bytes, _MAX_FAN_IN)
    # Weight tables for hashed features are sparse and sent in packed form, so use the serialised size.
    transfer_bytes = schedule.replicas * sum(len(run.model.weights) for run in runs)
    replicas_per_branch = 1
    max_branches = fan_in if transfer_bytes <= _MAX_UNMERGED_BYTES else 1
    while replicas_per_branch * max_branches < schedule.replicas:
        replicas_per_branch *= fan_in
        num_partitions = min(
            sc.defaultParallelism,
            len(runs) * math.ceil(schedule.replicas / replicas_per_branch),
        )
        partitioned_df = updates_df.withColumn(
            "branch", floor(col("replica") / replicas_per_branch)
        ).repartition(num_partitions, "run", "branch")
        updates_df = partitioned_df.groupBy("run", "branch").applyInArrow(
            lambda group: _average_updates(group.drop_columns("branch"), networks),
            _UPDATE_SCHEMA,
        )

    collected_updates = updates_df.toArrow()
    broadcast_weights.destroy()
    updated_runs = list(runs)
    for run_id in collected_updates["run"].unique().to_pylist():
        run_updates = collected_updates.filter(
            collected_updates["run"].to_numpy() == run_id
        )
        weights = _average_updates(run_updates, networks)["weights"][0].as_py()
        updated_runs[run_id] = replace(
            runs[run_id], model=replace(runs[run_id].model, weights=weights)
        )
    return updated_runs
