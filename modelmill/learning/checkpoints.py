"""Training checkpoints: one file per epoch, or a single file for the best epoch so far."""

from __future__ import annotations

from pyspark.sql import SparkSession

from modelmill.learning.network import Network
from modelmill.learning.trained import TrainedNetwork
from modelmill.sources import files

_SUFFIX = ".checkpoint"


def save_epoch_checkpoint(
    spark: SparkSession, model: TrainedNetwork, checkpoint_dir: str
) -> None:
    """Save a checkpoint for the model's latest epoch."""
    model.write(spark, f"{checkpoint_dir}/epoch-{len(model.history) - 1:06d}{_SUFFIX}")


def save_best_checkpoint(
    spark: SparkSession, model: TrainedNetwork, checkpoint_dir: str
) -> None:
    """Save the model as the best checkpoint, overwriting the previous one."""
    model.write(spark, f"{checkpoint_dir}/best{_SUFFIX}")


def _names(spark: SparkSession, checkpoint_dir: str) -> list[str]:
    file_names = files.list_names(spark, checkpoint_dir)
    return [
        name
        for name in file_names
        if name.endswith(_SUFFIX) and not name.startswith(".")
    ]


def has_checkpoint(spark: SparkSession, checkpoint_dir: str) -> bool:
    """Return whether the directory contains a checkpoint."""
    return bool(_names(spark, checkpoint_dir))


def load_latest_checkpoint(
    spark: SparkSession, checkpoint_dir: str, network: Network | None = None
) -> TrainedNetwork:
    """Load the latest checkpoint, validating its loss and weight shapes against `network` if given."""
    file_names = _names(spark, checkpoint_dir)
    if not file_names:
        raise FileNotFoundError(f"no checkpoint in {checkpoint_dir}")
    model = TrainedNetwork.read(spark, f"{checkpoint_dir}/{file_names[-1]}")
    if network and (model.network.loss, model.network.shapes()) != (
        network.loss,
        network.shapes(),
    ):
        raise ValueError(
            f"the checkpoint in {checkpoint_dir} has the shape {model.network}, not {network}"
        )
    return model
