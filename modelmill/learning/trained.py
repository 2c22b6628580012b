"""Batch inference in Spark queries and serialisation for trained networks."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from modelmill.functions.columns import named
from modelmill.functions.pictures import normalize
from modelmill.functions.tensors import to_list_array, to_matrix
from modelmill.learning.network import Batch, Network, pack, unpack
from modelmill.sources import files

EpochMetrics = dict[str, float | None]

# Capped because every task holds a copy of the weights.
MAX_NETWORK_BYTES = 128 * 2**20

_VALUES_PER_SLICE = 2**20
_FILE_NAME = "network.bin"


def select_input_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select only the columns that a task needs, to avoid reading or transferring the rest."""
    return df.select(
        *[name for name in Batch._fields if name in df.columns], *named(extra_cols)
    )


def read_batch(record_batch: pa.RecordBatch) -> Batch:
    """Convert the `dense`, `wide`, `embedded` and `label` columns to matrices; only `dense` is required."""
    empty = np.empty((len(record_batch), 0), np.int32)
    return Batch(
        *(
            (
                to_matrix(record_batch[name])
                if name in record_batch.column_names
                else empty
            )
            for name in Batch._fields
        )
    )


def as_network_input(batch: Batch) -> Batch:
    """Cast dense values to float32, normalising uint8 pixels and zeroing values that are non-finite after the cast."""
    if batch.dense.dtype == np.uint8:
        return batch._replace(dense=normalize(batch.dense))
    with np.errstate(over="ignore"):
        dense = batch.dense.astype(np.float32)
    dense[~np.isfinite(dense)] = 0
    return batch._replace(dense=dense)


def iter_input_slices(batch: Batch) -> Iterator[Batch]:
    """Yield the batch as network input, in slices small enough to fit in the CPU cache."""
    slice_size = min(2048, _VALUES_PER_SLICE // (batch.dense.shape[1] + 1) + 1)
    for start in range(0, len(batch.dense), slice_size):
        yield as_network_input(batch.take(slice(start, start + slice_size)))


@dataclass(frozen=True)
class TrainedNetwork:
    """A network with its serialised weights, per-epoch metrics and latest training config (`recipe`)."""

    network: Network
    weights: bytes = field(repr=False)
    history: tuple[EpochMetrics, ...] = ()
    recipe: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def untrained(cls, network: Network, seed: int = 0) -> TrainedNetwork:
        """Create a model with freshly initialised weights."""
        if network.size_in_bytes() > MAX_NETWORK_BYTES:
            raise ValueError(
                f"a network may have up to {MAX_NETWORK_BYTES} bytes of weights"
            )
        return cls(network, pack(network.initial_weights(seed)))

    def loader(self) -> Callable[[], Callable[[Batch], np.ndarray]]:
        """Broadcast the weights and return a factory that each task calls once to get a batch predictor."""
        network = self.network
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)

        def load_predictor() -> Callable[[Batch], np.ndarray]:
            # Rounding error in matrix products depends on a row's position in the batch. Computing
            # in float64 and rounding to float32 gives identical outputs for identical rows.
            float32_weights = unpack(network, broadcast_weights.value)
            weights = {
                name: matrix.astype(np.float64)
                for name, matrix in float32_weights.items()
            }

            def predict_batch(batch: Batch) -> np.ndarray:
                predictions = [
                    network.predict(weights, input_slice)
                    for input_slice in iter_input_slices(batch)
                ]
                return np.concatenate(predictions, dtype=np.float32).astype(np.float64)

            return predict_batch

        return load_predictor

    def outputs(self, inputs: Mapping[str, Column]) -> Column:
        """Return an array column of logits or predicted values, given the columns that `read_batch` expects."""
        load_predictor = self.loader()

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict_batch = load_predictor()
            for struct_array in batches:
                yield to_list_array(
                    predict_batch(
                        read_batch(pa.RecordBatch.from_struct_array(struct_array))
                    )
                )

        return arrow_udf(predict, "array<double>")(struct(*named(inputs)))

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the network to a single file: a JSON header line followed by the weights."""
        header = json.dumps(
            {
                "network": asdict(self.network),
                "history": self.history,
                "recipe": self.recipe,
            }
        )
        files.write_bytes(spark, path, header.encode() + b"\n" + self.weights)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TrainedNetwork:
        """Read a network from a file created by `write`."""
        header_line, _, weights = files.read_bytes(spark, path).partition(b"\n")
        header = json.loads(header_line)
        network_config = {
            **header["network"],
            "hidden": tuple(header["network"]["hidden"]),
        }
        return cls(
            Network(**network_config),
            weights,
            tuple(header["history"]),
            header.get("recipe", {}),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the network to a model directory."""
        self.write(spark, f"{model_dir}/{_FILE_NAME}")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TrainedNetwork:
        """Load a network written by `save`."""
        return cls.read(spark, f"{model_dir}/{_FILE_NAME}")
