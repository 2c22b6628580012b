"""Forward and backward passes of a wide-and-deep network (Cheng et al., 2016) on one mini-batch.

MLlib has no network supporting embeddings, regression or multi-label outputs, so tasks use this one.
Without tables it reduces to a feed-forward network, and without hidden layers to a linear model.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

SQUARED = "squared"
LOGISTIC = "logistic"
SOFTMAX = "softmax"

_STORAGE_DTYPE = "<f4"
# Approximate fixed cost of a layer's NumPy calls, expressed as an equivalent number of weights.
_LAYER_OVERHEAD = 4000


class Batch(NamedTuple):
    """A mini-batch as matrices: dense features, wide and embedding table indices, and labels."""

    dense: np.ndarray
    wide: np.ndarray
    embedded: np.ndarray
    label: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Batch:
        """Return a batch containing the selected rows."""
        return Batch(*(matrix[rows] for matrix in self))


@dataclass(frozen=True)
class Network:
    """A network architecture. Outputs are `label_mean + label_scale * <last layer>`."""

    loss: str
    dense_width: int
    hidden: tuple[int, ...] = ()
    outputs: int = 1
    wide_slots: int = 0
    embedding_slots: int = 0
    embedded_features: int = 0
    embedding_size: int = 0
    label_mean: float = 0.0
    label_scale: float = 1.0

    def shapes(self) -> dict[str, tuple[int, int]]:
        """Return the shape of each weight matrix. A layer's last row is its bias."""
        widths = [self.dense_width + self.embedded_features * self.embedding_size]
        widths += [*self.hidden, self.outputs]
        return {
            **{
                f"layer{i}": (widths[i] + 1, widths[i + 1])
                for i in range(len(widths) - 1)
            },
            "wide": (self.wide_slots, self.outputs),
            "embedding": (self.embedding_slots, self.embedding_size),
        }

    def size_in_bytes(self) -> int:
        """Return the total in-memory size of the weights."""
        return 4 * sum(rows * columns for rows, columns in self.shapes().values())

    def step_cost(self) -> int:
        """Estimate the cost of a training step, for comparing networks with the same inputs."""
        layer_shapes = [
            shape for name, shape in self.shapes().items() if name.startswith("layer")
        ]
        return sum(rows * columns + _LAYER_OVERHEAD for rows, columns in layer_shapes)

    def initial_weights(self, seed: int) -> Weights:
        """Initialise hidden layers randomly and all other weights to zero, so unseen categories have no effect."""
        rng = np.random.default_rng(seed)
        weights = {
            name: np.zeros(shape, np.float32) for name, shape in self.shapes().items()
        }
        for i in range(len(self.hidden)):
            layer = weights[f"layer{i}"]
            layer[:-1] = rng.normal(0, np.sqrt(2 / len(layer)), layer[:-1].shape)
        return weights

    def _activations(self, weights: Weights, batch: Batch) -> list[np.ndarray]:
        """Run the forward pass and return each layer's input, followed by the unscaled outputs."""
        activations = [batch.dense]
        if self.embedded_features:
            embeddings = weights["embedding"].take(batch.embedded, axis=0)
            activations = [
                np.concatenate(
                    [batch.dense, embeddings.reshape(len(embeddings), -1)], axis=1
                )
            ]
        for i in range(len(self.hidden) + 1):
            layer = weights[f"layer{i}"]
            output = activations[-1] @ layer[:-1]
            output += layer[-1]
            activations.append(
                np.maximum(output, 0, out=output) if i < len(self.hidden) else output
            )
        if self.wide_slots:
            activations[-1] += weights["wide"].take(batch.wide.T, axis=0).sum(axis=0)
        return activations

    def predict(self, weights: Weights, batch: Batch) -> np.ndarray:
        """Return logits, or predicted values for squared-error loss."""
        return (
            self.label_mean + self.label_scale * self._activations(weights, batch)[-1]
        )

    def gradients(
        self, weights: Weights, batch: Batch, out: Weights | None = None
    ) -> tuple[Weights, dict[str, tuple]]:
        """Compute mean-loss gradients for the layers and (slots, per-row gradients) for the tables.

        If `out` is given, the layer gradients are written into its matrices in place.
        """
        *inputs, outputs = self._activations(weights, batch)
        output_grad = self._loss_slope(outputs, batch.label)
        layer_grads, table_grads = {}, {}
        if self.wide_slots:
            table_grads["wide"] = batch.wide.ravel(), output_grad.repeat(
                batch.wide.shape[1], axis=0
            )
        for i in reversed(range(len(inputs))):
            name = f"layer{i}"
            scaled_grad = output_grad / len(output_grad)
            layer = weights[name]
            gradient = layer_grads[name] = out[name] if out else np.empty_like(layer)
            np.dot(inputs[i].T, scaled_grad, out=gradient[:-1])
            np.add.reduce(scaled_grad, out=gradient[-1])
            if i:
                output_grad = np.dot(output_grad, layer[:-1].T)
                output_grad *= inputs[i] > 0
        if self.embedded_features:
            embedding_grad = output_grad @ weights["layer0"][self.dense_width : -1].T
            table_grads["embedding"] = batch.embedded.ravel(), embedding_grad.reshape(
                -1, self.embedding_size
            )
        return layer_grads, table_grads

    def _loss_slope(self, outputs: np.ndarray, label: np.ndarray) -> np.ndarray:
        if self.loss == SQUARED:
            return outputs - ((label - self.label_mean) / self.label_scale).astype(
                outputs.dtype
            )
        if self.loss == LOGISTIC:
            return (1 + np.tanh(outputs / 2)) / 2 - label.astype(outputs.dtype)
        return np.exp(_log_softmax(outputs)) - (label == np.arange(self.outputs))

    def error_sums(self, weights: Weights, batch: Batch) -> tuple[float, float]:
        """Return the total loss and either the total absolute error or the number of correct predictions."""
        outputs = self.predict(weights, batch).astype(np.float64)
        label = batch.label
        if self.loss == SQUARED:
            loss = np.square(outputs - label)
            metric = np.abs(outputs - label)
        elif self.loss == LOGISTIC:
            loss = np.logaddexp(0, outputs) - outputs * label
            metric = (outputs >= 0) == label
        else:
            loss = -np.take_along_axis(_log_softmax(outputs), label.astype(int), axis=1)
            metric = outputs.argmax(axis=1, keepdims=True) == label
        return float(loss.mean(axis=1).sum()), float(metric.mean(axis=1).sum())


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def pack(weights: Weights) -> bytes:
    """Serialise weights, omitting the all-zero rows that make up most of a hashed table.

    Each matrix is written in `Network.shapes` order as a row bitmap followed by its non-zero rows.
    """
    chunks = []
    for matrix in weights.values():
        nonzero_mask = matrix.any(axis=1)
        chunks += [
            np.packbits(nonzero_mask).tobytes(),
            matrix[nonzero_mask].astype(_STORAGE_DTYPE).tobytes(),
        ]
    return b"".join(chunks)


def weighted_sum(network: Network, terms: Iterable[tuple[bytes, float]]) -> Weights:
    """Compute the weighted sum of (packed weights, factor) pairs."""
    weights = {
        name: np.zeros(shape, np.float32) for name, shape in network.shapes().items()
    }
    for content, factor in terms:
        offset = 0
        for matrix in weights.values():
            num_rows, width = matrix.shape
            bitmap = np.frombuffer(content, np.uint8, math.ceil(num_rows / 8), offset)
            nonzero_rows = np.flatnonzero(
                np.unpackbits(bitmap, count=num_rows).view(bool)
            )
            values = np.frombuffer(
                content,
                _STORAGE_DTYPE,
                len(nonzero_rows) * width,
                offset + bitmap.nbytes,
            )
            matrix[nonzero_rows] += factor * values.reshape(len(nonzero_rows), width)
            offset += bitmap.nbytes + values.nbytes
    return weights


def unpack(network: Network, content: bytes) -> Weights:
    """Deserialise weights produced by `pack`."""
    return weighted_sum(network, [(content, 1.0)])
