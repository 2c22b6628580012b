"""Mini-batch gradient descent on the rows of one task."""

from __future__ import annotations

import numpy as np

from modelmill.learning.network import Batch, Network, Weights

_MOMENTUM = 0.9
_SECOND_MOMENT_DECAY = 0.99
_EPSILON = 1e-7
_UNDERFLOW_THRESHOLD = 1e-20
_SQUARED_UNDERFLOW_THRESHOLD = 1e-36
# So many weights, with their gradients and running sums, stay in cache during an update.
_WEIGHTS_PER_BLOCK = 2**15
_CACHE_LINE = 64
# A longer gradient is shortened to this, so that one outlier cannot swamp the running sums.
_MAX_GRADIENT_NORM = 10.0

# Table slots move faster than layers, because each is touched by few rows. Their accumulator
# starts above zero, so the first rows of a rare category cannot pull its slot far.
_TABLE_LEARNING_RATE_FACTOR = 5.0
_INITIAL_ACCUMULATOR = 10.0


def _aligned_zeros(size: int) -> np.ndarray:
    """Zeros that start on a cache line, so that no vector instruction straddles two."""
    memory = np.zeros(4 * size + _CACHE_LINE, np.uint8)
    start = -memory.ctypes.data % _CACHE_LINE
    return memory[start : start + 4 * size].view(np.float32)


def _unflatten_weights(flat: np.ndarray, like: Weights) -> Weights:
    """Matrices of the same shapes that lie one after another in `flat`."""
    parts = np.split(flat, np.cumsum([matrix.size for matrix in like.values()]))
    return {
        name: part.reshape(matrix.shape)
        for (name, matrix), part in zip(like.items(), parts)
    }


class _SparseAdagrad:
    """AdaGrad on the slots of a table that a step uses."""

    def __init__(self, values: np.ndarray) -> None:
        self._values = values
        self._width = values.shape[1]
        self._columns = np.arange(self._width)[:, None]
        self._sums, self._squares = np.zeros((2, *values.shape), np.float32)
        # Copying a short row as one value is several times faster than copying its cells.
        self._row = np.dtype(f"V{self._width * values.itemsize}")
        self._by_row = [
            matrix.view(self._row).ravel()
            for matrix in (values, self._sums, self._squares)
        ]
        self._zeros = np.zeros(1, self._row)

    def update(self, slots: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        """Rows that share a slot all compute its one new value, so the slots need no sorting."""
        values, sums, squares = self._by_row
        cells = (
            slots if self._width == 1 else (self._columns + slots * self._width).ravel()
        )
        np.add.at(self._sums.ravel(), cells, gradient.T.ravel())
        summed = self._sums.take(slots, axis=0)
        sums.put(slots, self._zeros)
        accumulated = self._squares.take(slots, axis=0) + summed * summed
        squares.put(slots, accumulated.view(self._row))
        change = rate * summed / np.sqrt(accumulated + _INITIAL_ACCUMULATOR)
        updated = self._values.take(slots, axis=0)
        updated -= change
        values.put(slots, updated.view(self._row))


class Optimizer:
    """Updates its `weights`: layers with Adam, and the table slots in use with AdaGrad.

    All layers lie in one array, which is updated in equal blocks however large or small the layers are.
    """

    def __init__(self, network: Network, weights: Weights) -> None:
        layers = {
            name: matrix for name, matrix in weights.items() if name.startswith("layer")
        }
        size = sum(matrix.size for matrix in layers.values())
        flat, self._gradient, total, squares = (_aligned_zeros(size) for _ in range(4))
        np.concatenate([matrix.ravel() for matrix in layers.values()], out=flat)
        cuts = range(_WEIGHTS_PER_BLOCK, len(flat), _WEIGHTS_PER_BLOCK)
        self._blocks = list(
            zip(
                *(
                    np.split(values, cuts)
                    for values in (flat, self._gradient, total, squares)
                )
            )
        )
        self._gradients = _unflatten_weights(self._gradient, layers)
        self._flat_gradients = [
            gradient.ravel() for gradient in reversed(self._gradients.values())
        ]
        self._tables = {
            k: _SparseAdagrad(matrix)
            for k, matrix in weights.items()
            if k not in layers and matrix.size
        }
        self._steps = 0
        self.network = network
        self.weights = weights | _unflatten_weights(flat, layers)

    def step(self, batch: Batch, rate: float) -> None:
        """Take one step against the batch's gradient."""
        self._steps += 1
        _, tables = self.network.gradients(self.weights, batch, self._gradients)
        norm = sum([gradient.dot(gradient) for gradient in self._flat_gradients]) ** 0.5
        if norm > _MAX_GRADIENT_NORM:
            self._gradient *= _MAX_GRADIENT_NORM / norm
        for block in self._blocks:
            self._update_block(block, rate)
        for name, (slots, gradient) in tables.items():
            self._tables[name].update(
                slots, gradient, rate * _TABLE_LEARNING_RATE_FACTOR
            )

    def _update_block(self, block: tuple[np.ndarray, ...], rate: float) -> None:
        """Works on decayed sums and reuses the gradient's memory, to spare passes over the block."""
        weights, gradient, total, squares = block
        total *= _MOMENTUM
        total += gradient
        if self._steps % 256 == 0:
            # Sums of inactive units decay into subnormal numbers, on which arithmetic is slow.
            total[np.abs(total) < _UNDERFLOW_THRESHOLD] = 0
            squares[squares < _SQUARED_UNDERFLOW_THRESHOLD] = 0
        squares *= _SECOND_MOMENT_DECAY
        squares += np.square(gradient, out=gradient)
        # Only the squares are corrected for their short history. Leaving the mean biased towards
        # zero warms up the first steps after each merge.
        terms = (1 - _SECOND_MOMENT_DECAY**self._steps) / (1 - _SECOND_MOMENT_DECAY)
        change = np.sqrt(squares, out=gradient)
        change += _EPSILON
        np.divide(total, change, out=change)
        change *= rate * (1 - _MOMENTUM) * terms**0.5
        weights -= change
