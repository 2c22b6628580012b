"""Vectorized conversion of fixed-width columns between Arrow batches and NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BatchFunction = Callable[[np.ndarray], np.ndarray]

# Batches are processed and returned in slices to bound tensor size regardless of batch size.
ROWS_PER_SLICE = 256


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Iterate over zero-copy slices of at most `ROWS_PER_SLICE` values."""
    return (
        values.slice(start, ROWS_PER_SLICE)
        for start in range(0, len(values), ROWS_PER_SLICE)
    )


def to_matrix(values: pa.Array) -> np.ndarray:
    """Convert scalars, equal-length lists or equal-length byte strings to a matrix, one row per value."""
    if pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type):
        width = len(values[0].as_py())
        fixed_binary = values.cast(pa.binary(width))
        flat = np.frombuffer(
            fixed_binary.buffers()[1],
            np.uint8,
            len(fixed_binary) * width,
            fixed_binary.offset * width,
        )
    elif pa.types.is_list(values.type):
        flat = values.flatten().to_numpy(zero_copy_only=False)
    else:
        flat = values.to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), flat.size // len(values))


def _offsets(matrix: np.ndarray) -> np.ndarray:
    return np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(_offsets(matrix), matrix.ravel())


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to an Arrow binary array with one byte string per row."""
    buffers = [None, pa.py_buffer(_offsets(matrix)), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def apply_model(
    load_model: Callable[[], BatchFunction],
    inputs: Column | str,
    element_type: str = "double",
) -> Column:
    """Apply a matrix-to-matrix function to a fixed-width column, returning arrays of `element_type`.

    `load_model` runs once per task and returns the function, so weights are reused across batches.
    """
    dtype = {"double": np.float64, "float": np.float32}[element_type]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield to_list_array(np.array(model(to_matrix(batch_slice)), dtype))

    return arrow_udf(run, f"array<{element_type}>")(inputs)
