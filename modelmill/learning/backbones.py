"""Frozen image backbones. A loader turns saved weights into a function from pixels to feature vectors."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession

from modelmill.functions.pictures import CHANNELS, IMAGE_SIZE, normalize
from modelmill.functions.tensors import (
    ROWS_PER_SLICE,
    BatchFunction,
    apply_model,
    to_matrix,
)
from modelmill.sources import files

Loader = Callable[[bytes], BatchFunction]

MAX_WEIGHT_BYTES = 2**30

_PATCH_SIZE = 6
_PATCH_STRIDE = 2
_PATCH_VALUES = _PATCH_SIZE**2
# Added to each patch's norm so that normalisation does not amplify noise in low-contrast patches.
_CONTRAST_FLOOR = 0.3
# A filter activates only when its cosine similarity to a patch exceeds this threshold.
_RESPONSE_THRESHOLD = 0.3


def run_saved_model(
    spark: SparkSession, loader: Loader, weights_path: str, pixels_col: Column | str
) -> Column:
    """Return the model's output vector for each image. Weights are broadcast once per executor."""
    if files.get_file_size(spark, weights_path) > MAX_WEIGHT_BYTES:
        raise ValueError(f"{weights_path} is too large to hold in every task")
    broadcast_weights = spark.sparkContext.broadcast(
        files.read_bytes(spark, weights_path)
    )
    return apply_model(lambda: loader(broadcast_weights.value), pixels_col)


def array_to_bytes(array: np.ndarray) -> bytes:
    """Serialise an array in NumPy's `.npy` format."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def load_onnx(weights: bytes) -> BatchFunction:
    """Load an ONNX model that expects batches of normalised, channel-first images."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        weights, options, providers=["CPUExecutionProvider"]
    )

    def run_inference(pixels: np.ndarray) -> np.ndarray:
        tensor = (
            normalize(pixels)
            .reshape(-1, IMAGE_SIZE, IMAGE_SIZE, CHANNELS)
            .transpose(0, 3, 1, 2)
        )
        outputs = session.run(
            None, {session.get_inputs()[0].name: np.ascontiguousarray(tensor)}
        )
        return outputs[0].reshape(len(pixels), -1)

    return run_inference


def _extract_patches(pixels: np.ndarray) -> np.ndarray:
    """Extract centred, contrast-normalised greyscale patches, indexed by image, row and column."""
    brightness = (
        normalize(pixels).reshape(-1, IMAGE_SIZE, IMAGE_SIZE, CHANNELS).mean(axis=3)
    )
    windows = sliding_window_view(brightness, (_PATCH_SIZE, _PATCH_SIZE), axis=(1, 2))
    windows = windows[:, ::_PATCH_STRIDE, ::_PATCH_STRIDE]
    patches = windows.reshape(*windows.shape[:3], _PATCH_VALUES)
    centred = patches - patches.mean(axis=3, keepdims=True)
    return centred / (np.linalg.norm(centred, axis=3, keepdims=True) + _CONTRAST_FLOOR)


def _patch_sums(
    filters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each patch to its most similar filter and yield the similarity-weighted sum per filter."""
    sums = np.zeros(filters.shape)
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            patches = _extract_patches(
                to_matrix(batch[0][start : start + ROWS_PER_SLICE])
            ).reshape(-1, _PATCH_VALUES)
            similarity = patches @ filters.T
            similarity *= similarity == similarity.max(axis=1, keepdims=True)
            sums += similarity.T @ patches
    yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})


def pretrain_patch_filters(
    images_df: DataFrame, pixels_col: str, filters: int = 48, tolerance: float = 0.02
) -> bytes:
    """Learn convolution filters from unlabelled images with spherical k-means (Coates and Ng, 2012).

    Each iteration scans every patch of every image. Training stops once the relative improvement in
    the objective is at most `tolerance`. A filter with no assigned patches keeps its random initialisation.
    """
    centroids = np.random.default_rng(0).normal(size=(filters, _PATCH_VALUES))
    prev_objective = 0.0
    centroids = (centroids / np.linalg.norm(centroids, axis=1, keepdims=True)).astype(
        np.float32
    )
    while True:
        sums_df = images_df.select(pixels_col).mapInArrow(
            partial(_patch_sums, centroids), "cell long, total double"
        )
        sums = np.zeros(centroids.shape)
        for flat_index, total in sums_df.groupBy("cell").sum("total").collect():
            sums.flat[flat_index] = total
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(
            norms > 0, sums / np.maximum(norms, 1e-30), centroids
        ).astype(np.float32)
        if norms.sum() <= (1 + tolerance) * prev_objective:
            return array_to_bytes(centroids)
        prev_objective = norms.sum()


def load_patch_filters(weights: bytes) -> BatchFunction:
    """Load the filters as a single-layer convolutional network with mean and max pooling per quadrant."""
    filters = np.load(io.BytesIO(weights))

    def run_inference(pixels: np.ndarray) -> np.ndarray:
        patches = _extract_patches(pixels)
        pool_size = patches.shape[1] // 2
        similarity = patches.reshape(-1, _PATCH_VALUES) @ filters.T
        activations = np.maximum(similarity - _RESPONSE_THRESHOLD, 0)
        quadrants = activations.reshape(
            len(pixels), 2, pool_size, 2, pool_size, len(filters)
        )
        pooled = [np.sqrt(quadrants.mean(axis=(2, 4))), quadrants.max(axis=(2, 4))]
        return np.concatenate(pooled, axis=3).reshape(len(pixels), -1)

    return run_inference
