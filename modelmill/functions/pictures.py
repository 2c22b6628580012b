"""PPM validation, normalization, cropping and flipping for 32x32 RGB images.

Images are passed as 3072 raw bytes, a quarter of their size as floats, and are decoded one batch
at a time inside tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    exp,
    floor,
    least,
    length,
    lit,
    log,
    rint,
    sqrt,
    struct,
    substring,
    when,
)

from modelmill.functions.columns import as_column
from modelmill.functions.hashing import uniform
from modelmill.functions.tensors import (
    apply_model,
    iter_slices,
    to_binary_array,
    to_matrix,
)

IMAGE_SIZE = 32
CHANNELS = 3
PIXEL_BYTES = IMAGE_SIZE * IMAGE_SIZE * CHANNELS
PPM_HEADER = b"P6\n32 32\n255\n"

# Every channel is normalized with this mean and standard deviation after scaling bytes to [0, 1].
CHANNEL_MEAN = 0.5
CHANNEL_STD = 0.5

# A random crop covers at least this fraction of the image, with an aspect ratio of at most 4:3.
MIN_CROP_AREA = 0.08
MAX_CROP_RATIO = 4 / 3


def is_valid_ppm(ppm: Column | str) -> Column:
    """Check that the content is the expected PPM header followed by exactly `PIXEL_BYTES` bytes."""
    header = substring(ppm, 1, len(PPM_HEADER))
    return (length(ppm) == len(PPM_HEADER) + PIXEL_BYTES) & (header == lit(PPM_HEADER))


def pixel_bytes(ppm: Column | str) -> Column:
    """Extract the interleaved RGB bytes of a valid PPM file, in row-major order from the top."""
    return substring(ppm, len(PPM_HEADER) + 1, PIXEL_BYTES)


def normalize(pixels: np.ndarray) -> np.ndarray:
    """Normalize pixel bytes to floats in [-1, 1]."""
    return (pixels - np.float32(255 * CHANNEL_MEAN)) / np.float32(255 * CHANNEL_STD)


def _to_channels_first(pixels: np.ndarray) -> np.ndarray:
    return pixels.reshape(len(pixels), IMAGE_SIZE * IMAGE_SIZE, CHANNELS).transpose(
        0, 2, 1
    )


def normalized_tensor(pixels: Column | str) -> Column:
    """Convert pixel bytes to normalized floats in channels-first RGB order."""

    def normalize_batch(batch: np.ndarray) -> np.ndarray:
        return normalize(_to_channels_first(batch).reshape(batch.shape))

    return apply_model(lambda: normalize_batch, pixels, "float")


def channel_sums(pixels: Column | str) -> Column:
    """Sum the pixel values of each RGB channel. Nulls are preserved."""

    def sum_channels(batch: np.ndarray) -> np.ndarray:
        return _to_channels_first(batch).sum(axis=2)

    filled = coalesce(pixels, lit(bytes(PIXEL_BYTES)))
    sums = apply_model(lambda: sum_channels, filled).cast("array<long>")
    return when(as_column(pixels).isNotNull(), sums)


def _crop_struct(
    top: Column, left: Column, height: Column, width: Column, flipped: Column
) -> Column:
    return struct(
        top.cast("int").alias("crop_top"),
        left.cast("int").alias("crop_left"),
        height.cast("int").alias("crop_height"),
        width.cast("int").alias("crop_width"),
        flipped.alias("flipped"),
    )


def identity_crop() -> Column:
    """Return crop parameters that leave the image unchanged."""
    return _crop_struct(lit(0), lit(0), lit(IMAGE_SIZE), lit(IMAGE_SIZE), lit(False))


def random_crop(key: Column | str, epoch: Column, seed: int = 0) -> Column:
    """Sample an in-bounds crop and a horizontal flip with probability 0.5 for each key and epoch."""

    def sample_uniform(salt: str) -> Column:
        return uniform(key, epoch, seed=f"{seed}-{salt}")

    area = MIN_CROP_AREA + (1 - MIN_CROP_AREA) * sample_uniform("area")
    # Limit large crops to aspect ratios that fit the image, which avoids rejection sampling.
    max_log_ratio = least(lit(math.log(MAX_CROP_RATIO)), -log(area))
    ratio = exp((2 * sample_uniform("ratio") - 1) * max_log_ratio)
    height = rint(IMAGE_SIZE * sqrt(area / ratio))
    width = rint(IMAGE_SIZE * sqrt(area * ratio))
    top = floor(sample_uniform("top") * (IMAGE_SIZE + 1 - height))
    left = floor(sample_uniform("left") * (IMAGE_SIZE + 1 - width))
    return _crop_struct(top, left, height, width, sample_uniform("flip") < 0.5)


def resized_crop(pixels: Column | str, crop: Column | str) -> Column:
    """Crop the image, resize it to full size by nearest neighbour, and flip it if `flipped` is set."""

    def resample(images: pa.Array, crops: pa.Array) -> pa.Array:
        top, left, height, width, flipped = map(to_matrix, crops.flatten())
        centres = 2 * np.arange(IMAGE_SIZE) + 1
        rows = top + centres * height // (2 * IMAGE_SIZE)
        columns = left + np.where(flipped, centres[::-1], centres) * width // (
            2 * IMAGE_SIZE
        )
        row_offsets = IMAGE_SIZE * np.arange(len(images))[:, None]
        source_indices = (
            IMAGE_SIZE * (row_offsets + rows)[:, :, None] + columns[:, None, :]
        )
        resampled = (
            to_matrix(images).reshape(-1, CHANNELS).take(source_indices.ravel(), axis=0)
        )
        return to_binary_array(resampled.reshape(-1, PIXEL_BYTES))

    def resample_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for images, crops in batches:
            yield from map(resample, iter_slices(images), iter_slices(crops))

    return arrow_udf(resample_batches, "binary")(pixels, crop)
