"""Per-image decoding, augmentation and scoring."""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from modelmill.functions import pictures
from modelmill.functions.predictions import argmax
from modelmill.functions.tensors import BatchFunction
from modelmill.learning.backbones import Loader, array_to_bytes, run_saved_model
from modelmill.session import new_scratch_path
from modelmill.sources import files
from modelmill.sources.tables import (
    Source,
    load_table,
    read_source,
    spread,
    write_table,
)

KEY = "image_uri"
CLASS_COUNT = 10


def load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `images` table."""
    return load_table(spark, data_dir, "images")


def decode_valid_images(images: DataFrame) -> DataFrame:
    """Filter to valid PPM images and replace the `ppm` column with decoded `pixels`."""
    valid_df = images.filter(pictures.is_valid_ppm("ppm"))
    return valid_df.withColumn("pixels", pictures.pixel_bytes("ppm")).drop("ppm")


def filter_known_classes(images: DataFrame) -> DataFrame:
    """Filter to images whose `cls` is a valid class index."""
    return images.filter(col("cls").between(0, CLASS_COUNT - 1))


def augment_training_images(
    images: DataFrame, epoch: int = 0, seed: int = 0
) -> DataFrame:
    """Randomly crop and flip training images only, and add the augmentation parameters as columns."""
    is_train = col("source_set") == "train"
    crop = when(is_train, pictures.random_crop(KEY, lit(epoch), seed))
    with_crop_df = decode_valid_images(images).withColumn(
        "crop", crop.otherwise(pictures.identity_crop())
    )
    pixels = pictures.resized_crop("pixels", "crop").alias("pixels")
    return with_crop_df.select(KEY, is_train.alias("augmented"), "crop.*", pixels)


def score_images(
    spark: SparkSession,
    images: Source,
    load_model: Loader,
    weights_path: str,
    output: str,
) -> DataFrame:
    """Score every valid image with a custom model and write the logits to `<output>/scores`.

    `load_model` takes the saved weights and returns a function mapping a matrix of pixel bytes to logits.
    """
    logits = run_saved_model(spark, load_model, weights_path, "pixels")
    scored_df = decode_valid_images(read_source(spark, images)).select(
        KEY, logits.alias("class_logits")
    )
    return write_table(
        scored_df.withColumn("predicted", argmax("class_logits")), f"{output}/scores"
    )


def load_linear_probe(weights: bytes) -> BatchFunction:
    """Load an example custom model: integer weights applied to centred pixel bytes, scaled by 1/10,000."""
    weight_matrix = np.load(io.BytesIO(weights)).astype(np.float64)
    return lambda pixels: (pixels - 128.0) @ weight_matrix / 10_000


def build_striped_probe_weights() -> bytes:
    """Build example linear probe weights with a different stripe pattern for each class."""
    position, class_index = np.ogrid[: pictures.PIXEL_BYTES, :CLASS_COUNT]
    return array_to_bytes(
        (((class_index + 1) * position + class_index) % 17 - 8).astype(np.int8)
    )


def image_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert every valid image to a normalised, channel-first tensor."""
    tensor = pictures.normalized_tensor("pixels").alias("pixel_values")
    return decode_valid_images(spread(load_images(spark, sf_dir))).select(
        KEY, "cls", tensor
    )


def image_augment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every valid image, with first-epoch augmentation applied to the training images."""
    return augment_training_images(load_images(spark, sf_dir))


def custom_model_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the example linear probe's logits and predicted class for every valid image."""
    scratch_dir = new_scratch_path(spark, "custom-model")
    weights_path = f"{scratch_dir}/probe.npy"
    files.write_bytes(spark, weights_path, build_striped_probe_weights())
    return score_images(
        spark, load_images(spark, sf_dir), load_linear_probe, weights_path, scratch_dir
    )
