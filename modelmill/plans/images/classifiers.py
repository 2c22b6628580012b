"""Ten-class image classifiers trained on raw pixels, augmented shards or frozen backbone features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    posexplode,
    regexp_extract,
    size,
    stddev_pop,
    zip_with,
)

from modelmill.functions.numbers import is_finite
from modelmill.functions.pictures import PIXEL_BYTES, random_crop, resized_crop
from modelmill.functions.predictions import argmax, softmax
from modelmill.learning import backbones, checkpoints
from modelmill.learning.network import SOFTMAX, Network, pack, unpack
from modelmill.learning.trained import TrainedNetwork
from modelmill.learning.trainer import (
    Run,
    Schedule,
    TrainingSet,
    resume_or_start,
    train,
    train_with_early_stopping,
)
from modelmill.operators.multiclass_metrics import confusion_matrix, multiclass_metrics
from modelmill.plans.images.pixels import (
    CLASS_COUNT,
    KEY,
    decode_valid_images,
    load_images,
    filter_known_classes,
)
from modelmill.plans.images.shards import prepare_shards, read_index, read_samples
from modelmill.session import new_scratch_path
from modelmill.sources import files
from modelmill.sources.tables import (
    Source,
    materialize,
    read_source,
    spread,
    write_csv,
    write_table,
)
from modelmill.sources.versions import (
    Version,
    export_model,
    get_latest_version,
    get_next_version,
)

# An image costs a few hundred times more compute than a tabular row, so use fewer rows per batch and merge.
IMAGE_SCHEDULE = Schedule(batch_size=8, replicas=4, rows_per_merge=16_000)
BACKBONE_FILE = "filters.npy"


def _to_examples(df: DataFrame, input_col: str, *passthrough_cols: str) -> DataFrame:
    return df.select(
        *passthrough_cols, col(input_col).alias("dense"), col("cls").alias("label")
    )


def _export_and_test(
    model: TrainedNetwork, test_df: DataFrame, input_col: str, output: str
) -> DataFrame:
    """Export the model, reload it to score `test_df`, and write the scores and metrics."""
    spark = test_df.sparkSession
    saved_model = TrainedNetwork.load(
        spark, export_model(spark, model, f"{output}/models").folder
    )
    logits_df = test_df.withColumn(
        "class_logits", saved_model.outputs({"dense": col(input_col)})
    ).drop(input_col)
    scores_df = write_table(logits_df, f"{output}/test_scores")
    metrics = multiclass_metrics(scores_df, "class_logits", "cls").first()
    files.write_json(spark, f"{output}/metrics.json", metrics.asDict())
    probabilities = softmax("class_logits")
    return scores_df.withColumn("probabilities", probabilities).withColumn(
        "predicted", argmax("class_logits")
    )


def _split_train_test(df: DataFrame, input_col: str) -> tuple[DataFrame, DataFrame]:
    labeled_df = filter_known_classes(df)
    train_df, test_df = (
        labeled_df.filter(col("source_set") == name) for name in ("train", "test")
    )
    return train_df, test_df.select(KEY, "cls", input_col)


def _fit(
    examples_df: DataFrame,
    network: Network,
    epochs: int,
    learning_rate: float,
    schedule: Schedule,
) -> TrainedNetwork:
    training_set = TrainingSet.prepare(examples_df, KEY, schedule)
    return train(
        training_set, [Run(TrainedNetwork.untrained(network), learning_rate)], epochs
    )[0].model


def train_pixel_classifier(
    spark: SparkSession,
    images: Source,
    output: str,
    hidden_units: Sequence[int] = (),
    epochs: int = 8,
    learning_rate: float = 0.003,
    schedule: Schedule = IMAGE_SCHEDULE,
) -> DataFrame:
    """Train a classifier on the raw pixels of the training images and return the scored test images.

    The model is linear if `hidden_units` is empty. It is exported to `<output>/models`, and the
    exported model's test accuracy is written to `metrics.json`.
    """
    network = Network(SOFTMAX, PIXEL_BYTES, tuple(hidden_units), CLASS_COUNT)
    train_df, test_df = _split_train_test(
        decode_valid_images(read_source(spark, images)), "pixels"
    )
    model = _fit(
        _to_examples(train_df, "pixels", KEY), network, epochs, learning_rate, schedule
    )
    return _export_and_test(model, test_df, "pixels", output)


def pretrain_backbone(
    spark: SparkSession, images: Source, output: str, filters: int = 48
) -> Version:
    """Pretrain a convolutional layer, unsupervised, on the training images and export it to `output`.

    The returned version contains `filters.npy`, which can be loaded with `backbones.load_patch_filters`.
    """
    train_df = decode_valid_images(
        spread(read_source(spark, images)).filter(col("source_set") == "train")
    )
    weights = backbones.pretrain_patch_filters(
        materialize(train_df.select("pixels"), "pictures"), "pixels", filters
    )
    version = get_next_version(spark, output)
    files.write_bytes(spark, f"{version.folder}/{BACKBONE_FILE}", weights)
    version.commit(spark)
    return version


def train_linear_head(
    spark: SparkSession,
    images: Source,
    weights_path: str,
    output: str,
    load_backbone: backbones.Loader = backbones.load_onnx,
    epochs: int = 5,
    learning_rate: float = 0.01,
    schedule: Schedule = IMAGE_SCHEDULE,
) -> DataFrame:
    """Extract features once per image with a frozen backbone and train a linear classifier on them.

    Features are saved to `<output>/features` and may have any scale. The head is trained on standardized
    features, and the scaling is folded into its exported weights. Returns the scored test images.
    """
    feature_vector = backbones.run_saved_model(
        spark, load_backbone, weights_path, "pixels"
    )
    extracted_df = decode_valid_images(spread(read_source(spark, images))).select(
        KEY, "source_set", "cls", feature_vector.cast("array<float>").alias("features")
    )
    features_df = write_table(extracted_df, f"{output}/features")
    (feature_count,) = features_df.select(size("features")).first() or (0,)
    train_df, test_df = _split_train_test(features_df, "features")
    means = np.zeros(feature_count)
    scales = np.ones(feature_count)
    values_df = train_df.select(
        posexplode("features").alias("position", "value")
    ).filter(is_finite("value"))
    for position, mean, stddev in (
        values_df.groupBy("position").agg(avg("value"), stddev_pop("value")).collect()
    ):
        means[position], scales[position] = mean, stddev or 1.0

    centered = zip_with("features", lit(means), lambda value, mean: value - mean)
    scaled_df = train_df.withColumn(
        "features", zip_with(centered, lit(scales), lambda value, scale: value / scale)
    )
    network = Network(SOFTMAX, feature_count, outputs=CLASS_COUNT)
    head = _fit(
        _to_examples(scaled_df, "features", KEY),
        network,
        epochs,
        learning_rate,
        schedule,
    )
    weights = unpack(network, head.weights)
    weights["layer0"][:-1] /= scales[:, None]
    weights["layer0"][-1] -= means @ weights["layer0"][:-1]
    return _export_and_test(
        replace(head, weights=pack(weights)), test_df, "features", output
    )


def train_from_shards(
    spark: SparkSession,
    shard_folder: str,
    checkpoint_folder: str,
    output: str,
    max_epochs: int = 20,
    hidden_units: Sequence[int] = (64,),
    learning_rate: float = 0.01,
    schedule: Schedule = replace(IMAGE_SCHEDULE, batch_size=32),
) -> DataFrame:
    """Train on the latest shards with per-epoch random crop augmentation and early stopping.

    Invalid samples are skipped. Only the best epoch's checkpoint is retained, and an interrupted job
    resumes from it. After training it is exported to `<output>/models`, alongside `history.json`,
    `metrics.json` and the `confusion_matrix` CSV. Returns the scored test images.
    """
    shard_version = get_latest_version(spark, shard_folder)
    split = regexp_extract("shard_path", "([^/]+)/[^/]+$", 1).alias("split")
    valid_df = decode_valid_images(
        filter_known_classes(read_samples(spark, shard_version.folder))
    )
    samples_df = write_table(
        valid_df.select(split, "sample_key", "cls", "pixels"),
        new_scratch_path(spark, "samples"),
        ["split"],
    )
    train_df, val_df, test_df = (
        samples_df.filter(col("split") == name) for name in ("train", "val", "test")
    )

    examples_df = _to_examples(train_df, "pixels", "sample_key")
    training_set = TrainingSet.prepare(examples_df, "sample_key", schedule)
    network = Network(SOFTMAX, PIXEL_BYTES, tuple(hidden_units), CLASS_COUNT)
    run, _ = resume_or_start(
        training_set, network, learning_rate, max_epochs, checkpoint_folder
    )
    eval_sets = {"": training_set.rows, "val_": _to_examples(val_df, "pixels")}
    augmentations = {
        "dense": resized_crop("dense", random_crop("sample_key", col("epoch")))
    }
    _, history = train_with_early_stopping(
        training_set, run, max_epochs, eval_sets, augmentations
    )
    files.write_json(spark, f"{output}/history.json", history)

    best_model = checkpoints.load_latest_checkpoint(spark, checkpoint_folder, network)
    scores_df = _export_and_test(best_model, test_df, "pixels", output)
    write_csv(
        confusion_matrix(scores_df, "class_logits", "cls"), f"{output}/confusion_matrix"
    )
    index_df = read_index(spark, shard_version).select("split", "sample_key", KEY)
    best_epoch = lit(best_model.history[-1]["epoch"])
    return scores_df.join(index_df, ["split", "sample_key"]).withColumn(
        "best_epoch", best_epoch
    )


def softmax_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a linear model on raw pixels and return class probabilities for the test images."""
    output = new_scratch_path(spark, "linear-classifier")
    scored_df = train_pixel_classifier(spark, load_images(spark, sf_dir), output)
    return scored_df.select(KEY, "cls", "probabilities", "predicted")


def mlp_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an MLP with hidden layers of 128 and 32 units and return class probabilities for the test images."""
    output = new_scratch_path(spark, "layered-classifier")
    scored_df = train_pixel_classifier(
        spark, load_images(spark, sf_dir), output, (128, 32)
    )
    return scored_df.select(KEY, "cls", "probabilities", "predicted")


def image_classifier_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on augmented shards and return the best checkpoint's logits for the test images."""
    job_folder = new_scratch_path(spark, "image-classifier")
    prepare_shards(spark, load_images(spark, sf_dir), f"{job_folder}/shards")
    scored_df = train_from_shards(
        spark, f"{job_folder}/shards", f"{job_folder}/checkpoints", job_folder
    )
    return scored_df.select(KEY, "cls", "class_logits", "predicted", "best_epoch")


def pretrained_image_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a linear head on frozen convolutional features and return class probabilities for the test images.

    The backbone is first trained and exported by `pretrain_backbone`.
    """
    images = load_images(spark, sf_dir)
    job_folder = new_scratch_path(spark, "frozen-features")
    backbone_version = pretrain_backbone(spark, images, f"{job_folder}/backbones")
    weights_path = f"{backbone_version.folder}/{BACKBONE_FILE}"
    scored_df = train_linear_head(
        spark, images, weights_path, job_folder, backbones.load_patch_filters
    )
    return scored_df.select(KEY, "cls", "probabilities", "predicted")
