"""Image dataset import from CSV manifests and multi-label classifier training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    collect_set,
    explode,
    explode_outer,
    inline,
    isnull,
    length,
    lit,
    nullif,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from modelmill.functions.columns import evaluate_once
from modelmill.functions.delimited import split_quoted
from modelmill.functions.pictures import PIXEL_BYTES
from modelmill.functions.predictions import sigmoid
from modelmill.learning.network import LOGISTIC, Network
from modelmill.learning.trained import TrainedNetwork
from modelmill.learning.trainer import Run, Schedule, TrainingSet, train
from modelmill.plans.images.classifiers import IMAGE_SCHEDULE
from modelmill.plans.images.pixels import KEY, decode_valid_images, load_images
from modelmill.session import new_scratch_path
from modelmill.sources import files
from modelmill.sources.datasets import dataset_path, load_dataset
from modelmill.sources.landing import Lines, read_archived_lines, read_lines
from modelmill.sources.tables import Source, read_source, write_table
from modelmill.sources.versions import export_model

# Each label adds a network output, so manifests that exceed this limit are treated as invalid.
MAX_LABELS = 5000

_LABELS_FILE = "labels.json"


def parse_manifest_labels(lines_df: DataFrame) -> DataFrame:
    """Group manifest lines by image URI, collecting their sorted, distinct labels in `label_names`."""
    fields = col("fields")
    entries_df = (
        evaluate_once(lines_df, {"fields": split_quoted(col("line_text"))})
        .filter(fields[0] != "")
        .select(
            fields[0].alias(KEY),
            explode_outer(F.slice(fields, 2, size(fields))).alias("label"),
        )
    )
    label = nullif(trim("label"), lit(""))
    return entries_df.groupBy(KEY).agg(
        sort_array(collect_set(label)).alias("label_names")
    )


def import_images(
    spark: SparkSession, name: str, manifests: Lines, images: Source, root: str
) -> DataFrame:
    """Import the available manifest images as the dataset `name` and return a status report per URI.

    `manifests` may be a comma-separated list. The report is saved as the dataset `<name>-report` and
    marks every listed URI as 'missing_file', 'unlabeled', 'single_label' or 'multi_label'.
    """
    manifest_df = parse_manifest_labels(read_lines(spark, manifests))
    images_df = (
        read_source(spark, images).dropna(subset="ppm").select(KEY, "source_set", "ppm")
    )
    # Force a shuffle hash join: images compress so well that their on-disk size could trigger a broadcast.
    imported_df = write_table(
        manifest_df.hint("shuffle_hash").join(images_df, KEY), dataset_path(root, name)
    )

    label_count = size("label_names")
    status = (
        when(isnull("byte_length"), "missing_file")
        .when(label_count == 0, "unlabeled")
        .when(label_count == 1, "single_label")
        .otherwise("multi_label")
    )
    sizes_df = imported_df.select(KEY, length("ppm").alias("byte_length"))
    report_df = manifest_df.join(sizes_df, KEY, "left").withColumn("status", status)
    return write_table(report_df, dataset_path(root, f"{name}-report"))


@dataclass(frozen=True)
class MultiLabelModel:
    """A multi-label classifier with one independent logit per label."""

    label_names: Sequence[str]
    trained: TrainedNetwork

    def score(self, images_df: DataFrame) -> DataFrame:
        """Return one row per image and `label_name`, with the label's predicted `probability`."""
        logits = self.trained.outputs({"dense": col("pixels")}).alias("logit")
        label_logits = inline(
            arrays_zip(
                _string_array_literal(self.label_names).alias("label_name"), logits
            )
        )
        scored_df = images_df.select(*images_df.drop("pixels").columns, label_logits)
        return scored_df.withColumn("probability", sigmoid("logit"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the label names and the network to `folder`."""
        files.write_json(spark, f"{folder}/{_LABELS_FILE}", list(self.label_names))
        self.trained.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MultiLabelModel:
        """Load a saved model from `folder`."""
        label_names = files.read_json(spark, f"{folder}/{_LABELS_FILE}")
        return cls(label_names, TrainedNetwork.load(spark, folder))


def _string_array_literal(values: Sequence[str]) -> Column:
    return lit(list(values)).cast("array<string>")


def train_on_manifests(
    spark: SparkSession,
    manifests: Lines,
    images: Source,
    dataset_name: str,
    model_name: str,
    output: str,
    budget_epochs: int = 12,
    schedule: Schedule = IMAGE_SCHEDULE,
) -> DataFrame:
    """Import a dataset, fit a multi-label classifier on its training split, and return the scored test images.

    The dataset is written to `<output>/datasets` and the model to `<output>/models/<model_name>`.
    """
    import_images(spark, dataset_name, manifests, images, f"{output}/datasets")
    dataset_df = load_dataset(spark, f"{output}/datasets", dataset_name)
    labeled_df = decode_valid_images(dataset_df.filter(size("label_names") > 0))
    train_df, test_df = (
        labeled_df.filter(col("source_set") == name) for name in ("train", "test")
    )

    distinct_labels_df = train_df.select(explode("label_names")).distinct()
    label_names = sorted(name for (name,) in distinct_labels_df.take(MAX_LABELS + 1))
    if len(label_names) > MAX_LABELS:
        raise ValueError(
            f"the train images have more than {MAX_LABELS} different labels"
        )
    targets = transform(
        _string_array_literal(label_names),
        lambda n: array_contains("label_names", n).cast("byte"),
    )
    examples_df = train_df.select(
        KEY, col("pixels").alias("dense"), targets.alias("label")
    )
    training_set = TrainingSet.prepare(examples_df, KEY, schedule)
    network = Network(LOGISTIC, PIXEL_BYTES, hidden=(64,), outputs=len(label_names))
    (run,) = train(
        training_set,
        [Run(TrainedNetwork.untrained(network), learning_rate=0.01)],
        budget_epochs,
    )

    model_folder = dataset_path(f"{output}/models", model_name)
    version = export_model(spark, MultiLabelModel(label_names, run.model), model_folder)
    scored_df = MultiLabelModel.load(spark, version.folder).score(test_df)
    has_label = array_contains("label_names", col("label_name")).alias("has_label")
    return scored_df.select(KEY, "label_name", has_label, "probability")


def labeled_image_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the images in the manifest feed and return their labels and import status."""
    manifests = read_archived_lines(spark, sf_dir, "manifest")
    images = load_images(spark, sf_dir)
    return import_images(
        spark, "shapes", manifests, images, new_scratch_path(spark, "datasets")
    )


def labeled_image_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the manifest's training images and return per-label probabilities for its test images."""
    manifests = read_archived_lines(spark, sf_dir, "manifest")
    images = load_images(spark, sf_dir)
    output = new_scratch_path(spark, "multi-label")
    return train_on_manifests(
        spark, manifests, images, "shapes", "shape-labels", output
    )
