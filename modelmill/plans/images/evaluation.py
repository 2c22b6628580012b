"""Evaluation of image models from their logged logits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, forall, size

from modelmill.functions.numbers import is_finite
from modelmill.operators import multiclass_metrics as metrics
from modelmill.operators.joins import lookup_join
from modelmill.plans.images.pixels import (
    CLASS_COUNT,
    KEY,
    load_images,
    filter_known_classes,
)
from modelmill.session import new_scratch_path
from modelmill.sources.tables import (
    Source,
    load_table,
    materialize,
    read_source,
    write_csv,
)

MODEL_COLUMN = "model_name"


def get_logged_examples(log: DataFrame, images: DataFrame) -> DataFrame:
    """Return deduplicated predictions with one finite logit per class, joined to their true class and split."""
    has_valid_logits = (size("logits") == CLASS_COUNT) & forall("logits", is_finite)
    predictions_df = log.filter(has_valid_logits).select(
        "prediction_id", MODEL_COLUMN, col("example_key").alias(KEY), "logits"
    )
    labels_df = filter_known_classes(images).select(KEY, "source_set", "cls")
    return lookup_join(
        predictions_df.distinct(), labels_df, [KEY], key_source=predictions_df
    )


def write_confusion_matrices(
    spark: SparkSession, log: Source, images: Source, output: str
) -> DataFrame:
    """Write each model's grid on the test images as CSV under `<output>/confusion_matrix`."""
    test_images_df = read_source(spark, images).filter(col("source_set") == "test")
    examples_df = get_logged_examples(read_source(spark, log), test_images_df)
    confusion_df = materialize(
        metrics.confusion_matrix(examples_df, "logits", "cls", [MODEL_COLUMN]), "grids"
    )
    write_csv(confusion_df, f"{output}/confusion_matrix", partition_by=[MODEL_COLUMN])
    return confusion_df


def multiclass_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each image model's accuracy and cross-entropy on the training and test splits."""
    log = load_table(spark, sf_dir, "prediction_log")
    examples_df = get_logged_examples(log, load_images(spark, sf_dir))
    return metrics.multiclass_metrics(
        examples_df, "logits", "cls", [MODEL_COLUMN, "source_set"]
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each image model's confusion matrix on the test split."""
    log = load_table(spark, sf_dir, "prediction_log")
    output = new_scratch_path(spark, "confusion")
    return write_confusion_matrices(spark, log, load_images(spark, sf_dir), output)
