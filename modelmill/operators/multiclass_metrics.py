"""Evaluation metrics for multiclass classifiers, computed from logits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from modelmill.functions.predictions import argmax, cross_entropy


def multiclass_metrics(
    examples: DataFrame, logits: str, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the example count, accuracy and mean cross-entropy per group."""
    return examples.groupBy(*by).agg(
        F.count("*").alias("example_count"),
        avg((argmax(logits) == col(target)).cast("int")).alias("accuracy"),
        avg(cross_entropy(logits, target)).alias("cross_entropy"),
    )


def confusion_matrix(
    examples: DataFrame,
    logits: str,
    target: str,
    by: Sequence[str] = (),
    classes: Sequence[int] | None = None,
) -> DataFrame:
    """Compute each group's confusion matrix of `target` by `predicted` class, including zero counts.

    The matrix covers `classes`, defaulting to the group's distinct targets. It is densified after
    aggregation, so its size depends on the number of logits rather than the number of examples.
    """
    cell = struct(col(target).alias("target"), argmax(logits).alias("predicted"))
    cell_counts = examples.select(*by, cell.alias("cell")).groupBy(*by, "cell").count()
    class_labels = collect_set("cell.target") if classes is None else lit(list(classes))
    sparse_matrices = cell_counts.groupBy(*by).agg(
        class_labels.alias("classes"),
        map_from_entries(collect_list(struct("cell", "count"))).alias("counts"),
    )
    count = zeroifnull(try_element_at("counts", struct("target", "predicted")))
    return (
        sparse_matrices.withColumn("target", explode("classes"))
        .withColumn("predicted", explode("classes"))
        .select(*by, "target", "predicted", count.alias("example_count"))
    )
