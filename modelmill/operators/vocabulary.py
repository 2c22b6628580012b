"""Vocabularies of frequent categorical values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from modelmill.functions.categories import UNKNOWN_INDEX
from modelmill.functions.columns import column
from modelmill.functions.hashing import hash_bucket
from modelmill.operators.cleaning import value_counts
from modelmill.operators.joins import lookup_join
from modelmill.operators.ordering import top_per_group


def to_vocabulary_key(value: Column) -> Column:
    """Cast a value to its string lookup key, mapping null to the empty string."""
    return coalesce(value.cast("string"), lit(""))


def fit_vocabularies(df: DataFrame, features: Sequence[str], size: int) -> DataFrame:
    """Assign zero-based IDs to each feature's `size` most frequent values, breaking ties by byte order."""
    keys_df = df.select(
        *[to_vocabulary_key(column(name)).alias(name) for name in features]
    )
    order_by = [desc("frequency"), "value"]
    return top_per_group(
        value_counts(keys_df, features), ["feature"], order_by, size, "rank"
    ).select(
        "feature",
        col("value").alias("feature_value"),
        (col("rank") - 1).alias("value_id"),
        "frequency",
    )


def with_vocabulary_id(
    df: DataFrame, value: Column, vocabulary_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the value's ID in a single feature's vocabulary, or null if not found."""
    lookup_df = vocabulary_df.select(
        col("feature_value").alias("_text"), col("value_id").alias("_id")
    )
    joined_df = lookup_join(
        df.withColumn("_text", to_vocabulary_key(value)), lookup_df, ["_text"], "left"
    )
    return joined_df.withColumn(output_col, col("_id")).drop("_text", "_id")


def oov_id(value: Column, vocabulary_size: int, num_oov_buckets: int) -> Column:
    """Return an out-of-vocabulary ID: `vocabulary_size` plus a hash bucket, or `UNKNOWN_INDEX` if no buckets."""
    if not num_oov_buckets:
        return lit(UNKNOWN_INDEX)
    return vocabulary_size + hash_bucket(
        to_vocabulary_key(value), buckets=num_oov_buckets
    )
