"""Categorical encodings that need no fitting, and dense and sparse features built from category IDs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    when,
)

from modelmill.functions.columns import as_column

UNKNOWN_INDEX = -1


def list_index(value: Column | str, vocabulary: Sequence[str]) -> Column:
    """Return the zero-based index in a small vocabulary, or `UNKNOWN_INDEX` if null or not found."""
    position = array_position(
        lit(list(vocabulary)).cast("array<string>"), as_column(value)
    )
    return coalesce(position - 1, lit(UNKNOWN_INDEX)).cast("int")


def boundary_bucket(value: Column | str, boundaries: Sequence[float]) -> Column:
    """Bucketize a value by counting the distinct boundaries at or below it. Nulls are preserved."""
    value = as_column(value)
    sorted_boundaries = sorted(set(boundaries))
    bucket = when(value.isNull(), None)
    for index, boundary in enumerate(sorted_boundaries):
        bucket = bucket.when(value < boundary, index)
    return bucket.otherwise(len(sorted_boundaries))


def identity_bucket(value: Column | str, buckets: int, default: int = 0) -> Column:
    """Use an integer in [0, `buckets`) as its own ID; return `default` if null or out of range."""
    value = as_column(value)
    return when(value.between(0, buckets - 1), value).otherwise(default).cast("int")


def one_hot(category: Column | str, size: int) -> Column:
    """One-hot encode a category ID as `size` doubles. An out-of-range ID yields all zeros."""
    zeros = array_repeat(lit(0.0), size)
    # Every one-hot vector is a slice of this constant array.
    template = concat(zeros, array(lit(1.0)), zeros)
    return F.slice(
        template, size + 1 - identity_bucket(category, size, UNKNOWN_INDEX), size
    )


def offset_feature_ids(
    cardinalities: Mapping[str, int], first_slot: int = 0
) -> list[Column]:
    """Map category IDs to feature indices, assigning consecutive index ranges to the ID columns.

    An ID outside its column's range maps to null.
    """
    indices = []
    for name, cardinality in cardinalities.items():
        category = col(name)
        indices.append(
            when(category.between(0, cardinality - 1), category + first_slot).cast(
                "int"
            )
        )
        first_slot += cardinality
    return indices
