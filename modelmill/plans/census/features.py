"""Categorical encoding, feature crosses and input assembly for the income model. No fitting is required."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact

from modelmill.functions import categories
from modelmill.learning.tabular import InputLayout
from modelmill.operators.transforms import (
    FeatureTransform,
    FixedBuckets,
    HashBuckets,
    ListIndex,
)
from modelmill.plans.census.schema import (
    AGE_BOUNDARIES,
    CENSUS_CSV,
    NUMERIC_FEATURES,
    VALUE_LISTS,
    label_index,
)
from modelmill.sources.csv_records import decode_valid_records
from modelmill.sources.landing import read_archived_lines

_LIST_INDEX_STEPS = {
    f"{name}_id": ListIndex(name, values) for name, values in VALUE_LISTS.items()
}
_HASH_BUCKET_STEPS = {
    "native_country_id": HashBuckets(["native_country"], 100),
    "occupation_id": HashBuckets(["occupation"], 100),
    "education_occupation": HashBuckets(["education", "occupation"], 10_000),
    "age_race_occupation": HashBuckets(["age_bucket", "race", "occupation"], 1_000_000),
    "country_occupation": HashBuckets(["native_country", "occupation"], 10_000),
}
CATEGORY_IDS = {
    **_LIST_INDEX_STEPS,
    "age_bucket": FixedBuckets("age", AGE_BOUNDARIES),
    **_HASH_BUCKET_STEPS,
}


def _get_vocabulary_sizes(feature_names: Sequence[str]) -> dict[str, int]:
    return {f"{name}_id": len(VALUE_LISTS[name]) for name in feature_names}


# ID columns and their cardinalities for each model input, in feature vector order.
DEEP_ONE_HOT_SIZES = _get_vocabulary_sizes(
    ["workclass", "education", "marital_status", "gender", "relationship", "race"]
)
WIDE_INDEXED_SIZES = {
    **_get_vocabulary_sizes(
        ["gender", "education", "workclass", "marital_status", "relationship"]
    ),
    "age_bucket": len(AGE_BOUNDARIES) + 1,
}
WIDE_HASHED_SIZES = {name: step.buckets for name, step in _HASH_BUCKET_STEPS.items()}


def _load_encoded_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    records = decode_valid_records(
        read_archived_lines(spark, sf_dir, "census"), CENSUS_CSV
    )
    return FeatureTransform(CATEGORY_IDS).apply(records)


def census_category_indexes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's vocabulary indexes, age bucket and label index."""
    label = label_index().alias("label")
    return _load_encoded_records(spark, sf_dir).select(
        "line_id", *_LIST_INDEX_STEPS, "age_bucket", label
    )


def one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode the fixed-vocabulary features; out-of-vocabulary values map to all zeros."""
    vectors = [
        categories.one_hot(name, size).alias(name.removesuffix("_id"))
        for name, size in DEEP_ONE_HOT_SIZES.items()
    ]
    return _load_encoded_records(spark, sf_dir).select("line_id", *vectors)


def feature_cross(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's three hashed feature crosses along with their input columns."""
    input_cols = ["education", "occupation", "race", "native_country", "age_bucket"]
    cross_cols = ["education_occupation", "country_occupation", "age_race_occupation"]
    return _load_encoded_records(spark, sf_dir).select(
        "line_id", *input_cols, *cross_cols
    )


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble each record's dense deep input and the active indexes of its sparse wide input."""
    hashed_indexes = categories.offset_feature_ids(
        WIDE_HASHED_SIZES, first_slot=sum(WIDE_INDEXED_SIZES.values())
    )
    return _load_encoded_records(spark, sf_dir).select(
        "line_id",
        InputLayout(NUMERIC_FEATURES, DEEP_ONE_HOT_SIZES)
        .dense_input()
        .alias("deep_input"),
        array_compact(array(*categories.offset_feature_ids(WIDE_INDEXED_SIZES))).alias(
            "wide_listed"
        ),
        array(*hashed_indexes).alias("wide_hashed"),
    )
