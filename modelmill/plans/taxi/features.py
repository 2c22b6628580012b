"""Individual trip feature transforms, exposed as standalone queries for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, hour, lit

from modelmill.functions.columns import named
from modelmill.functions.times import calendar_fields, utc_literal
from modelmill.operators import cleaning
from modelmill.operators.transforms import (
    FeatureTransform,
    IdentityBuckets,
    QuantileBuckets,
    ZScore,
    fit_and_save,
)
from modelmill.operators.vocabulary import fit_vocabularies, oov_id, with_vocabulary_id
from modelmill.plans.taxi.schema import (
    COORDINATE_COLUMNS,
    GENEROUS_TIP_RATIO,
    KEY,
    MEASURE_COLUMNS,
    MODEST_TIP_RATIO,
    CATEGORICAL_COLUMNS,
    START_TIME_COLUMN,
    load_trips,
    tip_condition_sql,
)
from modelmill.session import new_scratch_path
from modelmill.sources.tables import create_local_table, write_table

VOCABULARY_SIZE = 1000
OOV_BUCKETS = 10
# Trips before this cutoff form the baseline that newer trips are compared against.
HISTORY_END = "2016-01-01"


def vocabulary_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the payment type and company vocabularies."""
    vocabularies = fit_vocabularies(
        load_trips(spark, sf_dir), CATEGORICAL_COLUMNS, VOCABULARY_SIZE
    )
    return write_table(
        vocabularies, new_scratch_path(spark, "vocabularies"), ["feature"]
    )


def vocabulary_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each trip's company using a vocabulary fitted on historical trips."""
    trips = load_trips(spark, sf_dir)
    historical_trips = trips.filter(col(START_TIME_COLUMN) < utc_literal(HISTORY_END))
    fitted_vocabulary = fit_vocabularies(historical_trips, ["company"], VOCABULARY_SIZE)
    vocabulary = write_table(fitted_vocabulary, new_scratch_path(spark, "vocabularies"))
    vocab_size = vocabulary.count()
    company = col("company")
    return with_vocabulary_id(
        trips.select(KEY, company), company, vocabulary, "known_id"
    ).select(
        KEY,
        lit(vocab_size).alias("vocabulary_size"),
        "known_id",
        coalesce("known_id", oov_id(company, vocab_size, OOV_BUCKETS)).alias(
            "company_id"
        ),
    )


def quantile_bucketize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bounds and exact row counts of ten quantile buckets per coordinate column."""
    trips = load_trips(spark, sf_dir)
    definition = {name: QuantileBuckets(name) for name in COORDINATE_COLUMNS}
    transform = fit_and_save(trips, definition, new_scratch_path(spark, "boundaries"))
    counts = (
        transform.apply(trips)
        .unpivot([], list(COORDINATE_COLUMNS), "feature", "bucket_no")
        .groupBy("feature", "bucket_no")
        .agg(count("*").alias("row_count"))
    )
    bounds = [
        {
            "feature": name,
            "bucket_no": index,
            "lower_bound": lower,
            "upper_bound": upper,
        }
        for name, step in transform.steps.items()
        for index, (lower, upper) in enumerate(
            zip([None, *step.boundaries], [*step.boundaries, None])
        )
    ]
    schema = "feature string, bucket_no int, lower_bound double, upper_bound double"
    buckets = create_local_table(spark, bounds, schema)
    return buckets.join(counts, ["feature", "bucket_no"], "left").fillna(
        {"row_count": 0}
    )


def identity_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use hour, weekday and month as bucket IDs. Month IDs span 0-11, so December gets the default."""
    definition = {
        "hour_id": IdentityBuckets(f"hour({START_TIME_COLUMN})", 24),
        "day_id": IdentityBuckets(f"dayofweek({START_TIME_COLUMN})", 31),
        "month_id": IdentityBuckets(f"month({START_TIME_COLUMN})", 12),
    }
    return (
        FeatureTransform(definition)
        .apply(load_trips(spark, sf_dir))
        .select(KEY, *definition)
    )


def falsy_to_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform trips to a feature schema, using null for missing columns, zeros and empty strings."""
    feature_types = {
        "trip_start_hour": "long",
        "trip_seconds": "long",
        "trip_miles": "double",
        "fare": "double",
        "tips": "double",
        "payment_type": "string",
        "company": "string",
        "tolls": "double",
    }
    trips = load_trips(spark, sf_dir).withColumn(
        "trip_start_hour", hour(START_TIME_COLUMN)
    )
    return cleaning.falsy_to_null(trips, feature_types, keep=[KEY])


def fill_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill nulls with zero in measure columns and with an empty string in categorical columns."""
    columns = [*MEASURE_COLUMNS, *CATEGORICAL_COLUMNS]
    return cleaning.fill_missing(
        load_trips(spark, sf_dir).select(KEY, *columns), columns
    )


def zscore_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize trip miles, fare and seconds to z-scores computed over the whole table."""
    trips = load_trips(spark, sf_dir)
    definition = {f"{name}_xf": ZScore(name) for name in MEASURE_COLUMNS}
    return FeatureTransform.fit(trips, definition).apply(trips).select(KEY, *definition)


def calendar_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the month, hour, weekday and epoch seconds from each trip's start time."""
    return load_trips(spark, sf_dir).select(
        KEY, *named(calendar_fields(START_TIME_COLUMN, "trip_start"))
    )


def ratio_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute binary labels for tips above 20% and above 5% of the fare."""
    ratios = {"generous_tip": GENEROUS_TIP_RATIO, "modest_tip": MODEST_TIP_RATIO}
    labels = {
        name: expr(tip_condition_sql(ratio)).cast("int")
        for name, ratio in ratios.items()
    }
    return load_trips(spark, sf_dir).select(KEY, *named(labels))
