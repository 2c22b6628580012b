"""Fit the tip model's feature transform and write transformed examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelmill.operators.splits import seeded_shuffle
from modelmill.operators.transforms import (
    Definition,
    Expression,
    QuantileBuckets,
    Vocabulary,
    ZScore,
    fit_and_save,
)
from modelmill.plans.taxi.extract import export_stages, extract_trips
from modelmill.plans.taxi.ingest import read_archived_splits, ingest_split_files
from modelmill.plans.taxi.schema import (
    COORDINATE_COLUMNS,
    GENEROUS_TIP_RATIO,
    KEY,
    MEASURE_COLUMNS,
    MODEST_TIP_RATIO,
    CATEGORICAL_COLUMNS,
    ZONE_COLUMNS,
    load_trips,
    tip_condition_sql,
)
from modelmill.session import run_concurrently, new_scratch_path
from modelmill.sources.examples import write_examples
from modelmill.sources.landing import Lines
from modelmill.sources.tables import Source, read_source

LABEL = "tips_xf"
CALENDAR_COLUMNS = ("trip_start_hour", "trip_start_day", "trip_start_month")


def build_tip_features(tip_ratio: float = GENEROUS_TIP_RATIO) -> Definition:
    """Build the default feature definition, labelling tips above `tip_ratio` of the fare as positive."""
    return {
        **{f"{name}_xf": ZScore(name) for name in MEASURE_COLUMNS},
        **{
            f"{name}_xf": Vocabulary(name, size=1000, extra_buckets=10)
            for name in CATEGORICAL_COLUMNS
        },
        **{
            f"{name}_xf": QuantileBuckets(name, buckets=10)
            for name in COORDINATE_COLUMNS
        },
        **{
            f"{name}_xf": Expression(f"coalesce({name}, 0)")
            for name in CALENDAR_COLUMNS
        },
        **{f"{name}_xf": Expression(f"coalesce({name}, '')") for name in ZONE_COLUMNS},
        LABEL: Expression(tip_condition_sql(tip_ratio)),
    }


# Custom definition with a credit card flag, a lower tip threshold, and no vocabularies or buckets.
CARD_TIP_FEATURES = {
    **{f"{name}_xf": ZScore(name) for name in MEASURE_COLUMNS},
    "company_xf": Expression("coalesce(company, '')"),
    "by_card_xf": Expression("payment_type <=> 'Credit Card'"),
    LABEL: Expression(tip_condition_sql(MODEST_TIP_RATIO)),
}


def write_transformed(
    trips: DataFrame,
    key: str,
    definition: Definition,
    output: str,
    working: str,
    shuffle: bool = True,
) -> DataFrame:
    """Fit on the train split, save the transform to `<working>/transform`, and write `<output>/examples`.

    The saved transform is applied to both splits, so eval rows cannot leak into the fit.
    """
    transform_dir = f"{working}/transform"
    transform = fit_and_save(
        trips.filter(col("split") == "train"), definition, transform_dir
    )
    examples = transform.apply(trips).select(key, "split", *definition)
    if shuffle:
        examples = seeded_shuffle(examples, key, keep_apart="split")
    return write_examples(examples, f"{output}/examples", transform_dir)


def preprocess_table(
    spark: SparkSession,
    table: Source,
    output: str,
    working: str,
    definition: Definition | None = None,
) -> DataFrame:
    """Transform warehouse trips into example shards and export each split's raw rows as CSV."""
    trips = extract_trips(read_source(spark, table))
    examples, _ = run_concurrently(
        spark,
        [
            lambda: write_transformed(
                trips, KEY, definition or build_tip_features(), output, working
            ),
            lambda: export_stages(trips, output),
        ],
    )
    return examples


def preprocess_files(
    spark: SparkSession,
    train_files: Lines,
    eval_files: Lines,
    output: str,
    working: str,
    definition: Definition | None = None,
) -> DataFrame:
    """Transform train and eval CSV files into example shards. An empty train split yields no examples."""
    trips = ingest_split_files(spark, train_files, eval_files, working)
    if trips.filter(col("split") == "train").isEmpty():
        trips = trips.limit(0)
    return write_transformed(
        trips, "line_id", definition or build_tip_features(), output, working
    )


def apply_definition(
    spark: SparkSession, table: Source, key: str, definition: Definition, working: str
) -> DataFrame:
    """Fit a transform on the whole table, save it to `<working>/transform`, and apply it."""
    df = read_source(spark, table)
    return (
        fit_and_save(df, definition, f"{working}/transform")
        .apply(df)
        .select(key, *definition)
    )


def taxi_preprocess(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preprocess the warehouse trips into train and eval examples."""
    scratch_dir = new_scratch_path(spark, "taxi-preprocess")
    return preprocess_table(spark, load_trips(spark, sf_dir), scratch_dir, scratch_dir)


def taxi_csv_preprocess(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preprocess the taxi CSV feed into train and eval examples."""
    scratch_dir = new_scratch_path(spark, "taxi-csv-preprocess")
    return preprocess_files(
        spark, *read_archived_splits(spark, sf_dir), scratch_dir, scratch_dir
    )


def custom_preprocess(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preprocess all trips with a custom feature definition."""
    scratch_dir = new_scratch_path(spark, "custom-preprocess")
    return apply_definition(
        spark, load_trips(spark, sf_dir), KEY, CARD_TIP_FEATURES, scratch_dir
    )
