"""Statistics snapshots, schema validation and drift detection for ride dataset versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    create_map,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from modelmill.functions.numbers import finite
from modelmill.operators import profiling
from modelmill.operators.cleaning import unpivot_numeric
from modelmill.operators.drift import has_drifted, successive_drift
from modelmill.operators.validation import (
    infer_constraints,
    load_constraints,
    find_table_anomalies,
)
from modelmill.plans.bikes.schema import (
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    RIDE_COLUMNS,
    STRING_COLUMNS,
    VERSION,
    split_from_file_name,
    load_rides,
    filter_split,
)
from modelmill.session import new_scratch_path
from modelmill.sources.tables import Source, read_source, write_groups


def save_snapshots(spark: SparkSession, rides: Source, snapshot_path: str) -> DataFrame:
    """Profile the train and test splits of each version in `rides` and return all saved snapshots.

    A snapshot has one row per column: summary statistics and a histogram for numeric columns, frequent
    values for string columns. Each version has its own directory, and reprofiling overwrites only that one.
    """
    df = (
        read_source(spark, rides)
        .withColumn("split", split_from_file_name())
        .dropna(subset="split")
    )
    numeric_stats = profiling.numeric_histograms(
        df, NUMERIC_COLUMNS, [VERSION, "split"]
    )
    categorical_stats = profiling.categorical_profile(
        df, STRING_COLUMNS, [VERSION, "split"]
    )
    snapshots = numeric_stats.unionByName(categorical_stats, allowMissingColumns=True)
    return write_groups(snapshots.repartition(VERSION), snapshot_path, VERSION)


def label_counts(rides: DataFrame) -> DataFrame:
    """Count training rides by version and finite duration, which is sufficient for drift detection."""
    values = unpivot_numeric(filter_split(rides, "train"), [LABEL], [VERSION]).dropna(
        subset="value"
    )
    return values.groupBy(VERSION, "value").agg(count("*").alias("weight"))


def label_baselines(snapshots: DataFrame) -> DataFrame:
    """Return the non-empty duration histograms for the train split, with the version aliased as `baseline`."""
    is_label_histogram = (
        (col("split") == "train") & (col("feature") == LABEL) & isnotnull("min_value")
    )
    baseline = col(VERSION).alias("baseline")
    return snapshots.filter(is_label_histogram).select(
        baseline, "min_value", "max_value", "histogram"
    )


def drift_between_versions(rides: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compare each version's training rides with the previous version's saved histograms.

    The first version has a null `baseline` and no divergence.
    """
    return successive_drift(filter_split(rides, "train"), features, VERSION)


def gate_on_drift(
    spark: SparkSession, rides: Source, thresholds: Mapping[str, float]
) -> DataFrame:
    """Flag a version for retraining if it has no baseline or any feature reaches its drift threshold."""
    threshold_map = create_map(
        *[lit(item) for pair in thresholds.items() for item in pair]
    )
    drifted = has_drifted(col("divergence"), threshold_map[col("feature")])
    return (
        drift_between_versions(read_source(spark, rides), list(thresholds))
        .groupBy(VERSION, col("baseline").alias("baseline_dir"))
        .agg(
            sort_array(collect_list(when(drifted, col("feature")))).alias(
                "drifted_features"
            )
        )
        .withColumn("retrain", isnull("baseline_dir") | (size("drifted_features") > 0))
    )


def save_schemas(spark: SparkSession, rides: Source, schema_path: str) -> DataFrame:
    """Infer a constraint schema from each version's training rides and save it to a per-version directory."""
    train = filter_split(read_source(spark, rides), "train")
    schemas = infer_constraints(train, list(RIDE_COLUMNS), [VERSION])
    return write_groups(schemas.repartition(VERSION), schema_path, VERSION)


def validate_rides(spark: SparkSession, rides: Source, schema_path: str) -> DataFrame:
    """Validate rides against a saved schema and count anomalies per version."""
    df = read_source(spark, rides).drop(KEY, "file_name")
    return find_table_anomalies(df, load_constraints(spark, schema_path), [VERSION])


def bike_stats_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save snapshots and return the statistics for each numeric column by version and split."""
    snapshots = save_snapshots(
        spark, load_rides(spark, sf_dir), new_scratch_path(spark, "snapshots")
    )
    return snapshots.filter(col("feature").isin(*NUMERIC_COLUMNS)).select(
        *[VERSION, "split", "feature", "row_count", "missing_count", "zero_count"],
        *["mean_value", "stddev_value", "min_value", "max_value"],
    )


def feature_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a ten-bin histogram for each non-empty numeric column, per version."""
    histograms = profiling.numeric_histograms(
        load_rides(spark, sf_dir), NUMERIC_COLUMNS, [VERSION]
    )
    bins = histograms.filter(isnotnull("min_value")).select(
        VERSION,
        "feature",
        "min_value",
        "max_value",
        posexplode("histogram").alias("bin_no", "row_count"),
    )
    return bins.select(
        VERSION, "feature", "bin_no", "min_value", "max_value", "row_count"
    )


def facet_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ride counts and mean duration by distance bin and temperature bin."""
    axes = {"distance_bin": "euclidean", "temperature_bin": "temp_mean"}
    return profiling.facet_grid(
        load_rides(spark, sf_dir), axes, mean_duration=avg(finite(LABEL))
    )


def infer_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each column's type, presence and string domain, per version."""
    schemas = save_schemas(
        spark, load_rides(spark, sf_dir), new_scratch_path(spark, "schemas")
    )
    return schemas.drop("ordinal")


def js_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each numeric column's drift between consecutive versions using Jensen-Shannon divergence."""
    drift = drift_between_versions(load_rides(spark, sf_dir), NUMERIC_COLUMNS).filter(
        isnotnull("baseline")
    )
    flagged = drift.withColumn("drifted", has_drifted(col("divergence")))
    return flagged.withColumnRenamed("baseline", "baseline_dir")


def drift_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag versions for retraining based on duration or distance drift from the previous version."""
    return gate_on_drift(
        spark, load_rides(spark, sf_dir), {LABEL: 0.01, "euclidean": 0.02}
    )


def validate_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each version's violations of the schema inferred from the oldest version's training rides."""
    rides = load_rides(spark, sf_dir)
    schema_path = new_scratch_path(spark, "schemas")
    oldest_version = filter_split(rides, "train").agg(F.min(VERSION)).first()[0]
    save_schemas(spark, rides.filter(col(VERSION) == oldest_version), schema_path)
    return validate_rides(spark, rides, schema_path)
