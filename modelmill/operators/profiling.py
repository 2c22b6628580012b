"""Per-column statistics, built from mergeable partial aggregates to avoid skew from hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    collect_list,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from modelmill.functions.columns import column, named
from modelmill.functions.numbers import equal_width_bin, finite
from modelmill.operators.cleaning import value_counts
from modelmill.operators.joins import lookup_join, null_safe_join
from modelmill.operators.ordering import top_per_group
from modelmill.session import run_concurrently
from modelmill.sources.tables import materialize, create_local_table

HISTOGRAM_BINS = 10
TOP_VALUES = 20

_QUANTILE_RANK_ERROR = 0.0004
# 2^14 HyperLogLog registers give a distinct count with about 0.8% relative error.
_DISTINCT_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 1024

# SQL aggregate templates; `{0}` is the placeholder for a feature's finite values.
RANGE_STATISTICS = {"min_value": "min({0})", "max_value": "max({0})"}
NUMERIC_STATISTICS = {
    "row_count": "count(*)",
    "missing_count": "count(*) - count({0})",
    "zero_count": "count_if({0} = 0)",
    "mean_value": "try_divide(sum({0}), count({0}))",
    "stddev_value": "stddev_pop({0})",
    **RANGE_STATISTICS,
}


def numeric_profile(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    statistics: Mapping[str, str] = NUMERIC_STATISTICS,
) -> DataFrame:
    """Compute `statistics` per group and feature: by default counts, mean, population stddev and range.

    Null, NaN and infinite values count as missing and are excluded from the value statistics. Features
    are aggregated in wide format, and only the result is unpivoted to one row per feature.
    """
    values = {
        f"_value_{i}": finite(column(name).cast("double"))
        for i, name in enumerate(features)
    }
    summary_template = ", ".join(f"{sql} AS {name}" for name, sql in statistics.items())
    summaries = array(
        *[expr(f"struct({summary_template.format(value_col)})") for value_col in values]
    )
    return (
        df.select(*by, *named(values))
        .groupBy(*by)
        .agg(when(F.count("*") > 0, summaries).alias("_summaries"))
        .select(*by, posexplode("_summaries").alias("_position", "_summary"))
        .select(
            *by, lit(list(features))[F.col("_position")].alias("feature"), "_summary.*"
        )
    )


def bin_totals(bin_col: str, bins: int) -> Column:
    """Build an aggregate that sums `weight` per bin, including underflow, overflow and empty bins."""
    totals = (
        f"zeroifnull(sum(weight) FILTER (WHERE {bin_col} = {i}))"
        for i in range(-1, bins + 1)
    )
    return expr(f"array({', '.join(totals)})")


def with_bin_counts(
    profile_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    bins: int,
    **ranges: tuple[str, str],
) -> DataFrame:
    """Bin `df` in one pass over several ranges stored per group and feature in the saved `profile_df`.

    Each entry in `ranges` names the profile's lower and upper bound columns and adds a `bin_totals` column.
    """
    # Collect each group's ranges into one row, so an input row is joined once rather than once per feature.
    group_key = struct(lit(0), *by).alias("_group")
    names = lit(list(features))
    bounds = struct(
        array_position(names, F.col("feature")),
        *[col for pair in ranges.values() for col in pair],
    )
    bounds_df = profile_df.groupBy(group_key).agg(
        sort_array(collect_list(bounds)).alias("_ranges")
    )
    values = array(*[finite(column(name).cast("double")) for name in features])
    exploded_df = lookup_join(
        df.select(*by, group_key, values.alias("_values")), bounds_df, ["_group"]
    ).select(*by, "_ranges", posexplode("_values").alias("_position", "_value"))
    feature_bounds = F.col("_ranges")[F.col("_position")]
    bin_ids = {
        name: equal_width_bin(
            F.col("_value"), feature_bounds[low], feature_bounds[high], bins
        )
        for name, (low, high) in ranges.items()
    }
    counts_df = (
        exploded_df.groupBy(*by, "_position", *named(bin_ids))
        .agg(F.count("*").alias("weight"))
        .groupBy(*by, names[F.col("_position")].alias("feature"))
        .agg(*[bin_totals(name, bins).alias(name) for name in ranges])
    )
    return null_safe_join(profile_df, counts_df, [*by, "feature"])


def numeric_histograms(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Return `numeric_profile` with an equal-width `histogram` from min to max per group and feature."""
    profile_df = materialize(numeric_profile(df, features, by), "numeric-profile")
    histograms_df = with_bin_counts(
        profile_df, df, features, by, bins, histogram=("min_value", "max_value")
    )
    return histograms_df.withColumn("histogram", F.slice("histogram", 2, bins))


def quantile_profile(
    df: DataFrame, features: Sequence[str], num_buckets: int = 10
) -> DataFrame:
    """Compute each feature's exact min and max and the approximate quantiles between `num_buckets` buckets."""
    values_df = df.select(
        *[finite(column(name).cast("double")).alias(name) for name in features]
    )
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    exact_aggregates = [
        struct(F.count(name), F.min(name), F.max(name)) for name in features
    ]
    exact_stats, quantiles = run_concurrently(
        df.sparkSession,
        [
            values_df.agg(*exact_aggregates).first,
            lambda: values_df.approxQuantile(
                list(features), probabilities, _QUANTILE_RANK_ERROR
            ),
        ],
    )
    records = [
        {
            "feature": name,
            "value_count": count,
            "quantile_no": i,
            "quantile_value": value,
        }
        for name, (count, min_value, max_value), boundaries in zip(
            features, exact_stats, quantiles
        )
        for i, value in enumerate(
            [min_value, *(boundaries or [None] * len(probabilities)), max_value]
        )
    ]
    schema = "feature string, value_count long, quantile_no int, quantile_value double"
    return create_local_table(df.sparkSession, records, schema)


def categorical_profile(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    top_n: int = TOP_VALUES,
) -> DataFrame:
    """Compute exact counts, mean length and `top_values` (most frequent first) per group and feature."""
    keys = [*by, "feature"]
    counts_df = value_counts(df, features, by)
    frequency = F.col("frequency")
    is_not_null = isnotnull("value")
    non_null_count = F.sum(when(is_not_null, frequency))
    totals_df = counts_df.groupBy(*keys).agg(
        F.sum(frequency).alias("row_count"),
        (F.sum(frequency) - zeroifnull(non_null_count)).alias("missing_count"),
        F.count("value").alias("distinct_count"),
        (F.sum(length("value") * frequency) / non_null_count).alias("mean_length"),
    )
    # Rank nulls last instead of filtering them out, so both branches share one scan and shuffle.
    ranked_df = top_per_group(
        counts_df, keys, [~is_not_null, frequency.desc(), "value"], top_n, "rank"
    )
    entry = when(is_not_null, struct("rank", "value", "frequency"))
    top_values_df = ranked_df.groupBy(*keys).agg(
        sort_array(collect_list(entry)).alias("top_values")
    )
    return null_safe_join(totals_df, top_values_df, keys)


def _infer_column_kind(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "numeric"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return "timestamp"
    return data_type.typeName()


def table_overview(df: DataFrame) -> DataFrame:
    """Compute each column's kind, exact missing count and approximate distinct count in one scan."""

    def normalize_column(field: StructField) -> Column:
        value = column(field.name)
        if isinstance(field.dataType, (FloatType, DoubleType)):
            return finite(value)
        is_nested = isinstance(
            field.dataType, (ArrayType, MapType, StructType, VariantType)
        )
        return to_json(value) if is_nested else value

    hashes = [
        when(value.isNotNull(), xxhash64(value))
        for value in map(normalize_column, df.schema)
    ]
    hash_cols = [f"column_{i}" for i in range(len(hashes))]
    summaries = [
        struct(
            lit(field.name).alias("column_name"),
            lit(_infer_column_kind(field.dataType)).alias("kind"),
            (F.count("merge_group") - F.count(name)).alias("missing"),
            hll_sketch_agg(name, _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        for name, field in zip(hash_cols, df.schema)
    ]
    # Merge sketches in two stages, so no single task receives a sketch from every partition.
    merge_group = (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group")
    # An all-null placeholder row, excluded from all counts, ensures an empty table still lists its columns.
    placeholder_df = create_local_table(df.sparkSession, [{}], "merge_group int")
    return (
        df.select(merge_group, *named(dict(zip(hash_cols, hashes))))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("merge_group")
        .agg(F.count("merge_group").alias("rows"), array(*summaries).alias("summaries"))
        .select("rows", inline("summaries"))
        .groupBy("column_name", "kind")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("missing").alias("missing_count"),
            try_divide(F.sum("missing"), F.sum("rows")).alias("missing_share"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def facet_grid(
    df: DataFrame,
    axes: Mapping[str, str],
    bins: int = HISTOGRAM_BINS,
    **measures: Column,
) -> DataFrame:
    """Compute row counts and named measures on a grid of binned features; missing values go to bin -1.

    `axes` maps the name of each bin column to its feature.
    """
    values = [finite(feature) for feature in axes.values()]
    ranges = df.agg(*[array(F.min(value), F.max(value)) for value in values]).first()
    bin_cols = [
        coalesce(equal_width_bin(value, lit(low), lit(high), bins), lit(-1)).alias(name)
        for name, value, (low, high) in zip(axes, values, ranges)
    ]
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return df.groupBy(*bin_cols).agg(F.count("*").alias("row_count"), *aggregates)
