"""Schema constraint inference and data validation (Breck et al., 2019).

A constraint schema is a table with one row per feature: its `ordinal` in a CSV line, its
`feature_type` (INT, FLOAT or BYTES), whether it is `required`, and optionally `domain_values`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    rint,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StringType

from modelmill.functions.columns import column
from modelmill.functions.delimited import split_quoted
from modelmill.functions.numbers import finite
from modelmill.operators.cleaning import unpivot_numeric, unpivot_strings, value_counts
from modelmill.operators.joins import lookup_join, null_safe_join
from modelmill.operators.ordering import top_per_group
from modelmill.sources.csv_records import parse_field, split_lines
from modelmill.sources.tables import materialize, write_report

MAX_DOMAIN_SIZE = 100
WHOLE_LINE = "*"

FEATURE_TYPES = {"long": "INT", "double": "FLOAT", "string": "BYTES"}
_SPARK_TYPES = {
    feature_type: spark_type for spark_type, feature_type in FEATURE_TYPES.items()
}
_ANOMALY_SCHEMA = "struct<feature: string, anomaly: string>"
_CONSTRAINT_SCHEMA = (
    "ordinal int, feature string, feature_type string, required boolean, "
    "domain_values array<string>"
)


@dataclass(frozen=True)
class Constraint:
    """Expected position, type, nullability and allowed values of a feature."""

    ordinal: int
    feature: str
    feature_type: str
    required: bool = False
    domain_values: Sequence[str] | None = None


def save_constraints(
    spark: SparkSession, constraints: Sequence[Constraint], path: str
) -> None:
    """Write declared constraints in the same format as inferred constraints."""
    write_report(spark, list(map(asdict, constraints)), _CONSTRAINT_SCHEMA, path)


def load_constraints(spark: SparkSession, path: str) -> list[Constraint]:
    """Load a single declared or inferred constraint schema, sorted by ordinal."""
    rows = (
        spark.read.schema(_CONSTRAINT_SCHEMA)
        .parquet(path, recursiveFileLookup=True)
        .collect()
    )
    if len({row.feature for row in rows}) < len(rows):
        raise ValueError(f"{path} holds several schemas; name the folder of one")
    return [
        Constraint(**row.asDict()) for row in sorted(rows, key=lambda row: row.ordinal)
    ]


def infer_constraints(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    max_domain_size: int = MAX_DOMAIN_SIZE,
) -> DataFrame:
    """Infer a constraint schema per group, including each feature's `present_fraction`."""
    dtypes = dict(df.dtypes)
    string_cols = [name for name in features if dtypes[name] == "string"]
    numeric_cols = [name for name in features if name not in string_cols]
    dfs = (
        [_infer_numeric_constraints(df, numeric_cols, group_cols)]
        if numeric_cols
        else []
    )
    dfs += (
        [_infer_string_constraints(df, string_cols, group_cols, max_domain_size)]
        if string_cols
        else []
    )
    stats_df = dfs[0] if len(dfs) == 1 else dfs[0].unionByName(dfs[1])
    ordinal = array_position(lit(list(features)), col("feature")) - 1
    return stats_df.select(
        *group_cols,
        ordinal.cast("int").alias("ordinal"),
        "feature",
        "feature_type",
        (col("present") / col("rows")).alias("present_fraction"),
        (col("present") == col("rows")).alias("required"),
        "domain_values",
    )


def _infer_numeric_constraints(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    all_integers = bool_and(col("value") == rint("value"))
    return (
        unpivot_numeric(df, features, group_cols)
        .groupBy(*group_cols, "feature")
        .agg(
            count("*").alias("rows"),
            count("value").alias("present"),
            when(all_integers, "INT").otherwise("FLOAT").alias("feature_type"),
            lit(None).cast("array<string>").alias("domain_values"),
        )
    )


def _infer_string_constraints(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    max_domain_size: int,
) -> DataFrame:
    keys = [*group_cols, "feature"]
    counts_df = materialize(value_counts(df, features, group_cols), "value-counts")
    is_present = isnotnull("value")
    totals_df = counts_df.groupBy(*keys).agg(
        F.sum("frequency").alias("rows"),
        F.sum(when(is_present, col("frequency")).otherwise(0)).alias("present"),
        count("value").alias("distinct"),
    )
    domains_df = (
        top_per_group(
            counts_df.filter(is_present), keys, ["value"], max_domain_size, "rank"
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list("value")).alias("values"))
    )
    return null_safe_join(totals_df, domains_df, keys, "left").select(
        *keys,
        "rows",
        "present",
        lit("BYTES").alias("feature_type"),
        when(col("distinct") <= max_domain_size, col("values")).alias("domain_values"),
    )


def _anomaly_struct(feature: Column | str, anomaly: str) -> Column:
    name = lit(feature) if isinstance(feature, str) else feature
    return struct(name.alias("feature"), lit(anomaly).alias("anomaly"))


def _count_anomalies(
    df: DataFrame,
    anomalies: Column,
    group_cols: Sequence[str] = ("file_path",),
    unit: str = "line",
) -> DataFrame:
    anomalies_df = df.select(*group_cols, explode(anomalies).alias("found")).filter(
        isnotnull("found")
    )
    return (
        anomalies_df.select(*group_cols, "found.*")
        .groupBy(*group_cols, "feature", "anomaly")
        .agg(count("*").alias(f"{unit}_count"))
    )


def find_table_anomalies(
    df: DataFrame, constraints: Sequence[Constraint], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the rows of a typed table that violate each constraint, per group and feature.

    Value-level anomalies are 'missing', 'wrong_type' and 'out_of_domain'. Schema-level anomalies
    ('new_column', 'absent_column' and 'retyped_column') are counted for every row.
    """
    expected_cols = [rule.feature for rule in constraints]
    checks = [
        _anomaly_struct(name, "new_column")
        for name in df.columns
        if name not in [*expected_cols, *group_cols]
    ]
    for rule in constraints:
        name, is_string = rule.feature, rule.feature_type == "BYTES"
        if name not in df.columns:
            checks.append(_anomaly_struct(name, "absent_column"))
        elif not isinstance(
            df.schema[name].dataType, StringType if is_string else NumericType
        ):
            checks.append(_anomaly_struct(name, "retyped_column"))
        else:
            value = column(name) if is_string else finite(column(name))
            if rule.required:
                checks.append(when(value.isNull(), _anomaly_struct(name, "missing")))
            if rule.feature_type == "INT":
                checks.append(
                    when(value != rint(value), _anomaly_struct(name, "wrong_type"))
                )
            if rule.domain_values is not None:
                is_out_of_domain = ~value.isin(*rule.domain_values)
                checks.append(
                    when(is_out_of_domain, _anomaly_struct(name, "out_of_domain"))
                )
    return _count_anomalies(
        df, array(*checks).cast(f"array<{_ANOMALY_SCHEMA}>"), group_cols, "row"
    )


def find_record_anomalies(
    records_df: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Count the CSV lines that violate each constraint, per file and feature.

    A line that cannot be split into the schema's fields is reported only as 'field_count'. In all
    other lines, each field is checked for 'missing', 'wrong_type' and 'out_of_domain'.
    """
    fields = col("fields")
    checks = [when(fields.isNull(), _anomaly_struct(WHOLE_LINE, "field_count"))]
    for rule in constraints:
        raw_value = fields[rule.ordinal]
        spark_type = _SPARK_TYPES[rule.feature_type]
        if rule.required:
            checks.append(
                when(raw_value == "", _anomaly_struct(rule.feature, "missing"))
            )
        if spark_type != "string":
            is_invalid = (raw_value != "") & parse_field(raw_value, spark_type).isNull()
            checks.append(when(is_invalid, _anomaly_struct(rule.feature, "wrong_type")))
        if rule.domain_values is not None:
            is_out_of_domain = ~raw_value.isin("", *rule.domain_values)
            checks.append(
                when(is_out_of_domain, _anomaly_struct(rule.feature, "out_of_domain"))
            )
    return _count_anomalies(split_lines(records_df, len(constraints)), array(*checks))


def find_header_anomalies(
    headers_df: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Report unexpected ('new_column') and missing ('absent_column') columns in each file's header."""
    expected = lit([rule.feature for rule in constraints])
    actual = coalesce(split_quoted(col("line_text")), array())
    added = transform(
        array_except(actual, expected), lambda x: _anomaly_struct(x, "new_column")
    )
    missing = transform(
        array_except(expected, actual), lambda x: _anomaly_struct(x, "absent_column")
    )
    return _count_anomalies(headers_df, concat(added, missing))


def infer_domains(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per distinct non-null `value` of each `feature`, with no domain size limit."""
    return unpivot_strings(df, features).filter(isnotnull("value")).distinct()


def find_out_of_domain_values(
    df: DataFrame, domains_df: DataFrame, features: Sequence[str], batch_col: str
) -> DataFrame:
    """Return each out-of-domain value with its row count and share of the batch's non-null values."""
    non_null_counts_df = value_counts(df, features, [batch_col]).filter(
        isnotnull("value")
    )
    counts_df = materialize(non_null_counts_df, "value-counts")
    totals_df = counts_df.groupBy(batch_col, "feature").agg(
        F.sum("frequency").alias("total")
    )
    out_of_domain_df = counts_df.join(domains_df, ["feature", "value"], "left_anti")
    return lookup_join(
        out_of_domain_df, totals_df, [batch_col, "feature"], key_source=counts_df
    ).select(
        batch_col,
        "feature",
        col("value").alias("feature_value"),
        col("frequency").alias("row_count"),
        (col("frequency") / col("total")).alias("row_share"),
    )
