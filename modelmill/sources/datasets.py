"""Named datasets: typed tables that store each column's type, nullability and role as metadata."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, lit, nullif
from pyspark.sql.types import NumericType, TimestampNTZType

from modelmill.functions.columns import column
from modelmill.functions.numbers import finite, parse_number
from modelmill.functions.times import epoch_seconds
from modelmill.sources.tables import create_local_table, write_table

# Maps a column name to a type or a [type, nullable] pair: "category" or ["category", false].
Overrides = Mapping[str, str | Sequence]

NUMERIC = "numeric"
CATEGORY = "category"
TEXT = "text"

_SPEC_SCHEMA = (
    "column_name string, ordinal int, inferred_type string, final_type string, "
    "column_role string, nullable boolean, row_count long, missing_count long, invalid_count long"
)


@dataclass(frozen=True)
class ColumnSpec:
    """Schema metadata and statistics recorded for a column at import time."""

    column_name: str
    ordinal: int
    inferred_type: str
    final_type: str
    column_role: str
    nullable: bool
    row_count: int
    missing_count: int
    invalid_count: int


def dataset_path(root: str, name: str) -> str:
    """Return a dataset's directory, rejecting names that could point outside `root`."""
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
        raise ValueError(f"a name holds only letters, digits, '_' and '-': {name!r}")
    return f"{root}/{name}"


def load_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a dataset by name."""
    return spark.read.parquet(dataset_path(root, name))


def get_column_specs(dataset: DataFrame) -> list[ColumnSpec]:
    """Return the specs stored in an imported dataset's column metadata."""
    return [ColumnSpec(**field.metadata) for field in dataset.schema]


def describe_dataset(dataset: DataFrame) -> DataFrame:
    """Return the stored specs as a DataFrame with one row per column."""
    return create_local_table(
        dataset.sparkSession, list(map(asdict, get_column_specs(dataset))), _SPEC_SCHEMA
    )


def _as_text(name: str) -> Column:
    return nullif(column(name).cast("string"), lit(""))


def _as_number(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, NumericType):
        return finite(column(name))
    if isinstance(dtype, TimestampNTZType):
        return epoch_seconds(column(name))
    return parse_number(column(name).cast("string"))


def _infer_specs(
    df: DataFrame, overrides: Overrides, roles: Mapping[str, str]
) -> list[ColumnSpec]:
    count_exprs = [
        array(
            count(_as_text(name) if dtype == "string" else column(name)),
            count(_as_number(df, name)),
        )
        for name, dtype in df.dtypes
    ]
    row_count, *counts = df.agg(count("*"), *count_exprs).first()
    specs = []
    for ordinal, (name, (value_count, numeric_count)) in enumerate(
        zip(df.columns, counts)
    ):
        inferred_type = NUMERIC if 2 * numeric_count > value_count else TEXT
        override = overrides.get(name, inferred_type)
        final_type, nullable = (
            (override, True) if isinstance(override, str) else override
        )
        missing_count = row_count - value_count
        invalid_count = value_count - numeric_count if final_type == NUMERIC else 0
        if final_type not in (NUMERIC, CATEGORY, TEXT):
            raise ValueError(f"unknown type {final_type!r} for column {name}")
        if not nullable and missing_count + invalid_count:
            raise ValueError(
                f"column {name} may not be null but lacks {missing_count + invalid_count} values"
            )
        role = roles.get(name, "feature")
        specs.append(
            ColumnSpec(
                name,
                ordinal,
                inferred_type,
                final_type,
                role,
                nullable,
                row_count,
                missing_count,
                invalid_count,
            )
        )
    return specs


def import_dataset(
    df: DataFrame, root: str, name: str, overrides: Overrides, roles: Mapping[str, str]
) -> DataFrame:
    """Infer column types, apply the overrides, and save the DataFrame as a named dataset.

    A column is numeric if more than half of its non-empty values are numbers, and text otherwise.
    Values that cannot be cast to the final type are stored as null. `roles` marks columns as 'target',
    'time', 'key' or 'split'; all others are features. The input is scanned twice: to count and to write.
    """
    unknown_columns = sorted({*overrides, *roles} - set(df.columns))
    if unknown_columns:
        raise ValueError(f"no such columns: {unknown_columns}")
    typed_columns = []
    for spec in _infer_specs(df, overrides, roles):
        column_name = spec.column_name
        value = (
            _as_number(df, column_name)
            if spec.final_type == NUMERIC
            else _as_text(column_name)
        )
        typed_columns.append(value.alias(column_name, metadata=asdict(spec)))
    return write_table(df.select(*typed_columns), dataset_path(root, name))
