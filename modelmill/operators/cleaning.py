"""Conform DataFrames to a feature schema and unpivot them to long format for per-feature statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, lit, nullif
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from modelmill.functions.columns import column
from modelmill.functions.numbers import finite, finite_or_zero


def _zero_value(dtype: DataType) -> Column:
    """Return the type's zero value ('', 0 or false), or null if it has none."""
    if isinstance(dtype, StringType):
        return lit("")
    return lit(0 if isinstance(dtype, (NumericType, BooleanType)) else None).cast(dtype)


def falsy_to_null(
    df: DataFrame, features: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the features cast to their declared types, replacing zero, false and '' with null.

    Missing features become all-null columns. The `keep` columns are passed through unchanged.
    """
    typed = df.select(
        *keep,
        *[
            (column(name) if name in df.columns else lit(None)).cast(dtype).alias(name)
            for name, dtype in features.items()
        ],
    )
    zeros = {name: _zero_value(typed.schema[name].dataType) for name in features}
    return typed.withColumns(
        {name: nullif(column(name), zero) for name, zero in zeros.items()}
    )


def fill_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with '' in string columns and zero in numeric columns. NaN is left unchanged."""
    zeros = {name: _zero_value(df.schema[name].dataType) for name in columns}
    return df.withColumns(
        {name: coalesce(column(name), zero) for name, zero in zeros.items()}
    )


def fill_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values with zero."""
    return df.withColumns({name: finite_or_zero(column(name)) for name in columns})


def choose_features(
    candidates: Sequence[str], include: Sequence[str] = (), exclude: Sequence[str] = ()
) -> list[str]:
    """Return the candidates that are in `include` (if non-empty) and not in `exclude`."""
    unknown = sorted({*include, *exclude} - set(candidates))
    if unknown:
        raise ValueError(f"not among the features: {unknown}")
    return [
        name
        for name in candidates
        if name in (include or candidates) and name not in exclude
    ]


def select_features_and_label(
    df: DataFrame, label: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the `label` column as 'label', followed by all other columns not in `exclude`."""
    features = choose_features(
        [name for name in df.columns if name != label], exclude=exclude
    )
    return df.select(column(label).alias("label"), *map(column, features))


def _unpivot_features(
    df: DataFrame, values: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    wide = df.select(*by, *[value.alias(name) for name, value in values.items()])
    return wide.unpivot(list(by), [column(name) for name in values], "feature", "value")


def unpivot_numeric(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to (`feature`, `value`) rows, replacing non-finite values with null."""
    return _unpivot_features(
        df, {name: finite(column(name).cast("double")) for name in features}, by
    )


def unpivot_strings(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to (`feature`, `value`) rows, casting values to strings."""
    return _unpivot_features(
        df, {name: column(name).cast("string") for name in features}, by
    )


def value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `frequency` of each `value` per `feature`, including nulls, in a single scan."""
    values = unpivot_strings(df, features, by)
    return values.groupBy(*by, "feature", "value").agg(count("*").alias("frequency"))
