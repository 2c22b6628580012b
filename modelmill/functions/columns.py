"""Helpers for naming columns and sharing intermediate values between expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, transform


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expression.alias(name) for name, expression in columns.items()]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that a downstream filter reuses them instead of recomputing them.

    Predicate pushdown through a projection inlines the projected expressions once per reference.
    Filters on generator output are not pushed down, so the columns come from a one-row generator.
    """
    return df.select("*", inline(array(struct(*named(columns)))))
