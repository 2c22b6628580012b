"""Slices: the subsets of examples on which a model is evaluated separately."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, lit, struct, when


@dataclass(frozen=True)
class SliceSpec:
    """Defines one slice per combination of values in `columns`, over rows matching the `fixed` filters."""

    name: str
    columns: Sequence[str] = ()
    fixed: Mapping[str, Any] = field(default_factory=dict)

    @property
    def shown(self) -> list[str]:
        """The key columns that identify a slice of this spec."""
        return [*self.columns, *self.fixed]


OVERALL = SliceSpec("overall")


def slice_keys(specs: Sequence[SliceSpec]) -> list[str]:
    """Return `slice_spec` followed by the distinct key columns of all specs."""
    return ["slice_spec", *dict.fromkeys(name for spec in specs for name in spec.shown)]


def expand_slices(rows: DataFrame, specs: Sequence[SliceSpec]) -> DataFrame:
    """Explode each row into one row per matching spec, with its `slice_keys` in the struct `slice`.

    Key columns that a spec does not use are null; `slice_spec` distinguishes these from nulls in the
    data. All specs share one scan, and partial aggregation reduces the exploded rows before a shuffle.
    """
    key_cols = slice_keys(specs)[1:]

    def build_slice_key(spec: SliceSpec) -> Column:
        matches_spec = lit(True)
        for name, value in spec.fixed.items():
            matches_spec &= col(name).eqNullSafe(value)
        values = [
            when(lit(name in spec.shown), col(name)).alias(name) for name in key_cols
        ]
        return when(matches_spec, struct(lit(spec.name).alias("slice_spec"), *values))

    exploded_df = rows.withColumn("slice", explode(array(*map(build_slice_key, specs))))
    return exploded_df.filter(isnotnull("slice"))


def slice_columns(specs: Sequence[SliceSpec]) -> list[Column]:
    """Return the grouping columns for the output of `expand_slices`."""
    return [col("slice")[name].alias(name) for name in slice_keys(specs)]


def aggregate_slices(
    rows: DataFrame,
    specs: Sequence[SliceSpec],
    by: Sequence[str] = (),
    **metrics: Column,
) -> DataFrame:
    """Compute `metrics` for every non-empty slice of each group. Metrics read the original input columns."""
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return (
        expand_slices(rows, specs).groupBy(*by, *slice_columns(specs)).agg(*aggregates)
    )
