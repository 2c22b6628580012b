"""Compare per-slice metrics across models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    row_number,
    zeroifnull,
)

from modelmill.operators.gates import lower_is_better
from modelmill.operators.joins import null_safe_join


def compare_models(
    results: Mapping[str, DataFrame], keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Full outer join two models' metrics by slice and compute their deltas.

    `results` maps a column suffix to each of the two metric tables. A delta is the second
    model's value minus the first's. A model with no examples in a slice has count 0 and null metrics.
    """
    first, second = results

    def select_with_suffix(suffix: str) -> DataFrame:
        renamed = [col(name).alias(f"{name}_{suffix}") for name in metrics]
        count = col("example_count").alias(f"count_{suffix}")
        return results[suffix].select(*keys, count, *renamed)

    columns = [
        zeroifnull(f"count_{suffix}").alias(f"count_{suffix}") for suffix in results
    ]
    for name in metrics:
        before = col(f"{name}_{first}")
        after = col(f"{name}_{second}")
        columns += [before, after, (after - before).alias(f"{name}_delta")]
    return null_safe_join(
        select_with_suffix(first), select_with_suffix(second), keys, "full"
    ).select(*keys, *columns)


def rank_models(
    results: Sequence[DataFrame], keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Union the models' metric tables and add `<metric>_change` and `<metric>_rank` columns.

    Changes are relative to the same slice in the previous table, or null if it lacks the slice. Ranks
    start at 1 within a slice: error metrics ascending, others descending, nulls last and ties broken by
    table order. Each slice has one row per model, so window partitions stay small.
    """
    indexed = [
        result.withColumn("_model_no", lit(i)) for i, result in enumerate(results)
    ]
    slice_window = Window.partitionBy(*keys)
    previous_window = slice_window.orderBy("_model_no").rangeBetween(-1, -1)
    new_columns = {}
    for name in metrics:
        sort_order = (
            asc_nulls_last(name) if lower_is_better(name) else desc_nulls_last(name)
        )
        new_columns[f"{name}_change"] = col(name) - F.first(name).over(previous_window)
        new_columns[f"{name}_rank"] = row_number().over(
            slice_window.orderBy(sort_order, "_model_no")
        )
    return (
        reduce(DataFrame.unionByName, indexed)
        .withColumns(new_columns)
        .drop("_model_no")
    )
