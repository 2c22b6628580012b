"""Measure drift between datasets with the base-2 Jensen-Shannon divergence (Lin, 1991).

The divergence is 0 for identical distributions and 1 for disjoint ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    log2,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from modelmill.functions.numbers import equal_width_bin
from modelmill.functions.predictions import array_sum
from modelmill.operators.cleaning import value_counts
from modelmill.operators.joins import lookup_join
from modelmill.operators.profiling import (
    HISTOGRAM_BINS,
    RANGE_STATISTICS,
    bin_totals,
    numeric_profile,
    with_bin_counts,
)
from modelmill.sources.tables import materialize

DRIFT_THRESHOLD = 0.01


def has_drifted(
    divergence: Column, threshold: Column | float = DRIFT_THRESHOLD
) -> Column:
    """Return whether the divergence is at or above the threshold; a null divergence yields false."""
    return coalesce(divergence >= threshold, lit(False))


def _divergence_term(p: Column, q: Column) -> Column:
    """Compute the divergence term for one bin or value from its probability in each distribution."""
    mixture = (p + q) / 2
    kl_terms = [
        when(prob > 0, prob * log2(prob / mixture)).when(prob == 0, 0.0)
        for prob in (p, q)
    ]
    return (kl_terms[0] + kl_terms[1]) / 2


def _clamp_divergence(divergence: Column) -> Column:
    """Clamp to [0, 1], since rounding error can push the summed terms slightly out of range."""
    return when(divergence < 0, 0.0).when(divergence > 1, 1.0).otherwise(divergence)


def drift_from_histogram(
    counts: DataFrame, group: str, low: float, high: float, histogram: Sequence[int]
) -> dict[str, float]:
    """Compute each group's divergence from a saved histogram over [low, high], as in `numeric_drift`.

    `counts` holds each group's finite values in `value` and their row counts in `weight`.
    """
    bins = len(histogram)
    bin_index = equal_width_bin(col("value"), lit(low), lit(high), bins)
    histogram_pairs = defaultdict(
        lambda: np.array([[0, *histogram, 0], [0] * (bins + 2)])
    )
    for name, index, weight in counts.groupBy(group, bin_index).sum("weight").collect():
        histogram_pairs[name][1, index + 1] = weight

    def compute_divergence(pair: np.ndarray) -> float:
        probs = pair / pair.sum(axis=1, keepdims=True)
        ratios = np.divide(
            probs, probs.mean(axis=0), out=np.ones_like(probs), where=probs > 0
        )
        return float(np.clip((probs * np.log2(ratios)).sum() / 2, 0, 1))

    return {name: compute_divergence(pair) for name, pair in histogram_pairs.items()}


def numeric_drift(
    values: DataFrame,
    comparisons: DataFrame,
    keys: Sequence[str],
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compare new values with saved baseline histograms, without reading the baseline data.

    `values` has the `keys`, a finite or null `value` and its row count as `weight`. Each row of
    `comparisons` names a `baseline` for the values matching its `keys`, with that baseline's
    `min_value`, `max_value` and `histogram`. New values are counted in the baseline's bins plus underflow
    and overflow bins. The result has one row per comparison, with `baseline_count`, `new_count`
    and a `divergence` that is null if either count is zero.
    """
    comparison_keys = [*keys, "baseline"]
    # An empty baseline has no range; any placeholder range works for counting the new values.
    ranges = comparisons.select(*comparison_keys, "min_value", "max_value").fillna(0.0)
    bin_index = equal_width_bin(col("value"), col("min_value"), col("max_value"), bins)
    binned = lookup_join(values, ranges, keys).withColumn("bin_no", bin_index)
    new_counts = binned.groupBy(*comparison_keys).agg(
        bin_totals("bin_no", bins).alias("new")
    )
    empty_bin = array(lit(0))
    paired = comparisons.join(new_counts, comparison_keys, "left").withColumn(
        "old", concat(empty_bin, "histogram", empty_bin)
    )
    return _compare_counts(paired, comparison_keys)


def successive_drift(
    df: DataFrame, features: Sequence[str], period: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute `numeric_drift` per feature and period, using the previous period as the `baseline`.

    One pass finds the ranges. A second bins each period by both its own range and its baseline's, and
    these materialized counts are compared. The first period has a null `baseline` and divergence.
    """
    period_window = Window.partitionBy("feature").orderBy(period)
    previous_range = {
        f"earlier_{stat}": zeroifnull(lag(stat).over(period_window))
        for stat in RANGE_STATISTICS
    }
    ranges = materialize(
        numeric_profile(df, features, [period], RANGE_STATISTICS).withColumns(
            previous_range
        ),
        "ranges",
    )
    counts = with_bin_counts(
        ranges,
        df,
        features,
        [period],
        bins,
        own=tuple(RANGE_STATISTICS),
        new=tuple(previous_range),
    )
    paired = materialize(counts, "bin-counts").withColumn(
        "baseline", lag(period).over(period_window)
    )
    paired = paired.withColumn(
        "old", when(isnotnull("baseline"), lag("own").over(period_window))
    )
    return _compare_counts(paired, [period, "feature", "baseline"])


def _compare_counts(counts: DataFrame, comparison_keys: Sequence[str]) -> DataFrame:
    """Compute the totals and divergence of each row's `old` and `new` histograms."""
    totals = counts.select(
        *comparison_keys,
        "old",
        "new",
        array_sum(col("old")).cast("long").alias("baseline_count"),
        zeroifnull(array_sum(col("new"))).cast("long").alias("new_count"),
    )
    terms = zip_with(
        "old",
        "new",
        lambda old, new: _divergence_term(
            try_divide(old, "baseline_count"), try_divide(new, "new_count")
        ),
    )
    divergence = _clamp_divergence(array_sum(terms)).alias("divergence")
    return totals.select(*comparison_keys, "baseline_count", "new_count", divergence)


def categorical_drift(df: DataFrame, features: Sequence[str], period: str) -> DataFrame:
    """Compute the `divergence` per feature and period, using the previous period as the `baseline`.

    All non-null values are included, however rare. The divergence is null if either period has no values.
    """
    counts = materialize(value_counts(df, features, [period]), "value-counts")
    has_value = isnotnull("value")
    period_window = Window.partitionBy("feature").orderBy(period)
    periods = (
        counts.groupBy(period, "feature")
        .agg(F.sum(when(has_value, col("frequency"))).alias("total"))
        .select(
            "*",
            lag(period).over(period_window).alias("baseline"),
            lag("total").over(period_window).alias("baseline_total"),
            lead(period).over(period_window).alias("successor"),
        )
    )

    # Each probability is used twice: as new data in its own period and as the baseline in the next.
    def build_entry(period_col: str, new: Column, old: Column) -> Column:
        return struct(col(period_col).alias(period), new.alias("new"), old.alias("old"))

    prob = col("frequency") / col("total")
    zero = lit(0.0)
    entries = array(
        build_entry(period, prob, zero), build_entry("successor", zero, prob)
    )
    sums = (
        lookup_join(counts.filter(has_value), periods, [period, "feature"])
        .select("feature", "value", inline(entries))
        .groupBy(period, "feature", "value")
        .agg(_divergence_term(F.sum("old"), F.sum("new")).alias("term"))
        .groupBy(period, "feature")
        .agg(F.sum("term").alias("term_sum"))
    )
    is_comparable = isnotnull("total") & isnotnull("baseline_total")
    divergence = when(is_comparable, _clamp_divergence(col("term_sum"))).alias(
        "divergence"
    )
    return (
        periods.filter(isnotnull("baseline"))
        .join(sums, [period, "feature"], "left")
        .select(period, "feature", "baseline", divergence)
    )
