"""Ranks, positions and running totals that never sort a whole group in one task.

A window over a group runs in a single task. These operators instead split the sort order into ranges,
compute within each range, and add an offset for the preceding ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from modelmill.functions.hashing import seeded_hash
from modelmill.sources.tables import estimate_size_bytes

RANGES_PER_PARTITION = 8
MAX_RANGES = 16_384
MAX_SORTED_IN_ONE_TASK = 100_000
_MAX_MERGED_ROWS = 50_000_000
_MIN_RANGE_BYTES = 2048
_RANK_ERROR = 0.0002


def choose_range_count(df: DataFrame) -> int:
    """Return a range count large enough to fill the session's shuffle partitions evenly."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(RANGES_PER_PARTITION * num_partitions, MAX_RANGES)


def hash_range(hash_value: Column, ranges: int) -> Column:
    """Bucket 64-bit hashes into at least `ranges` equal-width ranges, numbered in hash order."""
    return shiftright(hash_value, 64 - max(1, math.ceil(math.log2(ranges))))


def first_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows sorted by `order`.

    Each task computes a local top N and a single task merges the results. Partitions are coalesced
    first, so the input to that merge is bounded regardless of the number of input partitions.
    """
    if limit > _MAX_MERGED_ROWS // 2:
        raise ValueError(
            f"one task cannot merge the first {limit} rows; number them with `running_totals`"
        )
    num_tasks = min(
        4 * df.sparkSession.sparkContext.defaultParallelism,
        _MAX_MERGED_ROWS // (limit + 1),
    )
    return df.coalesce(max(2, num_tasks)).orderBy(*order).limit(limit)


def top_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    limit: int,
    position_col: str,
    start: int = 1,
) -> DataFrame:
    """Return `first_rows` with a row number, beginning at `start`, in `position_col`."""
    row_number = F.row_number().over(Window.orderBy(*order)) + (start - 1)
    return first_rows(df, order, limit).withColumn(position_col, row_number)


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, ranked from 1.

    Spark pushes the group limit below the shuffle, but only up to a configured threshold. Above it,
    each group is salted and the limit is first applied per salt value.
    """

    def filter_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(*df.columns), lit(choose_range_count(df)))
        df = filter_top_n(df, *groups, salt)
    return filter_top_n(df, *groups)


def _with_range_offsets(
    df: DataFrame, groups: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Add the (group, range) key `_cell` and each column's sum over preceding ranges and over its group."""
    group_window = Window.partitionBy(*groups).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A struct key is null-safe and serves as both the join key and the next window's partition key.
    range_key = struct(*groups, "_range").alias("_cell")
    range_totals_df = df.groupBy(*groups, "_range").agg(
        *[F.sum(name).alias(name) for name in sums]
    )
    offsets_df = range_totals_df.select(
        range_key,
        *[
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"_earlier_{name}")
            for name in sums
        ],
        *[F.sum(name).over(full_window).alias(f"total_{name}") for name in sums],
    )
    return df.select("*", range_key).join(offsets_df.hint("shuffle_hash"), "_cell")


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    ranges: Column,
    sums: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<name>` and the group total `total_<name>`.

    `ranges` must be non-decreasing along `order`; each sort covers only one range of one group.
    """
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _with_range_offsets(df.withColumn("_range", ranges), groups, sums).select(
        *df.columns,
        *[
            (col(f"_earlier_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in sums
        ],
        *[f"total_{name}" for name in sums],
    )


def with_shuffled_positions(
    df: DataFrame, key_col: str, groups: Sequence[str] = (), seed: int | str = 0
) -> DataFrame:
    """Add `group_size` and a consecutive, 0-based `position` in a seeded random order per group."""
    return with_positions_by_hash(
        df, key_col, seeded_hash(*groups, key_col, seed=seed), groups
    )


def with_positions_by_hash(
    df: DataFrame, key_col: str, row_hash: Column, groups: Sequence[str] = ()
) -> DataFrame:
    """Add the same columns as `with_shuffled_positions`, ordering by the given 64-bit hash."""
    counted_df = df.withColumn("rows", lit(1))
    totals_df = running_totals(
        counted_df,
        groups,
        [row_hash, key_col],
        hash_range(row_hash, choose_range_count(df)),
        ["rows"],
    )
    return totals_df.select(
        *df.columns,
        (col("running_rows") - 1).alias("position"),
        col("total_rows").alias("group_size"),
    )


def with_quantile_range(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Bucket a column of finite values into ascending ranges of approximately equal frequency."""
    num_ranges = min(
        choose_range_count(df),
        RANGES_PER_PARTITION + estimate_size_bytes(df) // _MIN_RANGE_BYTES,
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = sorted(
        set(df.approxQuantile(value_col, probabilities, 1 / num_ranges))
    ) or [0.0]
    splits = [-math.inf, *boundaries, math.inf]
    return Bucketizer(
        splits=splits, inputCol=value_col, outputCol=output_col
    ).transform(df)


def value_at_position(
    df: DataFrame,
    value_col: str,
    position: int,
    count: int,
    sort_limit: int = MAX_SORTED_IN_ONE_TASK,
) -> float:
    """Return the exact value at a 1-based position among the `count` non-null values, sorted ascending.

    Approximate quantiles bound the result and exact counts give the ranks of those bounds, leaving
    about 0.1% of the rows for the next iteration. No rows are shuffled, and ties add no cost.
    """
    value = col(value_col)
    candidates_df = df.select(value_col).filter(value.isNotNull())
    margin = 2.5 * _RANK_ERROR
    while position > sort_limit:
        probabilities = [
            max(0.0, position / count - margin),
            min(1.0, position / count + margin),
        ]
        low, high = candidates_df.approxQuantile(value_col, probabilities, _RANK_ERROR)
        predicates = [value < low, value == low, (value > low) & (value < high)]
        predicates += [(value == high) & (value > low), value > high]
        match_counts = candidates_df.agg(*map(count_if, predicates)).first()
        for predicate, match_count, exact_value in zip(
            predicates, match_counts, [None, low, None, high, None]
        ):
            if position <= match_count:
                if exact_value is not None:
                    return exact_value
                candidates_df = candidates_df.filter(predicate)
                count = match_count
                break
            position -= match_count
    return (
        first_rows(candidates_df, [value_col], position)
        .agg(F.max(value_col))
        .first()[0]
    )
