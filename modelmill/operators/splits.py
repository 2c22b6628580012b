"""Deterministic splits, shards, shuffles, batches and samples, all independent of input order."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from modelmill.functions.hashing import hash_bucket, seeded_hash
from modelmill.functions.numbers import finite, is_finite
from modelmill.operators.joins import lookup_join
from modelmill.operators.ordering import (
    hash_range,
    choose_range_count,
    running_totals,
    with_shuffled_positions,
    top_rows,
    value_at_position,
)
from modelmill.sources.tables import materialize


def stratified_split(
    df: DataFrame,
    key_col: str,
    label_col: str,
    val_fraction: Fraction = Fraction(1, 5),
    seed: int = 25,
) -> DataFrame:
    """Add `class_count` and a `split` that holds out exactly `val_fraction` of the rows as 'val'.

    The total is rounded up and each class is rounded up or down; null labels form their own class.
    The rows with the lowest hashes in each class are held out. Only the cutoff hash per class is
    computed, so the full rows are neither sorted nor shuffled, regardless of class size.
    """
    row_hash = seeded_hash(key_col, seed=seed)
    hashed_df = df.withColumns(
        {
            "_class": struct(label_col),
            "_draw": struct(row_hash.alias("hash"), key_col),
            "_part": hash_range(row_hash, choose_range_count(df)),
        }
    )
    cutoffs_df = materialize(
        _compute_class_cutoffs(
            hashed_df.select("_class", "_part", "_draw"), val_fraction
        ),
        "cutoffs",
    )
    split = when(col("_draw") <= col("_cutoff"), "val").otherwise("train")
    return lookup_join(hashed_df, cutoffs_df, ["_class"]).select(
        *df.columns, "class_count", split.alias("split")
    )


def _compute_class_cutoffs(hashed_df: DataFrame, val_fraction: Fraction) -> DataFrame:
    """Return each class's size and the (hash, key) of its last holdout row, or null if it has none."""

    def compute_holdout_count(count: Column) -> Column:
        scaled = count * val_fraction.numerator + (val_fraction.denominator - 1)
        return call_function("div", scaled, lit(val_fraction.denominator))

    # Derive the quotas from a single cumulative count across all classes, so the total
    # rounding error stays below one row.
    class_hash = xxhash64("_class")
    range_counts_df = running_totals(
        hashed_df.groupBy("_class", "_part").agg(F.count("*").alias("rows")),
        groups=[],
        order=[class_hash, "_class", "_part"],
        ranges=hash_range(class_hash, choose_range_count(hashed_df)),
        sums=["rows"],
    )
    class_window = Window.partitionBy("_class")
    range_start = col("running_rows") - col("rows")
    class_start = F.min(range_start).over(class_window)
    class_end = F.max("running_rows").over(class_window)
    quota = compute_holdout_count(class_end) - compute_holdout_count(class_start)
    cutoff_ranges_df = range_counts_df.select(
        "_class",
        "_part",
        "rows",
        (class_end - class_start).alias("class_count"),
        quota.alias("quota"),
        (class_start + greatest(quota, lit(1)) - range_start).alias("cut_rank"),
    ).filter(col("cut_rank").between(1, col("rows")))

    rank = row_number().over(Window.partitionBy("_class", "_part").orderBy("_draw"))
    return (
        hashed_df.join(
            materialize(cutoff_ranges_df, "class-quotas"), ["_class", "_part"]
        )
        .withColumn("rank", rank)
        .filter(col("rank") == col("cut_rank"))
        .select(
            "_class",
            "class_count",
            when(col("quota") > 0, col("_draw")).alias("_cutoff"),
        )
    )


def split_at_median_time(df: DataFrame, time_col: str) -> DataFrame:
    """Add `cut_ts`, the exact median of the finite timestamps, and `half`, either 'older' or 'newer'.

    Rows without a finite timestamp are dropped, and ties at the median go to the older half.
    """
    valid_df = df.filter(is_finite(time_col))
    count = valid_df.count()
    median = (
        value_at_position(valid_df, time_col, (count + 1) // 2, count)
        if count
        else None
    )
    cutoff = lit(median).cast(df.schema[time_col].dataType)
    return valid_df.withColumns(
        {
            "cut_ts": cutoff,
            "half": when(col(time_col) <= cutoff, "older").otherwise("newer"),
        }
    )


def split_by_time(
    df: DataFrame, time_col: str, weights: Mapping[str, int]
) -> DataFrame:
    """Add a chronological `split`, using the names and proportions in `weights` from oldest to newest.

    Each cutoff is the exact timestamp at the split's last position, rounded up. Ties at a cutoff go
    to the older split. Rows without a finite timestamp get a null split.
    """
    valid_df, (*earlier_splits, last_split) = df.filter(is_finite(time_col)), weights
    count = valid_df.count()
    split = when(isnull(finite(time_col)), None)
    cumulative_weight = 0
    for name in earlier_splits if count else ():
        cumulative_weight += weights[name]
        position = -(-cumulative_weight * count // sum(weights.values()))
        split = split.when(
            col(time_col) <= value_at_position(valid_df, time_col, position, count),
            name,
        )
    return df.withColumn("split", split.otherwise(last_split))


def shard_split(
    df: DataFrame, key_col: str, shard_counts: Mapping[str, int]
) -> DataFrame:
    """Hash rows evenly across all shards, adding `split` and the `shard` index within that split."""
    bucket = hash_bucket(key_col, buckets=sum(shard_counts.values()), seed="shard")
    split, shard, offset = lit(None), lit(None), 0
    for name, count in shard_counts.items():
        split = when(bucket >= offset, name).otherwise(split)
        shard = when(bucket >= offset, bucket - offset).otherwise(shard)
        offset += count
    return df.withColumns({"split": split, "shard": shard})


def seeded_shuffle(
    df: DataFrame, key_col: str, seed: int = 0, keep_apart: str | None = None
) -> DataFrame:
    """Randomize row order by repartitioning and sorting within partitions on a seeded hash.

    Set `keep_apart` to the output's partition column, so the writer does not add its own sort,
    which would undo the random order.
    """
    row_hash = seeded_hash(key_col, seed=seed)
    partition_cols = [keep_apart] if keep_apart else []
    return df.repartition(row_hash).sortWithinPartitions(*partition_cols, row_hash)


def assign_epoch_batches(
    df: DataFrame,
    key_col: str,
    epochs: int,
    batch_size: int,
    seed: int = 0,
    max_batches: int | None = None,
) -> DataFrame:
    """Replicate rows once per `epoch`, shuffle each epoch independently, and assign rows to batches.

    Adds `row_position`, `batch_no` and `batch_count`. Batches never span epochs. `max_batches`
    keeps only the first batches of each epoch.
    """
    if epochs < 1 or batch_size < 1:
        raise ValueError("epochs and batch_size must be positive")
    exploded_df = df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    batches_df = with_shuffled_positions(exploded_df, key_col, ["epoch"], seed).select(
        "epoch",
        *df.columns,
        col("position").alias("row_position"),
        floor(col("position") / batch_size).alias("batch_no"),
        ceil(col("group_size") / batch_size).alias("batch_count"),
    )
    return (
        batches_df
        if max_batches is None
        else batches_df.filter(col("batch_no") < max_batches)
    )


def random_sample(df: DataFrame, key_col: str, size: int, seed: int = 0) -> DataFrame:
    """Sample without replacement by taking the `size` rows with the lowest hashes, numbered by `draw_no`."""
    return top_rows(df, [seeded_hash(key_col, seed=seed), key_col], size, "draw_no")
