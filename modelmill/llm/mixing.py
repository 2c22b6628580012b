"""Mix sources to target weights by upsampling or downsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
)

from modelmill.functions.hashing import uniform
from modelmill.llm.corpus import save_step, unique_column_name, words
from modelmill.operators.joins import lookup_join
from modelmill.operators.ordering import running_totals
from modelmill.sources.tables import create_local_table, spread

Weights = Mapping[str | None, float] | Sequence[float]

# `monotonically_increasing_id` stores the row number in this many low bits and the partition id above them.
_ROW_NUMBER_BITS = 33


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: float = 2.0,
    size: Column | None = None,
    seed: int | str = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a weighted mix of sources.

    The budget is `budget_share` times the total size and is allocated to sources by weight. `weights`
    is either a mapping from `source` to weight (unlisted sources get 0) or a sequence assigned
    round-robin to sources in code point order, nulls last. Each target is capped at `max_repeats`
    times the source size, and the excess is redistributed by weight. A source's sampling rate is its
    target divided by its size. Each document gets floor(rate) copies, plus one more with probability
    equal to the fractional part, determined by a hash of its id and text.

    Adds `size` (word count by default), `source_size`, `target`, `copies` and `taken` (size times copies).

    Null text has size 0, a source of size 0 gets no copies, and null is treated as a regular source.
    Duplicate rows are all counted and get the same number of copies. Rows with null ids are sampled
    by their text. Existing columns with the output names are overwritten.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget_share, max_repeats) < 0:
        raise ValueError(
            "give at least one weight, and no negative weight, share or number of repeats"
        )
    size = F.size(words()) if size is None else coalesce(size, lit(0))
    sized_docs = spread(docs).withColumn("size", size.cast("long"))
    sources = sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_target_sizes(
        save_step(_with_source_weights(sources, weights), "sources"),
        budget_share,
        max_repeats,
    )

    # Wrap the join key in a struct to make the join null-safe.
    join_key = unique_column_name(docs, "source")
    keyed_docs = sized_docs.drop("source_size", "target").withColumn(
        join_key, struct("source")
    )
    lookup = targets.select(struct("source").alias(join_key), "source_size", "target")
    joined = lookup_join(keyed_docs, lookup, [join_key]).drop(join_key)
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    has_extra_copy = uniform(
        "doc_id", "text", seed=f"mix-{seed}"
    ) < sampling_rate - floor(sampling_rate)
    mix_plan = joined.withColumn(
        "copies", floor(sampling_rate) + has_extra_copy.cast("long")
    )
    return mix_plan.withColumn("taken", col("size") * col("copies"))


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode each row from `plan_mix` into `copies` rows, with a zero-based index in `copy`."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mix_plan.withColumn("copy", explode(copy_indices))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [
            {"named": source, "weight": weight} for source, weight in weights.items()
        ]
        lookup = create_local_table(
            sources.sparkSession, weight_rows, "named string, weight double"
        )
        return sources.join(
            lookup, col("source").eqNullSafe(col("named")), "left"
        ).fillna(0, "weight")
    ordered = sources.orderBy(asc_nulls_last("source"))
    indexed = save_step(
        ordered.withColumns({"order": monotonically_increasing_id(), "one": lit(1)}),
        "sources",
    )
    ranked = running_totals(
        indexed, [], ["order"], shiftright("order", _ROW_NUMBER_BITS), ["one"]
    )
    weight_cycle = lit([float(weight) for weight in weights])
    return ranked.select(
        "source",
        "source_size",
        weight_cycle[(col("running_one") - 1) % len(weights)].alias("weight"),
    )


def _with_target_sizes(
    sources: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Add each source's `target` size using water-filling.

    The allocation per unit of weight increases until the budget is exhausted or every source is capped.
    """
    weight = col("weight")
    max_size = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = weight * level >= max_size
        remaining_budget = float(budget_share) * F.sum("source_size") - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, max_size))
        level = next_level
