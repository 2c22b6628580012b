"""Feature attribution: each feature's signed contribution to a prediction, relative to a baseline."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bit_count,
    col,
    desc,
    explode,
    getbit,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from modelmill.functions.columns import column, evaluate_once, named
from modelmill.functions.hashing import seeded_hash
from modelmill.functions.numbers import finite
from modelmill.functions.tensors import BatchFunction, to_list_array, to_matrix
from modelmill.operators.cleaning import value_counts
from modelmill.operators.ordering import top_per_group, top_rows

# Exact Shapley values require scoring each row once per feature subset.
MAX_EXACT_FEATURES = 16

# Approximate number of encoded values, across all row variants, that a task scores at once.
_CODES_PER_SLICE = 2**14


class CodedModel(NamedTuple):
    """A model split into a numeric feature encoder and a predictor over the encoded features.

    `encode` replaces each feature column with its encoding, independently of other features. `load` runs
    once per task and returns a function that predicts from an encoded matrix with columns in baseline order.
    """

    encode: Callable[[DataFrame], DataFrame]
    load: Callable[[], BatchFunction]


def _unpivot_contributions(
    df: DataFrame, keys: Sequence[str], contributions: Mapping[str, Column]
) -> DataFrame:
    entries = [
        struct(lit(name).alias("feature"), value.alias("attribution"))
        for name, value in contributions.items()
    ]
    return df.select(*keys, inline(array(*entries)), "predicted", "baseline_prediction")


def compute_baseline(
    df: DataFrame, features: Sequence[str]
) -> dict[str, float | str | None]:
    """Return the mean of finite values per numeric feature and the mode (smallest on ties) per string feature."""
    string_cols = [name for name in features if dict(df.dtypes)[name] == "string"]
    numeric_cols = [name for name in features if name not in string_cols]
    baseline = dict.fromkeys(features)
    if numeric_cols:
        baseline.update(
            zip(
                numeric_cols,
                df.agg(*[avg(finite(column(name))) for name in numeric_cols]).first(),
            )
        )
    if string_cols:
        counts = value_counts(df, string_cols).dropna(subset="value")
        modes = top_per_group(
            counts, ["feature"], [desc("frequency"), "value"], 1, "rank"
        )
        baseline.update(map(tuple, modes.select("feature", "value").collect()))
    return baseline


def additive_attributions(
    df: DataFrame,
    key: str,
    contributions: Mapping[str, Column],
    baseline_prediction: float,
) -> DataFrame:
    """Return one attribution row per key and feature for an additive model."""
    baseline = lit(baseline_prediction)
    predictions = {
        "predicted": sum(contributions.values(), baseline),
        "baseline_prediction": baseline,
    }
    return _unpivot_contributions(df.withColumns(predictions), [key], contributions)


def global_importance(
    df: DataFrame, contributions: Mapping[str, Column], top: int
) -> DataFrame:
    """Return the `top` features by mean absolute contribution, breaking ties by name descending."""
    means = df.agg(
        *[avg(F.abs(value)).alias(name) for name, value in contributions.items()]
    )
    importances = means.unpivot(
        [], list(contributions), "feature", "importance"
    ).dropna()
    return top_rows(
        importances, [desc("importance"), desc("feature")], top, "importance_rank"
    )


def _enumerate_coalitions(
    df: DataFrame, n_features: int
) -> tuple[DataFrame, list[Column], list[Column]]:
    """Return the rows exploded by coalition, plus each feature's membership flag and coalition weight."""
    if n_features > MAX_EXACT_FEATURES:
        raise ValueError(
            f"exact values take up to {MAX_EXACT_FEATURES} features; give a number of orders"
        )
    variants = df.withColumn(
        "_members", explode(sequence(lit(0), lit(2**n_features - 1)))
    )
    weight_by_size = lit(
        [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
        ]
    )
    bits = [getbit("_members", lit(i)) for i in range(n_features)]
    weights = [
        (2 * bit - 1) * weight_by_size[bit_count("_members") - bit] for bit in bits
    ]
    return (
        variants.withColumn("_size", bit_count("_members")),
        [bit == 1 for bit in bits],
        weights,
    )


def _with_permutations(
    df: DataFrame, keys: Sequence[str], n_features: int, orders: int, seed: int
) -> DataFrame:
    """Explode each row into `orders` rows, each with its own random feature permutation in `_ranks`."""
    draws = [
        struct(seeded_hash(*keys, "_order", lit(i), seed=seed), lit(i).alias("no"))
        for i in range(n_features)
    ]
    exploded = df.withColumn("_order", explode(sequence(lit(1), lit(orders))))
    return evaluate_once(exploded, {"_ranks": sort_array(array(*draws))["no"]})


def _sample_coalitions(
    df: DataFrame, keys: Sequence[str], n_features: int, orders: int, seed: int
) -> tuple[DataFrame, list[Column], list[Column]]:
    """Like `_enumerate_coalitions`, but use the prefixes of each row's random permutations and their complements."""
    ranked = _with_permutations(df, keys, n_features, orders, seed)
    # Over one cycle, features enter the coalition in permutation order, then leave in the same order.
    step, n_steps = col("_step"), 2 * n_features
    variants = ranked.withColumn("_step", explode(sequence(lit(0), lit(n_steps - 1))))
    entry_offsets = [
        pmod(step - col("_ranks")[i] - 1, lit(n_steps)) for i in range(n_features)
    ]
    signs = [
        (i == 0) + (i == n_features - 1) - (i == n_features) - (i == n_steps - 1)
        for i in range(n_steps)
    ]
    weights = lit([sign / (2 * orders) for sign in signs])
    with_size = variants.withColumn("_size", least(step, n_steps - step))
    return (
        with_size,
        [offset < n_features for offset in entry_offsets],
        [weights[offset] for offset in entry_offsets],
    )


def _compute_marginal_contributions(
    predict: BatchFunction,
    codes: np.ndarray,
    ranks: np.ndarray,
    baseline_codes: np.ndarray,
) -> np.ndarray:
    """Return each row's summed forward and reverse marginal contributions, prediction and baseline prediction."""
    n_features = codes.shape[1]
    steps = np.arange(2 * n_features)[:, None]
    entry_steps = ranks[:, None, :]
    variants = np.where(
        (entry_steps < steps) & (entry_steps >= steps - n_features),
        codes[:, None, :],
        baseline_codes,
    )
    predicted = predict(variants.reshape(-1, n_features)).reshape(len(codes), -1)
    deltas = np.roll(predicted, -1, axis=1) - predicted
    contributions = np.take_along_axis(
        deltas[:, :n_features] - deltas[:, n_features:], ranks, axis=1
    )
    return np.column_stack([contributions, predicted[:, n_features], predicted[:, 0]])


def _estimate_coded_attributions(
    df: DataFrame,
    keys: Sequence[str],
    model: CodedModel,
    baseline: Mapping[str, object],
    orders: int,
    seed: int,
) -> DataFrame:
    """Estimate Shapley values per key, encoding each row once and building its variants as a task-local matrix."""
    typed = df.withColumns(
        {
            name: when(lit(True), column(name)).otherwise(baseline[name])
            for name in baseline
        }
    )
    baseline_cols = {
        name: lit(value).cast(typed.schema[name].dataType)
        for name, value in baseline.items()
    }
    codes_col = array(*map(column, baseline)).cast("array<double>")
    n_features = len(baseline)
    load = model.load
    baseline_codes = np.array(
        model.encode(df.sparkSession.range(1).select(named(baseline_cols)))
        .select(codes_col)
        .first()[0]
    )
    chunk_size = max(1, _CODES_PER_SLICE // (2 * n_features**2))

    def explain_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        predict = load()
        for batch in batches:
            codes, ranks = map(to_matrix, batch)
            chunks = [
                slice(start, start + chunk_size)
                for start in range(0, len(codes), chunk_size)
            ]
            yield to_list_array(
                np.concatenate(
                    [
                        _compute_marginal_contributions(
                            predict, codes[chunk], ranks[chunk], baseline_codes
                        )
                        for chunk in chunks
                    ]
                )
            )

    ranked = _with_permutations(model.encode(typed), keys, n_features, orders, seed)
    udf_result = col("_walked")
    return (
        ranked.select(
            *keys,
            arrow_udf(explain_batches, "array<double>")(codes_col, "_ranks").alias(
                "_walked"
            ),
        )
        .groupBy(*keys)
        .agg(
            *[
                (F.sum(udf_result[i]) / (2 * orders)).alias(name)
                for i, name in enumerate(baseline)
            ],
            F.max(udf_result[n_features]).alias("predicted"),
            F.max(udf_result[n_features + 1]).alias("baseline_prediction"),
        )
    )


def shapley_attributions(
    df: DataFrame,
    keys: Sequence[str],
    score: Callable[[DataFrame], DataFrame],
    baseline: Mapping[str, object],
    orders: int | None = None,
    seed: int = 0,
    coded: CodedModel | None = None,
) -> DataFrame:
    """Compute Shapley values for a black-box model (Strumbelj and Kononenko, 2014).

    `score` takes a DataFrame with the baseline's features and adds `predicted`. Each row is scored once
    per coalition, with the other features set to their baseline values. A row's variants stay in the same
    task and are aggregated before the shuffle.

    Without `orders` the values are exact. Otherwise they are unbiased estimates from that many feature
    permutations and their reverses. Permutations are seeded by each row's keys, so errors average out over
    rows. In both cases a row's values sum to its prediction minus the baseline prediction.

    Pass the same model as a `CodedModel` in `coded` to get the same estimates at a much lower cost.
    """
    if orders is not None and orders < 1:
        raise ValueError(f"estimates need at least one order, not {orders}")
    n_features = len(baseline)
    projected = df.select(*keys, *map(column, baseline))
    if orders and coded:
        totals = _estimate_coded_attributions(
            projected, keys, coded, baseline, orders, seed
        )
        return _unpivot_contributions(
            totals, keys, {name: column(name) for name in baseline}
        )
    variants, member_flags, weights = (
        _sample_coalitions(projected, keys, n_features, orders, seed)
        if orders
        else _enumerate_coalitions(projected, n_features)
    )
    features = {
        name: when(is_member, column(name)).otherwise(baseline_value)
        for (name, baseline_value), is_member in zip(baseline.items(), member_flags)
    }

    def get_prediction(coalition_size: int) -> Column:
        return F.max(when(col("_size") == coalition_size, col("predicted")))

    totals = (
        score(variants.withColumns(features))
        .groupBy(*keys)
        .agg(
            *[
                F.sum(weight * col("predicted")).alias(name)
                for name, weight in zip(baseline, weights)
            ],
            get_prediction(n_features).alias("predicted"),
            get_prediction(0).alias("baseline_prediction"),
        )
    )
    return _unpivot_contributions(
        totals, keys, {name: column(name) for name in baseline}
    )
