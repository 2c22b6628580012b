"""Convert logits to probabilities, class labels and losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    exp,
    get,
    lit,
    log,
    transform,
)

from modelmill.functions.columns import as_column, bind

DEFAULT_CONFIDENCE = 0.5


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def sigmoid(logit: Column | str) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-as_column(logit)))


def predict_label(
    probability: Column | str, threshold: float = DEFAULT_CONFIDENCE
) -> Column:
    """Return 1 if the probability is at or above the threshold, otherwise 0."""
    return (as_column(probability) >= threshold).cast("int")


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the maximum value, taking the lowest index on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def _shifted_exponentials(logits: Column) -> Column:
    """Exponentiate logits after subtracting their maximum, keeping every result within [0, 1]."""
    return bind(
        array_max(logits),
        lambda max_logit: transform(logits, lambda z: exp(z - max_logit)),
    )


def softmax(logits: Column | str) -> Column:
    """Convert logits to class probabilities that sum to 1."""

    def normalize(weights: Column) -> Column:
        return bind(
            array_sum(weights), lambda total: transform(weights, lambda w: w / total)
        )

    return bind(_shifted_exponentials(as_column(logits)), normalize)


def cross_entropy(logits: Column | str, target: Column | str) -> Column:
    """Return the negative log-probability of the target class; numerically stable for large logits."""
    logits = as_column(logits)
    margin = array_max(logits) - get(logits, as_column(target))
    return log(array_sum(_shifted_exponentials(logits))) + margin
