"""Expressions over a training run's metric history, an array with one value per epoch."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    lit,
    struct,
    try_element_at,
    when,
)

from modelmill.functions.numbers import finite, is_finite

DEFAULT_PATIENCE = 5


def last_value(history: Column | str) -> Column:
    """Return the final epoch's value, or null if it is missing or not finite."""
    return finite(try_element_at(history, lit(-1)))


def lowest_value(history: Column | str) -> Column:
    """Return the minimum finite value, or null if there is none."""
    return array_min(F.filter(history, is_finite))


def early_stopping(losses: Column | str, patience: int = DEFAULT_PATIENCE) -> Column:
    """Simulate early stopping after `patience` consecutive epochs without a lower finite loss.

    Return a struct of `stop_epoch`, `stopped_early`, `best_epoch` and `best_loss`. The last two only
    consider epochs up to the stop and are null if no loss was finite. Epochs are zero-based.
    """

    def build_state(
        epoch: Column, stopped: Column, best_epoch: Column, best_loss: Column
    ) -> Column:
        return struct(
            epoch.alias("stop_epoch"),
            stopped.alias("stopped_early"),
            best_epoch.cast("int").alias("best_epoch"),
            best_loss.cast("double").alias("best_loss"),
        )

    def update_state(state: Column, loss: Column) -> Column:
        epoch = state["stop_epoch"] + 1
        improved = is_finite(loss) & (
            loss < coalesce(state["best_loss"], lit(math.inf))
        )
        should_stop = epoch - coalesce(state["best_epoch"], lit(-1)) >= patience
        return (
            when(state["stopped_early"], state)
            .when(improved, build_state(epoch, lit(False), epoch, loss))
            .otherwise(
                build_state(epoch, should_stop, state["best_epoch"], state["best_loss"])
            )
        )

    return aggregate(
        losses, build_state(lit(-1), lit(False), lit(None), lit(None)), update_state
    )
