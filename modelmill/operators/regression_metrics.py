"""Error metrics for regression models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    least,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from modelmill.functions.columns import as_column


def regression_metrics(
    predicted: Column | str, actual: Column | str
) -> dict[str, Column]:
    """Return aggregate expressions by metric name. Predictions and labels must be finite.

    `r_squared` is null for a constant label. `mape` is a percentage and skips zero labels. `rmsle`
    is null if any value is negative.
    """
    predicted = as_column(predicted)
    actual = as_column(actual)
    error = predicted - actual
    log_error = log1p(predicted) - log1p(actual)
    mse = avg(error * error)
    has_label_variance = F.min(actual) < F.max(actual)
    all_non_negative = F.min(least(predicted, actual)) >= 0
    return {
        "example_count": count("*"),
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r_squared": when(has_label_variance, 1 - try_divide(mse, var_pop(actual))),
        "mape": 100 * avg(try_divide(F.abs(error), F.abs(actual))),
        "rmsle": when(all_non_negative, sqrt(avg(log_error * log_error))),
    }
