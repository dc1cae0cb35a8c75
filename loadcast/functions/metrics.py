"""Forecast error metrics as aggregate expressions, computable together in a single pass with partial aggregation."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from loadcast.columns import LABEL, PREDICTION

METRICS = ("rmse", "mae", "mape", "r2")


def relative_error_denominator(actual: Column) -> Column:
    """Return ``max(abs(actual), epsilon)``, so a zero actual gives a very large error instead of an undefined one."""
    return greatest(F.abs(actual), lit(sys.float_info.epsilon))


def mape(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute percentage error as a fraction."""
    return avg(F.abs(actual - predicted) / relative_error_denominator(actual))


def r_squared(
    mean_squared_error: Column, variance: Column, is_constant: Column
) -> Column:
    """Compute the coefficient of determination. Constant actuals score 1 if predicted exactly and 0 otherwise."""
    return when(is_constant, (mean_squared_error == 0).cast("double")).otherwise(
        1 - try_divide(mean_squared_error, variance)
    )


def error_metrics(
    *metric_names: str, actual: str = LABEL, predicted: str = PREDICTION
) -> list[Column]:
    """Build the requested aggregates (``bias`` or any of ``METRICS``) for rows where neither value is missing."""
    actual_col = col(actual)
    error = actual_col - col(predicted)
    mean_squared_error = avg(error * error)
    aggregates = {
        "bias": avg(error),
        "rmse": sqrt(mean_squared_error),
        "mae": avg(F.abs(error)),
        "mape": mape(actual_col, col(predicted)),
        "r2": r_squared(
            mean_squared_error,
            var_pop(actual_col),
            F.min(actual_col) == F.max(actual_col),
        ),
    }
    return [aggregates[name].alias(name) for name in metric_names]
