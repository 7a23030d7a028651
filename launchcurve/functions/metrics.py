"""Accuracy metrics as aggregate expressions. All merge losslessly across partitions and micro-batches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def variance_sql(expr: str) -> str:
    """Return SQL for the population variance: exactly 0 for constant input, where ``var_pop`` may have rounding error."""
    return f"IF(min({expr}) = max({expr}), 0D, var_pop({expr}))"


def accuracy_from_means(
    absolute: str, relative: str, squared: str, variance: str
) -> dict[str, Column]:
    """Compute MAE, MAPE and R2 from the mean absolute, relative and squared errors and the variance of the actuals.

    MAPE is 0 if the relative error is undefined for every row, and R2 is 0 if all actuals are equal.
    """
    return {
        "mae": F.expr(absolute),
        "mape": F.expr(f"coalesce(100 * {relative}, 0D)"),
        "r2": F.expr(f"coalesce(1 - try_divide({squared}, {variance}), 0D)"),
    }


def accuracy(actual: str, forecast: str) -> list[Column]:
    """Return the ``mae``, ``mape`` and ``r2`` aggregates. MAPE is a percentage and excludes actuals of 0."""
    error = f"({actual} - {forecast})"
    metrics = accuracy_from_means(
        absolute=f"avg(abs({error}))",
        relative=f"avg(abs(try_divide({error}, {actual})))",
        squared=f"avg({error} * {error})",
        variance=variance_sql(actual),
    )
    return [metric.alias(name) for name, metric in metrics.items()]


def log_mse(actual: str, pred_log: str) -> Column:
    """Return the training loss, mean squared error on the log scale, as an aggregate."""
    return F.expr(f"avg(pow({pred_log} - log1p({actual}), 2))")
