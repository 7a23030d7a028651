"""Log transform of the admissions target, its inverse, and forecast error bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reports express admissions in units of this size.
REPORT_UNIT = 10_000


def log_label(admissions: str) -> Column:
    """Return ln(1 + admissions), used as the training label because admissions are heavy-tailed."""
    return F.log1p(admissions)


def to_admissions(pred_log: str) -> Column:
    """Invert ``log_label``, clipping at 0. Null predictions remain null."""
    return F.expr(f"IF({pred_log} < 0, 0D, expm1({pred_log}))")


def forecast_band(forecast: str, mape: str, week1_total: str) -> dict[str, Column]:
    """Return lower and upper bounds as the forecast plus or minus the model's test MAPE.

    Final admissions cannot be below the first-week total, so the lower bound is clamped to it. The upper
    bound is not clamped: an inverted band indicates that the forecast itself is implausible.
    """
    margin = f"{forecast} * {mape} / 100"
    lower_bound = f"greatest(double({week1_total}), nanvl({forecast} - {margin}, NULL))"
    return {
        "lower_bound": F.expr(f"IF({forecast} IS NULL, NULL, {lower_bound})"),
        "upper_bound": F.expr(f"{forecast} + {margin}"),
    }
