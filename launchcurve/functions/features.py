"""Derived feature expressions. Each takes the daily columns of an opening window, ordered from day 1."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAN_DECIMALS = 2
RATIO_DECIMALS = 4

# Saturday and Sunday as returned by ``weekday`` (Monday = 0).
_WEEKEND = (5, 6)


def _round_half_even_sql(expr: str, decimals: int) -> str:
    """Return SQL that scales, rounds half to even and scales back. ``round`` and ``bround`` both differ on ties."""
    return f"rint({expr} * 1e{decimals}) / 1e{decimals}"


def _sum_sql(day_cols: Iterable[str]) -> str:
    return " + ".join(f"coalesce(double({day_col}), 0D)" for day_col in day_cols)


def window_total(day_cols: Sequence[str]) -> Column:
    """Sum the daily values, treating nulls as 0. Overflow yields null so that one bad row cannot fail the job."""
    return F.expr(
        reduce(
            "try_add({}, {})".format,
            [f"coalesce({day_col}, 0)" for day_col in day_cols],
        )
    )


def window_mean(day_cols: Sequence[str]) -> Column:
    """Return the mean of the non-null daily values, or null if all are null."""
    non_null_count = " + ".join(
        f"double({day_col} IS NOT NULL)" for day_col in day_cols
    )
    return F.expr(
        _round_half_even_sql(
            f"try_divide({_sum_sql(day_cols)}, {non_null_count})", MEAN_DECIMALS
        )
    )


def last_to_first_ratio(day_cols: Sequence[str]) -> Column:
    """Return audience retention: the last day divided by the first, or 0 unless the first is positive."""
    ratio = _round_half_even_sql(
        f"try_divide({day_cols[-1]}, {day_cols[0]})", RATIO_DECIMALS
    )
    return F.expr(f"IF({day_cols[0]} > 0, {ratio}, 0D)")


def weekend_ratio(day_cols: Sequence[str], opening_date: str) -> Column:
    """Return the weekend share of the total, or 0 if the opening date is null or the total is not positive."""
    weekend_terms = [
        f"IF(weekday({opening_date}) IN {tuple((weekend_day - offset) % 7 for weekend_day in _WEEKEND)}, {day_col}, 0)"
        for offset, day_col in enumerate(day_cols)
    ]
    ratio = _round_half_even_sql(
        f"try_divide({_sum_sql(weekend_terms)}, greatest({_sum_sql(day_cols)}, 0D))",
        RATIO_DECIMALS,
    )
    return F.expr(f"coalesce({ratio}, 0D)")
