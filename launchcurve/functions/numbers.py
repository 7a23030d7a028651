"""Small numeric predicates and conversions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(expr: str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null input yields null."""
    return F.expr(f"abs({expr}) < double('inf')")


def all_finite(array_expr: str) -> Column:
    """Check that an array contains only finite numbers."""
    return F.expr(
        f"coalesce(forall({array_expr}, number -> abs(number) < double('inf')), false)"
    )


def all_not_null(columns: Iterable[str]) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def truncate_or_zero(expr: str) -> Column:
    """Truncate toward zero, replacing null with 0."""
    return F.expr(f"coalesce(bigint({expr}), 0)")


def as_vector(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'double({column})' for column in columns)})")


def total_sql(count: str) -> str:
    """Return SQL that sums partial counts, defaulting to 0 for empty input."""
    return f"coalesce(sum({count}), 0)"
