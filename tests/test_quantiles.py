"""Tests for exact quantiles of large groups and the error bounds of approximate aggregates."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from launchcurve.queries import chart, features, load_sql
from tests.compare import run_sql

parametrize_data_dirs = pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])


def assert_quantile_estimates(
    row, probabilities: dict[str, float], values: list[float]
) -> None:
    """Assert that each estimate is within half a percentile of its target rank, allowing for floating-point error."""
    sorted_values, count = sorted(values), len(values)
    for name, probability in probabilities.items():
        lower_bound = sorted_values[
            max(math.floor((probability - 0.005) * count), 1) - 1
        ]
        upper_bound = sorted_values[
            min(math.ceil((probability + 0.005) * count) + 1, count) - 1
        ]
        assert (
            lower_bound - 1e-12 * abs(lower_bound)
            <= row[name]
            <= upper_bound + 1e-12 * abs(upper_bound)
        )


@parametrize_data_dirs
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"""
        SELECT period, count(*), count(DISTINCT movie_cd), count(DISTINCT market_id)
        FROM (SELECT *, unnest(['all', strftime(chart_date, '%Y'), strftime(chart_date, '%Y-%m')]) AS period
              FROM ({load_sql("chart_clean")}))
        GROUP BY period"""
    exact_counts = {row[0]: row for row in run_sql(query, data_dir)[1]}
    approx_counts = {
        row.period: row
        for row in chart.distinct_films_approx(spark, data_dir).collect()
    }
    assert approx_counts.keys() == exact_counts.keys()
    for period, row in approx_counts.items():
        assert row.row_count == exact_counts[period][1]
        assert row[2:] == pytest.approx(exact_counts[period][2:], rel=0.05, abs=2)
