"""Queries on the raw chart: cleaning, data quality checks, first weeks and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchcurve.operators import chart
from launchcurve.schemas import TARGET
from launchcurve.sources.scratch import materialize, new_scratch_path
from launchcurve.sources.tables import DAILY_CHART


def chart_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the chart columns, drop invalid rows and previews, and align rows to each film's opening day."""
    return chart.filter_valid_rows(DAILY_CHART.load(spark, data_dir))


def chart_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values of each measure that cannot be parsed as numbers."""
    return chart.build_null_profile(
        chart.parse_chart_rows(DAILY_CHART.load(spark, data_dir))
    )


def film_days_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by film and day of run, keeping the first row and reporting conflicting duplicates."""
    return chart.deduplicate_film_days(chart_clean(spark, data_dir))


def cumulative_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a feed's cumulative total does not reconcile with its daily counts."""
    return chart.find_cumulative_mismatches(chart_clean(spark, data_dir))


def distinct_films_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of films and markets per month, per year and overall."""
    return chart.estimate_distinct_counts(chart_clean(spark, data_dir))
