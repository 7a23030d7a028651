"""Input helpers shared by the query modules."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from launchcurve.operators.features import with_features
from launchcurve.sources.scratch import new_scratch_path
from launchcurve.sources.tables import (
    CHART_RESPONSES,
    DAILY_CHART,
    FIRST_WEEKS,
    MARKETS,
)

# Default as-of date for collection. Queries never use the system clock, so their results are reproducible.
RUN_DATE = datetime.date(2026, 1, 1)


def build_collection_args(
    spark: SparkSession, data_dir: str, run_date: datetime.date
) -> dict:
    """Build the arguments for a collection run into a new store seeded with the chart in ``data_dir``."""
    return {
        "markets": MARKETS.location(data_dir),
        "responses": CHART_RESPONSES.location(data_dir),
        "archive": DAILY_CHART.location(data_dir),
        "store": new_scratch_path(spark, "chart-store"),
        "run_date": run_date,
    }


def load_archived_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first-week archive from ``data_dir`` and add the derived features."""
    return with_features(FIRST_WEEKS.load(spark, data_dir))
