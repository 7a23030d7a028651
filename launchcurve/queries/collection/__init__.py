"""Queries on ingested responses, missing dates and collection runs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from launchcurve.operators.chart import filter_valid_rows
from launchcurve.queries.inputs import RUN_DATE, build_collection_args
from launchcurve.schemas import FEED_FIELDS
from launchcurve.sources.scratch import materialize, new_scratch_path
from launchcurve.sources.tables import CHART_RESPONSES, DAILY_CHART, MARKETS
