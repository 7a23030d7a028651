"""Queries that run a stream until all available input files are processed, then return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchcurve.operators.collection_runs import SUMMARY_COLUMNS
from launchcurve.schemas import FEED_FIELDS, HYPERPARAMETER_NAMES
from launchcurve.sources import tables
from launchcurve.sources.scratch import new_scratch_path
from launchcurve.streaming import feeds, films, trials


def stream_collect_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses and return the rows appended to the chart store."""
    responses_path = tables.CHART_RESPONSES.location(data_dir)
    archive_path = tables.DAILY_CHART.location(data_dir)
    store = feeds.stream_chart(
        spark, responses_path, new_scratch_path(spark, "chart-store"), archive_path
    )
    return store.appended().select(
        "market_id", "chart_date", "list_pos", "response_id", *FEED_FIELDS
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls, retries and failures per day."""
    return feeds.stream_fetch_health(
        spark, tables.CHART_RESPONSES.location(data_dir), _output(spark)
    ).read()


def stream_collection_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each market's collection runs."""
    runs_table = feeds.stream_collection_runs(
        spark, tables.CHART_RESPONSES.location(data_dir), _output(spark)
    )
    return runs_table.read().select(*SUMMARY_COLUMNS)


def stream_film_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally from chart rows."""
    return films.stream_film_features(
        spark, tables.DAILY_CHART.location(data_dir), _output(spark)
    ).read()


def stream_opening_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each film whose first week is complete."""
    return films.stream_opening_forecasts(
        spark, tables.DAILY_CHART.location(data_dir), data_dir, _output(spark)
    ).read()


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per forecast request."""
    requests_path = tables.FORECAST_REQUESTS.location(data_dir)
    responses_df = films.stream_forecasts(
        spark, requests_path, data_dir, _output(spark)
    ).read()
    return responses_df.select(
        "request_id",
        "model_id",
        "status",
        "week1_total",
        "forecast",
        "lower_bound",
        "upper_bound",
    )


def stream_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's best epoch and early stopping decision."""
    return trials.stream_early_stop(
        spark, tables.EPOCH_LOSSES.location(data_dir), _output(spark)
    ).read()


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trials per search and stage."""
    leaderboard_df = trials.stream_leaderboard(
        spark, tables.TRIAL_LOG.location(data_dir), _output(spark)
    ).read()
    return leaderboard_df.select(
        "search_id",
        "stage",
        "place",
        "trial",
        *HYPERPARAMETER_NAMES,
        "val_mae",
        "scored_trials",
    )


def stream_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics per trial and split."""
    return trials.stream_holdout_metrics(
        spark, tables.HOLDOUT_SCORES.location(data_dir), _output(spark)
    ).read()


def _output(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
