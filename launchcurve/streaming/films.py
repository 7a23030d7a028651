"""Streaming jobs for chart rows and forecast requests."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from launchcurve.learning.scoring import Scorer
from launchcurve.operators import bundles, features, films
from launchcurve.operators.chart import filter_valid_rows
from launchcurve.operators.requests import deduplicate_requests
from launchcurve.plans.features import catch_up
from launchcurve.schemas import DAYS_PER_WEEK
from launchcurve.sources import files, tables
from launchcurve.sources.chart_store import ChartStore
from launchcurve.sources.commits import AppendTable, KeyedTable
from launchcurve.sources.model_store import load_models
from launchcurve.streaming import runner
from launchcurve.streaming.runner import TriggerConfig


def stream_film_features(
    spark: SparkSession, chart: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> KeyedTable:
    """Maintain the feature table: insert a film once its first week is complete, then update its target as it grows.

    State per film is limited to its first seven rows and maximum total, regardless of run length. If ``chart``
    is a chart store, its commit log is polled instead, since a file stream would also read uncommitted writes.
    """
    table = KeyedTable(spark, files.join(output, "live_features"), ["movie_cd"])
    while (store := ChartStore(spark, chart)).exists():
        catch_up(table, store)
        if not pace.poll_seconds:
            return table
        time.sleep(pace.poll_seconds)
    chart_df = filter_valid_rows(
        tables.DAILY_CHART.stream(spark, chart, pace.files_per_batch)
    )
    return runner.upsert(
        films.openings(chart_df),
        table,
        pace,
        lambda openings_df: features.build_feature_table(
            films.labelled_openings(openings_df)
        ),
    )


def stream_opening_forecasts(
    spark: SparkSession,
    chart: str,
    models: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> KeyedTable:
    """Forecast each film with the latest valid model as soon as its first week is complete."""
    scorer = Scorer(bundles.get_latest_valid_model(load_models(spark, models)))

    def score_openings(openings_df: DataFrame) -> DataFrame:
        scorable_df = features.filter_scorable_films(
            features.with_features(films.complete_openings(openings_df))
        )
        scored_df = scorer.score_with_every_model(
            scorable_df.select("movie_cd", "completed_line", "week1_total", "features")
        )
        return scored_df.select(
            "movie_cd",
            "completed_line",
            "model_id",
            "week1_total",
            "forecast",
            "lower_bound",
            "upper_bound",
        )

    first_week_df = filter_valid_rows(
        tables.DAILY_CHART.stream(spark, chart, pace.files_per_batch)
    ).filter(f"day_offset <= {DAYS_PER_WEEK}")
    table = KeyedTable(spark, files.join(output, "opening_forecasts"), ["movie_cd"])
    return runner.upsert(films.openings(first_week_df), table, pace, score_openings)


def stream_forecasts(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> AppendTable:
    """Score each incoming request exactly once. Invalid requests get a rejection reason and never fail the stream."""
    scorer = Scorer(bundles.usable(load_models(spark, models)))
    requests_df = deduplicate_requests(
        tables.FORECAST_REQUESTS.stream(spark, requests, pace.files_per_batch)
    )
    answers_table = AppendTable(spark, files.join(output, "answers"))
    runner.run_into_table(
        requests_df,
        answers_table,
        lambda batch_df, batch_id: answers_table.append(
            scorer.answer(batch_df), batch_id
        ),
        pace,
    )
    return answers_table
