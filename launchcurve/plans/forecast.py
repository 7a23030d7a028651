"""Jobs that forecast with saved models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from launchcurve.learning.scoring import Scorer
from launchcurve.operators import bundles, features, films, settlement
from launchcurve.operators.chart import filter_valid_rows
from launchcurve.operators.requests import deduplicate_requests
from launchcurve.schemas import TARGET
from launchcurve.sources import tables
from launchcurve.sources.chart_store import read_chart
from launchcurve.sources.model_store import load_models
from launchcurve.sources.scratch import materialize

log = logging.getLogger(__name__)


def forecast(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Forecast final admissions, with an error band, for a table of requests.

    Requests that are incomplete or refer to a missing or invalid model stay in the output with the failure reason.
    """
    unique_requests = deduplicate_requests(
        tables.FORECAST_REQUESTS.read(spark, requests)
    )
    scorer = Scorer(bundles.usable(load_models(spark, models)))
    return tables.save_and_reload_table(
        scorer.answer(unique_requests), output, "forecasts", table_format
    )


def settle_forecasts(
    spark: SparkSession, chart: str, models: str, output: str
) -> DataFrame:
    """Compare each charted film's admissions with the latest model's first-week error band, and date the outcome.

    The job also writes the realised accuracy on finished runs alongside the model's saved test metrics.
    """
    clean_chart = filter_valid_rows(read_chart(spark, chart))
    model = bundles.get_latest_valid_model(load_models(spark, models))
    scorable = features.filter_scorable_films(
        features.with_features(films.labelled_openings(films.openings(clean_chart)))
    )
    scored = Scorer(model).score_with_every_model(
        scorable.select("movie_cd", "features", "week1_total", TARGET)
    )
    forecast_columns = (
        "movie_cd",
        "model_id",
        "forecast",
        "lower_bound",
        "upper_bound",
        f"{TARGET} AS audience_so_far",
    )
    outcomes = materialize(
        settlement.settle(
            materialize(scored.selectExpr(*forecast_columns)), clean_chart
        )
    )
    realised_accuracy = tables.save_and_reload_table(
        settlement.compute_realised_accuracy(outcomes, model.configs),
        output,
        "settled_accuracy",
    )
    log.info("On finished runs: %s", realised_accuracy.first().asDict())
    return tables.save_and_reload_table(
        outcomes.drop("still_charting"), output, "forecast_outcomes"
    )
