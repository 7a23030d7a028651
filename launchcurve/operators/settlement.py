"""Compare each film's actual admissions with the error band of its first-week forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.functions.metrics import accuracy
from launchcurve.operators import films
from launchcurve.operators.grouped import join_group_summary


def settle(forecasts: DataFrame, clean_chart: DataFrame) -> DataFrame:
    """Add ``outcome``, ``settled_on`` and ``still_charting`` to forecasts that have bounds and ``audience_so_far``.

    A film is 'above' from the first day on which any of its totals exceeded the upper bound, even if the total fell
    later. Otherwise it is 'open' while it is on the chart, and 'below' or 'within' from its last day.
    """
    # Pre-aggregate to one row per film and day, so that widely listed films do not skew the join.
    daily_totals = clean_chart.groupBy("movie_cd", "chart_date").agg(
        F.expr("bigint(max(audi_acc)) AS total")
    )
    exceeded_bounds = forecasts.filter("audience_so_far > upper_bound").select(
        "movie_cd", "upper_bound"
    )
    days_above_bound = daily_totals.join(exceeded_bounds, "movie_cd").filter(
        "total > upper_bound"
    )
    first_exceeded_dates = days_above_bound.groupBy("movie_cd").agg(
        F.min("chart_date").alias("passed")
    )
    runs = films.targets(films.monthly_runs(clean_chart)).select(
        "movie_cd", "last_date", "still_charting"
    )
    joined = forecasts.join(runs, "movie_cd").join(
        first_exceeded_dates, "movie_cd", "left"
    )
    outcome = """
        CASE WHEN passed IS NOT NULL THEN 'above'
             WHEN still_charting THEN 'open'
             WHEN audience_so_far < lower_bound THEN 'below'
             ELSE 'within'
        END AS outcome"""
    settled_on = "coalesce(passed, IF(still_charting, NULL, last_date)) AS settled_on"
    return joined.selectExpr(*forecasts.columns, outcome, settled_on, "still_charting")


def compute_realised_accuracy(outcomes: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute each model's accuracy on films that have left the chart, alongside its saved test metrics."""
    finished_by_model = outcomes.filter("NOT still_charting").groupBy("model_id")
    realised_metrics = finished_by_model.agg(
        F.expr("count(*) AS films"), *accuracy("audience_so_far", "forecast")
    )
    test_metrics = configs.select("model_id", "test_performance.*").toDF(
        "model_id", "test_mae", "test_mape", "test_r2"
    )
    return join_group_summary(test_metrics, realised_metrics, ["model_id"]).fillna(
        {"films": 0}
    )
