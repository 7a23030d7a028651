"""Validate forecast requests, apply defaults and derive the same features as in training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.functions import features as formulas
from launchcurve.functions.numbers import as_vector, is_finite, all_not_null
from launchcurve.functions.text import parse_date
from launchcurve.operators.grouped import evaluate_once, join_group_summary
from launchcurve.operators.preparation import feature_name_at, standardise_features
from launchcurve.schemas import FEATURES, REQUEST_DAY_COLUMNS

# Feature name -> (optional request field, default value).
OPTIONAL_FIELDS = {
    "avg_screen_count": ("avg_screen", 600.0),
    "avg_show_count": ("avg_show", 2500.0),
    "avg_rank": ("avg_rank", 3.0),
    "rank_trend": ("rank_trend", 0.0),
}


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. On a stream, Spark keeps the ids in state indefinitely."""
    return requests.dropDuplicates(["request_id"])


def build_request_features(requests: DataFrame) -> DataFrame:
    """Return each request's validation ``status`` and, if that is 'ok', its opening date and features.

    A missing opening date defaults to the request date.
    """
    opening_date = F.when(F.expr("open_date != ''"), parse_date("open_date")).otherwise(
        F.to_date("requested_at")
    )
    status = (
        F.when(~all_not_null(REQUEST_DAY_COLUMNS), "missing_day")
        .when(F.isnull("opening_date"), "bad_date")
        .otherwise("ok")
    )
    derived = evaluate_once(requests, opening_date=opening_date).withColumns(
        {
            "status": status,
            "open_year": F.year("opening_date"),
            "open_month": F.month("opening_date"),
            "week1_total": formulas.window_total(REQUEST_DAY_COLUMNS),
            "day_over_day_ratio": formulas.last_to_first_ratio(REQUEST_DAY_COLUMNS),
            "weekend_ratio": formulas.weekend_ratio(
                REQUEST_DAY_COLUMNS, "opening_date"
            ),
        }
        | {f"{day}_audience": F.expr(day) for day in REQUEST_DAY_COLUMNS}
        | {
            name: F.when(is_finite(field), F.expr(field)).otherwise(default)
            for name, (field, default) in OPTIONAL_FIELDS.items()
        }
    )
    masked_columns = [
        f"IF(status = 'ok', {name}, NULL) AS {name}"
        for name in ("opening_date", *FEATURES)
    ]
    return derived.selectExpr("request_id", "model_id", "status", *masked_columns)


def audit_forecasts(forecasts: DataFrame) -> DataFrame:
    """Count requests by status, and implausible forecasts, for each requested model.

    Final admissions cannot be below the first-week total. An inverted error band means that even the upper bound is.
    """
    conditions = {
        **{
            reason: f"status = '{reason}'"
            for reason in ("missing_day", "bad_date", "no_model")
        },
        "answered": "status = 'ok'",
        "below_first_week": "forecast < week1_total",
        "band_inverted": "lower_bound > upper_bound",
    }
    counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return forecasts.groupBy("model_id").agg(F.expr("count(*) AS requests"), *counts)


def compute_feature_drift(features: DataFrame, configs: DataFrame) -> DataFrame:
    """Summarise the z-scores of valid requests per model and feature, using each model's scaler."""
    valid_requests = features.filter("status = 'ok'").select(
        "model_id", as_vector(FEATURES).alias("features")
    )
    with_scaler = join_group_summary(
        valid_requests,
        configs.select("model_id", "feature_mean", "feature_std"),
        ["model_id"],
    )
    z_scores = F.when(F.isnotnull("feature_mean"), standardise_features())
    drift_stats = (
        with_scaler.select("model_id", F.posexplode(z_scores).alias("feature", "z"))
        .groupBy("model_id", "feature")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("avg(z) AS mean_z"),
            F.expr("IF(min(z) = max(z), 0D, stddev_pop(z)) AS std_z"),
            F.expr("max(abs(z)) AS max_abs_z"),
            F.expr("count_if(abs(z) > 3) AS far_count"),
        )
    )
    return drift_stats.withColumn("feature", feature_name_at("feature"))
