"""Queries that generate forecasts from saved models and evaluate forecast quality."""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from launchcurve.learning import reliance
from launchcurve.learning.scoring import Scorer
from launchcurve.ml import serving_pipeline
from launchcurve.operators import bundles, features, requests
from launchcurve.plans import handover
from launchcurve.plans.forecast import forecast, settle_forecasts
from launchcurve.queries.inputs import (
    RUN_DATE,
    load_archived_films,
    build_collection_args,
)
from launchcurve.schemas import TARGET
from launchcurve.sources import files
from launchcurve.sources.model_store import load_models
from launchcurve.sources.scratch import materialize, new_scratch_path
from launchcurve.sources.tables import (
    DAILY_CHART,
    FIRST_WEEKS,
    FORECAST_REQUESTS,
    HOLDOUT_SCORES,
)


def forecast_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch forecast job on the full requests table."""
    return forecast(
        spark,
        FORECAST_REQUESTS.location(data_dir),
        data_dir,
        new_scratch_path(spark, "forecasts"),
    )


def forecast_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each film's audience stayed within its first-week forecast interval, and when that was determined."""
    return settle_forecasts(
        spark,
        DAILY_CHART.location(data_dir),
        data_dir,
        new_scratch_path(spark, "settlement"),
    )


def served_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive with the latest valid model after saving and reloading it as a ``PipelineModel``."""
    model_path = new_scratch_path(spark, "pipeline-model")
    serving_pipeline(load_models(spark, data_dir)).save(model_path)
    forecasts_df = PipelineModel.load(model_path).transform(
        FIRST_WEEKS.load(spark, data_dir)
    )
    return forecasts_df.select(
        "model_id", "movie_cd", "pred_log", "forecast", "lower_bound", "upper_bound"
    )


def model_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid models as JSON directories, import them into a new model store, and return its contents."""
    export_path = new_scratch_path(spark, "handover")
    store_path = new_scratch_path(spark, "models")
    handover.export_models(spark, data_dir, export_path)
    tensor_names_df = handover.import_models(
        spark, files.join(export_path, handover.MODEL_FOLDERS_DIR), store_path
    )
    configs_df, weights_df = load_models(spark, store_path)
    metric_exprs = [
        f"test_performance.{name} AS test_{name}" for name in ("mae", "mape", "r2")
    ]
    joined_df = tensor_names_df.join(weights_df, ["model_id", "layer", "tensor"]).join(
        configs_df, "model_id"
    )
    return joined_df.selectExpr(
        *tensor_names_df.columns,
        "shape",
        "vals",
        "feature_mean",
        "feature_std",
        "best_hyperparameters.*",
        *metric_exprs,
    )


def forecast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected requests and implausible forecasts for each requested model."""
    scorer = Scorer(bundles.usable(load_models(spark, data_dir)))
    return requests.audit_forecasts(
        scorer.answer(
            requests.deduplicate_requests(FORECAST_REQUESTS.load(spark, data_dir))
        )
    )


def model_bundle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved model."""
    return bundles.validate_models(load_models(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, fill in defaults and derive its sixteen features."""
    return _load_request_features(spark, data_dir).drop("model_id")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the requests and the data that each model's scaler was fitted on."""
    return requests.compute_feature_drift(
        _load_request_features(spark, data_dir),
        bundles.usable(load_models(spark, data_dir)).configs,
    )


def score_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full archive with every valid model."""
    scored_df = _score_films(
        spark,
        data_dir,
        features.filter_scorable_films(load_archived_films(spark, data_dir)),
    )
    return scored_df.select("model_id", "movie_cd", "pred_log", "forecast")


def feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid model's error on the labelled archive with one feature at a time set to its training mean."""
    trainable_df = features.filter_trainable_films(load_archived_films(spark, data_dir))
    return reliance.feature_reliance(
        bundles.usable(load_models(spark, data_dir)), trainable_df
    )


def _load_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.build_request_features(
        requests.deduplicate_requests(FORECAST_REQUESTS.load(spark, data_dir))
    )


def _score_films(spark: SparkSession, data_dir: str, films: DataFrame) -> DataFrame:
    scorer = Scorer(bundles.usable(load_models(spark, data_dir)))
    return scorer.score_with_every_model(
        films.select("movie_cd", "features", "week1_total", TARGET)
    )
