"""Queries that train, tune and evaluate models."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from launchcurve.learning import linear
from launchcurve.learning.scoring import Scorer
from launchcurve.plans import train
from launchcurve.queries.features import training_matrix
from launchcurve.queries.inputs import RUN_DATE, build_collection_args
from launchcurve.schemas import TARGET
from launchcurve.sources.scratch import materialize, new_scratch_path
from launchcurve.sources.tables import DAILY_CHART, FIRST_WEEKS, SEARCH_SPACE, TRIAL_LOG

_SCORED_FILM_COLUMNS = ("movie_cd", "split_name", TARGET, "pred_log", "forecast")


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with a least-squares linear regression baseline, using the same split and features as the network."""
    return linear.linear_forecasts(
        materialize(training_matrix(spark, data_dir))
    ).select(*_SCORED_FILM_COLUMNS)


def final_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a model with the best known hyperparameters."""
    return train.final_fit(
        spark, FIRST_WEEKS.location(data_dir), new_scratch_path(spark, "training")
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each year's films with a model trained only on earlier years."""
    return train.yearly_backtest(
        spark, FIRST_WEEKS.location(data_dir), new_scratch_path(spark, "backtest")
    )


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return each film's out-of-fold forecast with its fold's metrics."""
    return train.cross_validate(
        spark,
        FIRST_WEEKS.location(data_dir),
        new_scratch_path(spark, "cross-validation"),
    )


def market_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model per market directly from the raw chart."""
    return train.market_models(
        spark, DAILY_CHART.location(data_dir), new_scratch_path(spark, "market-models")
    )


def fine_tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the latest valid model on the archive and return the loss at each step."""
    return train.fine_tune(
        spark,
        FIRST_WEEKS.location(data_dir),
        data_dir,
        new_scratch_path(spark, "fine-tuning"),
    )
