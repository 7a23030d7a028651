"""Queries for feature tables, summary statistics and training data."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from launchcurve.operators import features, preparation
from launchcurve.operators.chart import filter_valid_rows
from launchcurve.queries.inputs import (
    RUN_DATE,
    load_archived_films,
    build_collection_args,
)
from launchcurve.schemas import TARGET
from launchcurve.sources.scratch import materialize, new_scratch_path
from launchcurve.sources.tables import DAILY_CHART, FIRST_WEEKS

WINDOW_DAYS = (3, 7, 14)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and range of the derived features and the target."""
    return features.summarise_features(load_archived_films(spark, data_dir))


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of every feature and the target."""
    return features.build_quantile_profile(load_archived_films(spark, data_dir))


def film_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the trainable films into training, validation and test sets in a reproducible random order."""
    trainable_df = features.filter_trainable_films(
        load_archived_films(spark, data_dir)
    ).select("movie_cd", "open_year", TARGET)
    return preparation.with_split(materialize(trainable_df)).select(
        "movie_cd", "split_name", "open_year", TARGET
    )


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of each feature over all trainable films."""
    return preparation.compute_feature_statistics(
        features.filter_trainable_films(load_archived_films(spark, data_dir))
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the trainable films, standardise features with training set statistics, and log-transform the label."""
    trainable_df = features.filter_trainable_films(
        load_archived_films(spark, data_dir)
    ).select("movie_cd", "features", TARGET)
    return preparation.build_training_matrix(
        preparation.with_split(materialize(trainable_df))
    )
