"""Queries on hyperparameter tuning logs: second-stage planning, best trial selection and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from launchcurve.operators import loss_histories, search
from launchcurve.sources.scratch import new_scratch_path
from launchcurve.sources.tables import EPOCH_LOSSES, SEARCH_SPACE, TRIAL_LOG

PATIENCE_SETTINGS = (2, 5, 10, 20)


def search_space_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hyperparameter grid with the trial count and performance of each combination."""
    return search.compute_space_coverage(
        SEARCH_SPACE.load(spark, data_dir), TRIAL_LOG.load(spark, data_dir)
    )


def sample_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the hyperparameter combinations for a random search."""
    return search.sample_trials(SEARCH_SPACE.load(spark, data_dir))


def refined_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered second-stage trials for each search."""
    return search.expand_grid(_load_grid_candidates(spark, data_dir))


def pending_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the second-stage trials that interrupted searches have not yet run."""
    return search.find_pending_trials(
        refined_grid(spark, data_dir), TRIAL_LOG.load(spark, data_dir)
    )


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's best trial, second-stage improvement and cost."""
    return search.get_best_trials(TRIAL_LOG.load(spark, data_dir))


def early_stop_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the epoch at which early stopping would have triggered for each logged loss history."""
    return loss_histories.compute_early_stops(
        loss_histories.collect_loss_histories(EPOCH_LOSSES.load(spark, data_dir))
    )


def patience_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training saved with the increase in validation loss for several early stopping patience values."""
    histories_df = loss_histories.collect_loss_histories(
        EPOCH_LOSSES.load(spark, data_dir)
    )
    return loss_histories.sweep_patience(histories_df, PATIENCE_SETTINGS)


def loss_curves_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average learning curve for each learning rate."""
    return loss_histories.average_curves_by_learning_rate(
        EPOCH_LOSSES.load(spark, data_dir), TRIAL_LOG.load(spark, data_dir)
    )


def _load_grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.build_grid_candidates(
        search.get_top_trials(TRIAL_LOG.load(spark, data_dir)),
        SEARCH_SPACE.load(spark, data_dir),
    )
