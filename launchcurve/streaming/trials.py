"""Streaming jobs that monitor in-progress tuning runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchcurve.operators import evaluation, loss_histories, trial_reports
from launchcurve.operators.grouped import filter_overlapping_range
from launchcurve.operators.loss_histories import MAX_EPOCHS, PATIENCE
from launchcurve.sources import files, tables
from launchcurve.sources.commits import KeyedTable
from launchcurve.streaming import runner
from launchcurve.streaming.runner import TriggerConfig


def stream_early_stop(
    spark: SparkSession,
    epoch_losses: str,
    output: str,
    patience: int = PATIENCE,
    max_epochs: int = MAX_EPOCHS,
    pace: TriggerConfig = TriggerConfig(),
) -> KeyedTable:
    """Maintain the best epoch and early-stopping status of each running trial.

    A late-arriving epoch can change the status, so the state holds the trial's loss history up to ``max_epochs``.
    """
    losses_df = tables.EPOCH_LOSSES.stream(spark, epoch_losses, pace.files_per_batch)
    histories_df = loss_histories.collect_loss_histories(losses_df, max_epochs)
    table = KeyedTable(spark, files.join(output, "trial_verdicts"), ["trial_id"])
    return runner.upsert(
        histories_df,
        table,
        pace,
        lambda trials_df: loss_histories.classify_trial_status(
            trials_df, patience, max_epochs
        ),
    )


def stream_leaderboard(
    spark: SparkSession,
    trial_log: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> KeyedTable:
    """Maintain the top ten trials per search and stage, using the leaderboard table itself as state.

    The table is sorted by ``search_id``, so a batch can skip searches outside its ID range.
    """
    leaderboard = KeyedTable(
        spark,
        files.join(output, "leaderboard"),
        trial_reports.STAGE_KEY,
        order=["search_id"],
    )

    def update_leaderboard(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = (
            filter_overlapping_range(
                leaderboard.read(), "search_id", "search_id", batch_df, "search_id"
            )
            if leaderboard.commits()
            else None
        )
        leaderboard.upsert(trial_reports.standings(batch_df, existing_df), batch_id)

    runner.run_into_table(
        tables.TRIAL_LOG.stream(spark, trial_log, pace.files_per_batch),
        leaderboard,
        update_leaderboard,
        pace,
    )
    return leaderboard


def stream_holdout_metrics(
    spark: SparkSession,
    holdout_scores: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> KeyedTable:
    """Maintain MAE, MAPE and R2 per trial and split, using running sums over all scores received."""
    scores_df = evaluation.counted_scores(
        tables.HOLDOUT_SCORES.stream(spark, holdout_scores, pace.files_per_batch)
    )
    table = KeyedTable(
        spark, files.join(output, "holdout_metrics"), ["trial_id", "split_name"]
    )
    return runner.upsert(evaluation.holdout_metrics(scores_df), table, pace)
