"""Early-stopping simulation and average loss curves from per-trial, per-epoch loss logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchcurve.functions.numbers import is_finite

# Training stops after MAX_EPOCHS, or after PATIENCE consecutive epochs without a lower validation loss.
MAX_EPOCHS = 100
PATIENCE = 10

# Running minima are computed in blocks of this many epochs, so that a long history cannot overload one task.
_EPOCH_BLOCK_SIZE = 1024


def collect_loss_histories(
    epoch_losses: DataFrame, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Collect each trial's losses up to ``max_epochs`` into an array sorted by epoch. Supports streaming input.

    Rows are deduplicated before the shuffle, and non-finite losses become null.
    """
    point = F.struct(
        "epoch", F.when(is_finite("val_loss"), F.col("val_loss")).alias("loss")
    )
    within_limit = epoch_losses.filter(F.col("epoch") <= max_epochs)
    return within_limit.groupBy("trial_id").agg(
        F.sort_array(F.collect_set(point)).alias("history")
    )


def _apply_early_stopping(trials: DataFrame) -> DataFrame:
    """Simulate early stopping on each row's ``history`` and ``patience``. Only a strictly lower loss is an improvement."""
    early_stopping_expr = """
        aggregate(
            history,
            struct(int(NULL) AS stop_epoch, int(NULL) AS best_epoch, double(NULL) AS best_val_loss,
                   0 AS stale_epochs, size(history) AS epochs_saved),
            (state, point) -> CASE
                WHEN state.stale_epochs >= patience THEN state
                WHEN point.loss < coalesce(state.best_val_loss, double('inf')) THEN
                    struct(point.epoch AS stop_epoch, point.epoch AS best_epoch, point.loss AS best_val_loss,
                           0 AS stale_epochs, state.epochs_saved - 1 AS epochs_saved)
                ELSE
                    struct(point.epoch AS stop_epoch, state.best_epoch AS best_epoch,
                           state.best_val_loss AS best_val_loss,
                           state.stale_epochs + 1 AS stale_epochs, state.epochs_saved - 1 AS epochs_saved)
            END)"""
    simulated = trials.selectExpr("*", f"inline(array({early_stopping_expr}))")
    return simulated.withColumn("stopped_early", F.expr("stale_epochs >= patience"))


def compute_early_stops(trials: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Return each trial's stop epoch, best epoch and epochs saved under early stopping."""
    return _apply_early_stopping(trials.withColumn("patience", F.lit(patience))).select(
        "trial_id",
        "stop_epoch",
        "stopped_early",
        "best_epoch",
        "best_val_loss",
        "epochs_saved",
    )


def classify_trial_status(
    trials: DataFrame, patience: int = PATIENCE, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Classify each trial as 'stop' (should stop early), 'finished' or 'running'."""
    return _apply_early_stopping(
        trials.withColumn("patience", F.lit(patience))
    ).selectExpr(
        "trial_id",
        f"IF(stopped_early, 'stop', IF(stop_epoch = {max_epochs}, 'finished', 'running')) AS verdict",
        "stop_epoch AS last_epoch",
        "best_epoch",
        "best_val_loss",
        "stale_epochs",
    )


def sweep_patience(trials: DataFrame, patience_values: Sequence[int]) -> DataFrame:
    """For each patience value, compute the epochs saved and the regret relative to each trial's minimum loss."""
    patience = F.explode(F.lit(list(patience_values))).alias("patience")
    totals = (
        _apply_early_stopping(trials.select("history", patience))
        .withColumn("regret", F.expr("best_val_loss - array_min(history.loss)"))
        .groupBy("patience")
        .agg(
            F.expr("count(*) AS trials"),
            F.expr("count_if(stopped_early) AS stopped"),
            F.expr("sum(epochs_saved) AS epochs_saved"),
            F.expr("count_if(regret > 0) AS missed_best"),
            F.expr("avg(regret) AS mean_regret"),
        )
    )
    patience_df = trials.sparkSession.range(1, numPartitions=1).select(patience)
    count_columns = ["trials", "stopped", "epochs_saved", "missed_best"]
    return patience_df.join(totals, "patience", "left").fillna(0, count_columns)


def average_curves_by_learning_rate(
    epoch_losses: DataFrame, trial_log: DataFrame
) -> DataFrame:
    """Average the losses and each trial's running minimum validation loss by learning rate and epoch."""
    finite_losses = epoch_losses.filter(is_finite("train_loss") & is_finite("val_loss"))
    finite_losses = finite_losses.withColumn(
        "block", F.expr(f"floor(epoch / {_EPOCH_BLOCK_SIZE})")
    )
    preceding_blocks_window = (
        Window.partitionBy("trial_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        finite_losses.groupBy("trial_id", "block")
        .agg(F.min("val_loss").alias("lowest"))
        .select(
            "trial_id",
            "block",
            F.min("lowest").over(preceding_blocks_window).alias("best_before"),
        )
        .join(trial_log.select("trial_id", "learning_rate"), "trial_id")
    )
    block_window = Window.partitionBy("trial_id", "block").orderBy("epoch")
    return (
        finite_losses.distinct()
        .withColumn("best_in_block", F.min("val_loss").over(block_window))
        .join(blocks, ["trial_id", "block"])
        .groupBy("learning_rate", "epoch")
        .agg(
            F.expr("count(*) AS trials"),
            F.expr("avg(train_loss) AS mean_train_loss"),
            F.expr("avg(val_loss) AS mean_val_loss"),
            F.expr("avg(least(best_before, best_in_block)) AS mean_best_so_far"),
        )
    )
