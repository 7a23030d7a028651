"""Helpers for writing a stream to a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from launchcurve.sources import files
from launchcurve.sources.commits import CommitLog, KeyedTable
from launchcurve.sources.scratch import changed_settings

BatchWriter = Callable[[DataFrame, int], object]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. With ``poll_seconds`` a stream runs indefinitely; otherwise it processes available data and stops."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None


def run(
    stream: DataFrame, location: str, write_batch: BatchWriter, pace: TriggerConfig
) -> None:
    """Pass each micro-batch of new or updated rows to ``write_batch``, which must be idempotent."""

    def write_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        """Restore the session's AQE setting: Spark disables it for stateful streams, but joins on their output need it."""
        with changed_settings(
            batch_df.sparkSession,
            {_AQE_ENABLED_KEY: stream.sparkSession.conf.get(_AQE_ENABLED_KEY)},
        ):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_with_aqe)
        .trigger(**trigger)
    )
    query = writer.option(
        "checkpointLocation", files.join(location, "_checkpoint")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_into_table(
    stream: DataFrame, table: CommitLog, write_batch: BatchWriter, pace: TriggerConfig
) -> None:
    """Like ``run``, but skip committed batches. ``write_batch`` must commit the batch ID to ``table`` as its last step."""

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.find(batch_id):
            # Already committed, but Spark only saves streaming state once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    run(stream, table.location, write_if_uncommitted, pace)


def upsert(
    updates_df: DataFrame,
    table: KeyedTable,
    pace: TriggerConfig,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> KeyedTable:
    """Upsert a streaming aggregate into ``table``, applying ``transform`` to each batch of updated rows."""
    run_into_table(
        updates_df,
        table,
        lambda batch_df, batch_id: table.upsert(transform(batch_df), batch_id),
        pace,
    )
    return table
