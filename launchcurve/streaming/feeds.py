"""Streaming ingestion and monitoring of feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcurve.operators import collection, collection_runs
from launchcurve.operators import responses as feed
from launchcurve.operators.collection_runs import SLOT_KEY
from launchcurve.operators.grouped import filter_overlapping_range
from launchcurve.sources import files, tables
from launchcurve.sources.chart_store import ChartStore
from launchcurve.sources.commits import KeyedTable
from launchcurve.sources.monthly import COMPACT_AFTER, MonthlyTable
from launchcurve.sources.scratch import materialize, temporary_folder
from launchcurve.streaming import runner
from launchcurve.streaming.runner import TriggerConfig


def stream_chart(
    spark: SparkSession,
    responses: str,
    store: str,
    archive: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> ChartStore:
    """Ingest dates missing from the chart store as their responses arrive, including late data.

    Each date's chart list comes from its earliest valid response, tracked per market and date in Spark's
    state store. If an earlier response arrives out of order, the month is rewritten to replace the stored
    list. Rows not written by the stream are never modified. Each batch is compared with the stored months
    that cover its dates, so replays are idempotent. The stream also compacts the store.
    """
    chart_store = ChartStore(spark, store, archive)
    earliest_lists_df = feed.first_lists(
        tables.CHART_RESPONSES.stream(spark, responses, pace.files_per_batch)
    )

    def upsert_lists(batch_df: DataFrame, _batch_id: int) -> None:
        incoming_df = materialize(batch_df)
        months = chart_store.table.months_of(incoming_df)
        known_dates_df = archived_dates_df.filter(F.col("month").isin(months))
        lists_df = materialize(
            collection.lists_to_add(
                incoming_df, known_dates_df, chart_store.appended(months)
            )
        )
        inserts_df = lists_df.filter("replaces IS NULL")
        replacements_df = lists_df.filter("replaces IS NOT NULL")
        if not replacements_df.isEmpty():
            chart_store.replace_appended(
                replacements_df.selectExpr("replaces AS response_id"),
                materialize(to_chart_rows(replacements_df)),
            )
        if not inserts_df.isEmpty():
            chart_store.append_numbered(to_chart_rows(inserts_df))
            chart_store.table.compact(COMPACT_AFTER)

    def to_chart_rows(lists_df: DataFrame) -> DataFrame:
        return chart_store.numbered(
            feed.chart_rows(lists_df).withColumn("is_streamed", F.lit(True))
        )

    with temporary_folder(spark, "archived-dates") as temp_dir:
        # Sort by month so each batch can use Parquet statistics to skip unrelated months.
        dates_df = collection.stored_dates(chart_store.archived()).withColumn(
            "month", chart_store.table.month
        )
        archived_dates_df = tables.save_and_reload_table(
            dates_df.orderBy("month", "market_id"), temp_dir, "dates"
        )
        runner.run(earliest_lists_df, store, upsert_lists, pace)
    return chart_store


def stream_fetch_health(
    spark: SparkSession,
    responses: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> KeyedTable:
    """Maintain daily counts of calls, retries and failures by type."""
    calls_df = feed.calls(
        tables.CHART_RESPONSES.stream(spark, responses, pace.files_per_batch)
    )
    table = KeyedTable(
        spark, files.join(output, "fetch_health"), ["fetch_day", "outcome"]
    )
    return runner.upsert(feed.fetch_health(calls_df), table, pace)


def stream_collection_runs(
    spark: SparkSession,
    responses: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> KeyedTable:
    """Maintain a summary of each market's collection runs. A late call can extend or merge runs.

    Only runs that overlap or are adjacent to a batch's calls are recomputed, using the relevant months of
    a narrow call log that the stream also compacts. Runs are stored sorted by time, so a batch can skip
    those outside its time range.
    """
    runs_table = KeyedTable(
        spark,
        files.join(output, "collection_runs"),
        ["first_response_id"],
        order=["last_slot"],
    )
    calls_df = collection_runs.assign_time_slots(
        feed.calls(
            tables.CHART_RESPONSES.stream(spark, responses, pace.files_per_batch)
        )
    )
    call_log = MonthlyTable(
        spark,
        files.join(runs_table.location, "calls"),
        calls_df.schema,
        collection_runs.slot_month(),
    )

    def update_runs(batch_df: DataFrame, batch_id: int) -> None:
        new_calls_df = materialize(batch_df)
        if call_log.notes.get("batch") != batch_id:
            call_log.append(new_calls_df, notes=lambda _: {"batch": batch_id})
            call_log.compact(COMPACT_AFTER)
        if not runs_table.commits():
            runs_table.upsert(collection_runs.summarise_runs(new_calls_df), batch_id)
            return
        candidate_runs_df = filter_overlapping_range(
            runs_table.read(), "first_slot", "last_slot", new_calls_df, "slot", reach=1
        )
        affected_runs_df = materialize(
            collection_runs.find_mergeable_runs(candidate_runs_df, new_calls_df)
        )
        slots_df = (
            collection_runs.explode_run_slots(affected_runs_df)
            .select(*SLOT_KEY)
            .union(new_calls_df.select(*SLOT_KEY).distinct())
        )
        affected_calls_df = materialize(
            call_log.read(call_log.months_of(slots_df)).join(
                slots_df, list(SLOT_KEY), "left_semi"
            )
        )
        runs_table.upsert(
            collection_runs.summarise_runs(affected_calls_df),
            batch_id,
            removed=affected_runs_df,
        )

    runner.run_into_table(calls_df, runs_table, update_runs, pace)
    return runs_table
