"""Sessionize each market's calls into runs. A gap of more than 30 minutes starts a new run.

Calls are first bucketed into 30-minute slots. All calls in a slot belong to the same run, so only
slots need sorting, and their number is bounded by the time range even for the busiest market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchcurve.operators.grouped import join_group_summary

SESSION_GAP_MICROSECONDS = 30 * 60 * 1_000_000
SLOT_KEY = ("market_id", "slot")
SUMMARY_COLUMNS = (
    "market_id",
    "first_response_id",
    "run_day",
    "run_seconds",
    "calls",
    "dates_tried",
    "dates_ok",
    "dates_failed",
)


def assign_time_slots(calls: DataFrame) -> DataFrame:
    """Assign each call to a time slot and select the columns needed to summarise runs."""
    fetched_micros = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01 00:00:00', fetched_at)"
    )
    return calls.selectExpr(
        "market_id",
        "response_id",
        "chart_date",
        "outcome = 'ok' AS ok",
        "to_date(fetched_at) AS fetch_day",
        f"{fetched_micros} AS moment",
        f"{fetched_micros} DIV {SESSION_GAP_MICROSECONDS} AS slot",
    )


def slot_month() -> Column:
    """Return the month containing ``slot``, e.g. '2014-07'."""
    return F.expr(
        f"left(string(date_add(DATE '0001-01-01', int(slot * {SESSION_GAP_MICROSECONDS} DIV 86400000000))), 7)"
    )


def summarise_runs(calls: DataFrame) -> DataFrame:
    """Aggregate slotted calls into one row per run, including its first and last slot."""
    market_window = Window.partitionBy("market_id").orderBy("slot")
    is_new_run = (
        F.col("began") - F.lag("ended").over(market_window) > SESSION_GAP_MICROSECONDS
    )
    slots = (
        calls.groupBy(*SLOT_KEY)
        .agg(F.min("moment").alias("began"), F.max("moment").alias("ended"))
        .withColumn("after_pause", is_new_run)
        .select(*SLOT_KEY, F.count_if("after_pause").over(market_window).alias("run"))
    )
    per_date = (
        join_group_summary(calls, slots, SLOT_KEY)
        .groupBy("market_id", "run", "chart_date")
        .agg(
            F.expr("min(response_id) AS response_id"),
            F.expr("min(fetch_day) AS fetch_day"),
            F.expr("min(moment) AS began"),
            F.expr("max(moment) AS ended"),
            F.expr("count(*) AS calls"),
            F.expr("bool_or(ok) AS ok"),
        )
    )
    per_run = per_date.groupBy("market_id", "run").agg(
        F.expr("min(response_id) AS first_response_id"),
        F.expr("min(fetch_day) AS run_day"),
        F.expr("(max(ended) - min(began)) / 1e6 AS run_seconds"),
        F.expr("sum(calls) AS calls"),
        F.expr("count(*) AS dates_tried"),
        F.expr("count_if(ok) AS dates_ok"),
        F.expr("count_if(NOT ok) AS dates_failed"),
        F.expr(f"min(began) DIV {SESSION_GAP_MICROSECONDS} AS first_slot"),
        F.expr(f"max(ended) DIV {SESSION_GAP_MICROSECONDS} AS last_slot"),
    )
    return per_run.drop("run")


def find_mergeable_runs(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Find the runs that the given calls may extend or merge."""
    nearby_slots = calls.selectExpr(
        "market_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
    ).distinct()
    matched_runs = explode_run_slots(runs).join(
        nearby_slots, list(SLOT_KEY), "left_semi"
    )
    return matched_runs.drop("slot").distinct()


def explode_run_slots(runs: DataFrame) -> DataFrame:
    """Return one row for each slot that a run covers."""
    run_columns = ("market_id", "first_response_id", "first_slot", "last_slot")
    return runs.selectExpr(
        *run_columns, "explode(sequence(first_slot, last_slot)) AS slot"
    )
