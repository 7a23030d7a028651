"""Detect stored chart lists that the feed has revised and build their replacement rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchcurve.functions.text import format_compact_date, parse_date
from launchcurve.operators import responses as feed
from launchcurve.operators.grouped import join_group_summary, split_by_bloom_filter
from launchcurve.schemas import DAILY_CHART, FEED_FIELDS

_DAY_KEY = ("market_id", "day")


def get_latest_daily_lists(responses: DataFrame) -> DataFrame:
    """Return the chart list of the latest usable response per market and ``day``, regardless of date format."""
    dated_responses = (
        feed.usable(responses)
        .withColumn("day", parse_date("chart_date"))
        .filter("day IS NOT NULL")
    )
    latest_aggs = [
        F.max("response_id").alias("response_id"),
        F.max_by("chart_list", "response_id").alias("chart_list"),
    ]
    return (
        dated_responses.groupBy(*_DAY_KEY)
        .agg(*latest_aggs)
        .withColumn("chart_date", format_compact_date("day"))
    )


def get_stored_rows(chart: DataFrame, daily_lists: DataFrame) -> DataFrame:
    """Return the stored rows matching each list's market and day, with the list's response ID as ``replaced_by``."""
    dated_rows = chart.select(*DAILY_CHART.names, parse_date("chart_date").alias("day"))
    replacements = daily_lists.select(
        *_DAY_KEY, F.col("response_id").alias("replaced_by")
    )
    candidates, _ = split_by_bloom_filter(dated_rows, replacements, _DAY_KEY)
    return join_group_summary(candidates, replacements, _DAY_KEY, "inner").drop("day")


def find_changed_lists(daily_lists: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Find the lists whose entries differ from their stored rows in line order. Lists with no stored rows are skipped.

    Rows are counted first and only collected into an array when the count matches the list size, so a day
    that was appended many times never has to fit in a single task.
    """
    stored = stored_rows.withColumnRenamed("replaced_by", "response_id")
    with_counts = daily_lists.join(stored.groupBy("response_id").count(), "response_id")
    stored_fields = ", ".join(f"coalesce({column}, '')" for column in FEED_FIELDS)
    same_size_lists = (
        stored.join(
            with_counts.filter("count = size(chart_list)").select("response_id"),
            "response_id",
            "left_semi",
        )
        .groupBy("response_id")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(line_no, array({stored_fields}) AS texts))).texts AS stored"
            )
        )
    )
    entry_fields = ", ".join(
        f"coalesce(entry.{field}, '')" for field in FEED_FIELDS.values()
    )
    joined = with_counts.join(same_size_lists, "response_id", "left")
    return joined.filter(
        f"NOT stored <=> transform(chart_list, entry -> array({entry_fields}))"
    ).select(*daily_lists.columns)


def build_numbered_rows(daily_lists: DataFrame, last_line_no: int) -> DataFrame:
    """Explode the lists into chart rows, numbered consecutively after ``last_line_no`` by market, day and position.

    Both windows stay small: the per-market window has one row per day, and the global window one row per market.
    """
    market_sizes = daily_lists.groupBy("market_id").agg(
        F.sum(F.size("chart_list")).alias("entries")
    )
    market_offset = (
        F.sum("entries").over(Window.orderBy("market_id")) - F.col("entries")
    ).alias("before")
    offset_in_market = F.sum(F.size("chart_list")).over(
        Window.partitionBy("market_id").orderBy("day")
    ) - F.size("chart_list")
    start_offsets = join_group_summary(
        daily_lists, market_sizes.select("market_id", market_offset), ["market_id"]
    ).select(
        "response_id",
        (F.col("before") + offset_in_market + last_line_no).alias("start"),
    )
    rows = feed.chart_rows(daily_lists).join(start_offsets, "response_id")
    return rows.withColumn("line_no", F.col("start") + F.col("list_pos")).drop("start")
