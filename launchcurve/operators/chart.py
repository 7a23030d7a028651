"""Parsing, cleaning and row-level data quality checks for the raw chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchcurve.functions.numbers import total_sql, truncate_or_zero
from launchcurve.functions.text import (
    month_label,
    parse_date,
    parse_number,
    period_label,
    trim_whitespace,
)
from launchcurve.operators.grouped import evaluate_once
from launchcurve.schemas import DAILY_MEASURES, FEED_FIELDS, MEASURES

CLEAN_COLUMNS = (
    "line_no",
    "market_id",
    "movie_cd",
    "movie_nm",
    "chart_date",
    "open_dt",
    "day_offset",
    *MEASURES,
)

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def parse_chart_rows(chart: DataFrame) -> DataFrame:
    """Parse the dates and measures of every row, keeping the original strings in ``raw_`` columns.

    ``has_required`` is true when film code, opening date and admissions are present. Such rows get a
    ``day_offset`` if both dates are valid: 1 on the row's own opening date, lower for previews.
    """
    raw = chart.withColumnsRenamed(
        {name: f"raw_{name}" for name in ("chart_date", "open_dt", *MEASURES)}
    )
    has_required = "movie_cd != '' AND raw_open_dt != '' AND audi_cnt IS NOT NULL"
    return evaluate_once(
        raw,
        chart_date=parse_date("raw_chart_date"),
        open_dt=parse_date("raw_open_dt"),
        audi_cnt=parse_number("raw_audi_cnt"),
    ).withColumns(
        {name: parse_number(f"raw_{name}") for name in MEASURES if name != "audi_cnt"}
        | {
            "movie_nm": F.expr("nullif(movie_nm, '')"),
            "has_required": F.expr(has_required),
            "day_offset": F.expr(
                f"IF({has_required}, datediff(chart_date, open_dt) + 1, NULL)"
            ),
        }
    )


def filter_valid_rows(chart: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid parsed rows dated on or after their film's opening. Duplicates are kept."""
    candidates = chart.filter("movie_cd != '' AND open_dt != ''")
    return (
        parse_chart_rows(candidates)
        .filter("day_offset >= 1")
        .select(*CLEAN_COLUMNS, *extra_columns)
    )


def null_count_conditions() -> dict[str, Column]:
    """Map each count summed by ``null_report_agg`` to the condition under which a parsed row is counted."""
    conditions = {"row_count": F.lit(True)}
    for name in MEASURES:
        conditions[f"{name}_nulls"] = F.expr(f"{name} IS NULL")
        conditions[f"{name}_absent"] = F.expr(f"coalesce(raw_{name}, '') = ''")
    return conditions


def null_report_agg() -> Column:
    """Aggregate the counts defined by ``null_count_conditions`` into missing and unparseable totals per measure."""

    def measure_struct_sql(name: str) -> str:
        row_count, null_count, absent_count = map(
            total_sql, ("row_count", f"{name}_nulls", f"{name}_absent")
        )
        count_fields = f"{null_count} AS null_count, {absent_count} AS absent_count, {null_count} - {absent_count} AS junk_count"
        return f"struct('{name}' AS measure_name, {row_count} AS row_count, {count_fields})"

    return F.expr(f"array({', '.join(map(measure_struct_sql, MEASURES))}) AS nulls")


def build_null_profile(parsed_rows: DataFrame) -> DataFrame:
    """Return the ``null_report_agg`` result for parsed rows, with one row per measure."""
    counts = parsed_rows.agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in null_count_conditions().items()
        ]
    )
    return counts.agg(null_report_agg()).select(F.inline("nulls"))


def deduplicate_film_days(clean_rows: DataFrame) -> DataFrame:
    """Keep the first row by ``line_no`` for each film and day offset, and flag conflicting duplicates."""
    measures = list(DAILY_MEASURES.values())
    has_conflict = " OR ".join(f"min({name}) < max({name})" for name in measures)
    return (
        clean_rows.withColumns({name: truncate_or_zero(name) for name in measures})
        .groupBy("movie_cd", "day_offset")
        .agg(
            F.expr("min(line_no) AS line_no"),
            *[
                F.expr(f"min_by({name}, line_no) AS {name}")
                for name in ("chart_date", *measures)
            ],
            F.expr("count(*) AS copies"),
            F.expr(f"{has_conflict} AS conflicting"),
        )
    )


def find_cumulative_mismatches(clean_rows: DataFrame) -> DataFrame:
    """Find days where a film's cumulative admissions differ from the previous day's total plus that day's admissions."""
    daily = clean_rows.groupBy("market_id", "movie_cd", "chart_date").agg(
        *[
            F.expr(f"bigint(min_by({name}, line_no)) AS {name}")
            for name in ("audi_cnt", "audi_acc")
        ]
    )
    # Only one row per date remains, so each window partition is bounded by the number of dates.
    film_window = Window.partitionBy("market_id", "movie_cd").orderBy("chart_date")
    is_consecutive = F.lag("chart_date").over(film_window) == F.date_sub(
        "chart_date", 1
    )
    return (
        daily.withColumn(
            "previous_acc", F.when(is_consecutive, F.lag("audi_acc").over(film_window))
        )
        .selectExpr(
            "*",
            "audi_acc - previous_acc - audi_cnt AS discrepancy",
            "audi_acc < previous_acc AS fell",
        )
        .filter("discrepancy != 0")
    )


def estimate_distinct_counts(clean_rows: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct film and market counts per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for the coarser periods.
    """
    monthly_sketches = clean_rows.groupBy(
        F.year("chart_date").alias("year"), F.month("chart_date").alias("month")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.hll_sketch_agg("movie_cd", HLL_LG_CONFIG_K).alias("films"),
        F.hll_sketch_agg("market_id", HLL_LG_CONFIG_K).alias("active_markets"),
    )
    periods = monthly_sketches.rollup("year", "month").agg(
        F.sum("row_count").alias("row_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("films", "active_markets")
        ],
    )
    return periods.select(
        period_label("year", "month").alias("period"),
        "row_count",
        "films",
        "active_markets",
    )


def summarise_raw_chart(chart: DataFrame) -> DataFrame:
    """Summarise a raw chart per market and month: row count, distinct date strings, line range and text bytes."""
    text_bytes = " + ".join(
        f"bigint(coalesce(octet_length({name}), 0))"
        for name in ("chart_date", *FEED_FIELDS)
    )
    return chart.groupBy(
        "market_id", month_label("chart_date").alias("chart_month")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.count_distinct(F.nullif(trim_whitespace("chart_date"), F.lit(""))).alias(
            "stored_dates"
        ),
        F.expr("min(line_no) AS first_line"),
        F.expr("max(line_no) AS last_line"),
        F.expr(f"sum({text_bytes}) AS text_bytes"),
    )
