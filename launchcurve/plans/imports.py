"""Jobs that import CSV files written by external collectors and hyperparameter tuners."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchcurve import schemas
from launchcurve.errors import JobError
from launchcurve.operators import search
from launchcurve.plans import report
from launchcurve.sources import csv_files, files, tables
from launchcurve.sources.chart_store import ChartStore
from launchcurve.sources.scratch import materialize

log = logging.getLogger(__name__)

FEED_HEADER = ["date", *schemas.FEED_FIELDS.values()]
# Missing-value markers written by spreadsheets, C libraries and DataFrame libraries.
COMMON_MISSING_VALUES = (
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


class FeedImportResult(NamedTuple):
    """The rows that an import appended, as stored, and the files that it rejected."""

    rows: DataFrame
    rejected: DataFrame


def import_feed_csv(
    spark: SparkSession,
    feed_csv: str,
    store: str,
    market_id: int | None = None,
    missing_values: Sequence[str] = (),
) -> FeedImportResult:
    """Append records to the chart store from CSV files whose header is ``date`` followed by the feed's field names.

    Files are either partitioned into ``market_id=N`` folders or all belong to the given market. They have no line
    numbers, so ingestion order follows file order, then record order. Files are sorted by
    name, numerically if the name is a number. Fields are stored as strings, or as null if they are empty,
    absent or one of ``missing_values``.

    Files that are empty or have a different header are listed in the store's ``rejected_files`` table. The
    store tracks each row's source file and record number, so a rerun imports only new files and appended records.
    """
    files.require_exists(spark, feed_csv)
    chart_store = ChartStore(spark, store)
    chunks = csv_files.read_chunks(spark, feed_csv)
    input_files = spark.createDataFrame(
        pa.table({"file": pa.array(chunks.inputFiles(), pa.string())})
    )
    if "market_id" not in chunks.columns:
        if market_id is None and not input_files.isEmpty():
            raise JobError(
                f"the files in {feed_csv} need a market: name one, or keep them in market_id=N folders"
            )
        chunks = chunks.withColumn("market_id", F.lit(market_id))
    market_col = F.col("market_id").cast("long")
    chunks = materialize(
        chunks.select(_source_file(), market_col, "content", "records_before", "header")
    )

    is_feed = (F.col("header") == F.lit(FEED_HEADER)).alias("is_feed")
    record_counts = materialize(
        chunks.groupBy("source_file", is_feed).agg(
            F.max(csv_files.last_record_no()).alias("size")
        )
    )
    rejected_files = (
        input_files.select(_source_file())
        .join(record_counts, "source_file", "left")
        .filter("is_feed IS NOT TRUE")
        .selectExpr(
            "source_file", "IF(is_feed IS NULL, 'empty', 'wrong_header') AS reason"
        )
    )

    def get_field_or_null(index: int) -> Column:
        return F.when(
            ~F.get("fields", index).isin("", *missing_values), F.get("fields", index)
        )

    records = csv_files.parse_records(
        chunks.join(
            _compute_import_offsets(record_counts.filter("is_feed"), chart_store),
            "source_file",
        )
    )
    new_rows = records.filter("record_no > imported").withColumns(
        {"line_no": F.col("line_before") + F.col("record_no")}
        | {
            name: get_field_or_null(index)
            for index, name in enumerate(["chart_date", *schemas.FEED_FIELDS])
        }
    )
    result = FeedImportResult(
        chart_store.append_numbered(new_rows),
        tables.save_and_reload_table(rejected_files, store, "rejected_files"),
    )
    if rejected_count := result.rejected.count():
        log.warning(
            "%s files were rejected; see %s",
            rejected_count,
            tables.table_location(store, "rejected_files"),
        )
    return result


def import_film_archive(spark: SparkSession, films: str, output: str) -> DataFrame:
    """Convert a first-week or feature CSV, with either the feed's column names or ours, into a typed table.

    The table type is detected from the header. Values are imported as is; features are not recomputed.
    """
    table = tables.detect_film_table(spark, films, as_csv=True)
    return tables.save_and_reload_table(
        table.read_csv(spark, films), output, table.name
    )


def import_search_logs(
    spark: SparkSession, stage_logs: str, search_space: str, output: str
) -> DataFrame:
    """Convert raw CSV stage logs into a trial log, and write each search's top trials, grid candidates and reports.

    Each log has ``trial``, the parameters, the metrics and ``time_seconds``, and is stored in a
    ``search_id=N/stage=K`` partition folder. A search may be missing a stage. The top trials and the candidates
    are written as one CSV file per search.
    """
    raw_trials = tables.STAGE_LOG.read_csv(spark, stage_logs).withColumn(
        "trial_id", F.monotonically_increasing_id()
    )
    trial_log = tables.save_and_reload_table(
        raw_trials.select(*schemas.TRIAL_LOG.names), output, tables.TRIAL_LOG.name
    )
    top_trials = materialize(search.get_top_trials(trial_log))
    report.export_top_trials(top_trials, output)
    report.export_candidates(
        search.build_grid_candidates(
            top_trials, tables.SEARCH_SPACE.read(spark, search_space)
        ),
        output,
    )
    report.publish_reports(trial_log, output)
    return trial_log


def _source_file() -> Column:
    """Normalise the file URI, since listings and scans format a URI without a host differently."""
    return F.replace("file", F.lit(":///"), F.lit(":/")).alias("source_file")


def _compute_import_offsets(
    record_counts: DataFrame, chart_store: ChartStore
) -> DataFrame:
    """For each file with new records, return the count already ``imported`` and the offset from record to line numbers."""
    stored_by_file = (
        chart_store.appended().filter("source_file IS NOT NULL").groupBy("source_file")
    )
    import_progress = record_counts.join(
        stored_by_file.agg(F.max("record_no").alias("imported")), "source_file", "left"
    )
    pending_files = import_progress.fillna({"imported": 0}).filter("size > imported")
    file_name = F.substring_index("source_file", "/", -1)
    # An unpartitioned window is acceptable here, as there is only one row per file.
    file_window = Window.orderBy(
        F.substring_index(file_name, ".", 1).try_cast("long").asc_nulls_last(),
        file_name,
        "source_file",
    )
    line_offset = (
        F.sum(F.col("size") - F.col("imported")).over(file_window)
        - F.col("size")
        + chart_store.last_line()
    )
    return materialize(
        pending_files.select(
            "source_file", "imported", line_offset.alias("line_before")
        )
    )
