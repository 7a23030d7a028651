"""A Parquet table partitioned by month, with crash-safe writes."""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from launchcurve.errors import ConcurrentCommitError
from launchcurve.sources import files
from launchcurve.sources.commits import Commit, CommitLog
from launchcurve.sources.scratch import changed_settings
from launchcurve.sources.splits import read_in_splits

_REWRITE_KINDS = COMPACTION, REPLACEMENT = "compaction", "replacement"

# Streaming jobs compact after this many commits. Only partitions with multiple files below this size are compacted.
COMPACT_AFTER = 16
SMALL_FILE_BYTES = 16 << 20

_ROWS = "rows"
_RECORD = "record"
_NOTES = "notes.json"
_IN_PLACE = "_IN_PLACE"
# There are few monthly partitions, so list them on the driver instead of launching a Spark job.
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
}
# Each month writes a file regardless of its row count, so parallelise small writes too.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class MonthlyTable:
    """A plain Parquet table under ``rows``, with ``month=`` partitions that Spark can discover and prune.

    Each change is staged next to the table, committed, and only then applied: appended files are moved in,
    and rewritten months overwrite their partitions. If a job fails in between, readers use the staged data
    and a later writer applies it. A writer fails if another writer commits first.
    Appends may run concurrently with a rewrite, but only one job should rewrite at a time.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, month: Column
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.month = month
        self._log = CommitLog(spark, location)
        self._table = files.join(location, _ROWS)
        self._open()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return len(self.commits)

    def months_of(self, df: DataFrame) -> list[str]:
        """Return the distinct months in ``df``. Their cardinality is low enough to collect to the driver."""
        return df.agg(F.collect_set(self.month)).first()[0]

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given months."""
        return self._stored(months).select(*self.schema.names)

    def added_since(self, version: int) -> DataFrame:
        """Return rows added after ``version``, scanning only the affected partitions."""
        new_commits = [
            commit for commit in self.commits[version:] if commit.kind != COMPACTION
        ]
        months = {
            month for commit in new_commits for month in self._about(commit)["months"]
        }
        return (
            self._stored(months)
            .filter(F.col("added_by") > version)
            .select(*self.schema.names)
        )

    def replaced_since(self, version: int) -> list[str]:
        """Return the months that may have had rows deleted after ``version``."""
        replacements = [
            commit for commit in self.commits[version:] if commit.kind == REPLACEMENT
        ]
        return sorted(
            {
                month
                for commit in replacements
                for month in self._about(commit)["months"]
            }
        )

    def note(self, notes: Mapping) -> None:
        """Update the caller-defined metadata (``notes``) in a metadata-only commit."""
        self._commit("note", None, notes=lambda _: notes)

    def append(
        self,
        df: DataFrame,
        metric_exprs: Collection[str] = (),
        notes: Callable[[Row], dict] = lambda _: {},
    ) -> None:
        """Append rows in one commit. ``notes`` maps the observed ``metric_exprs`` results to metadata updates."""
        self._commit("append", self._as_added(df), metric_exprs, notes)

    def replace(
        self,
        months: Collection[str],
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        notes: Mapping,
        record: DataFrame | None = None,
    ) -> None:
        """Rewrite the given months in one commit, deleting rows that match ``deletes_df`` and adding ``inserts_df``.

        Each month must have at least one inserted row. ``record`` is an optional audit table stored with the commit.
        """
        self.finish()
        merged_df = (
            self._stored(months)
            .join(deletes_df, deletes_df.columns, "left_anti")
            .unionByName(self._as_added(inserts_df))
        )
        self._commit(REPLACEMENT, merged_df, notes=lambda _: notes, record=record)

    def records(self) -> DataFrame | None:
        """Return the audit records of all replacement commits, or None if there are none."""
        record_paths = [
            files.join(commit.folder, _RECORD)
            for commit in self.commits
            if commit.kind == REPLACEMENT
        ]
        locations = [
            location for location in record_paths if files.exists(self.spark, location)
        ]
        return self.spark.read.parquet(*locations) if locations else None

    def compact(self, min_commits: int = 0) -> None:
        """Compact partitions with multiple small files, once ``min_commits`` commits follow the last compaction.

        If a concurrent append commits first, retry with its rows included.
        """
        last_compacted_version = max(
            (commit.number + 1 for commit in self.commits if commit.kind == COMPACTION),
            default=0,
        )
        while self.version - last_compacted_version >= min_commits:
            self.finish()
            if not (months := self._scattered_months()):
                return
            try:
                return self._commit(COMPACTION, self._stored(months))
            except ConcurrentCommitError:
                self._open()

    def finish(self) -> None:
        """Apply pending commits left by interrupted jobs. This counts as a rewrite for concurrency purposes."""
        self._put_in_place(rewrites_too=True)

    def _open(self) -> None:
        self.commits = self._log.commits()
        self.notes = self._about(self.commits[-1])["notes"] if self.commits else {}

    def _about(self, commit: Commit) -> dict:
        return json.loads(
            files.read_text(self.spark, files.join(commit.folder, _NOTES))
        )

    def _as_added(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self.schema.names,
            F.lit(self.version + 1).alias("added_by"),
            self.month.alias("month"),
        )

    def _commit(
        self,
        kind: str,
        df: DataFrame | None,
        metric_exprs: Collection[str] = (),
        notes: Callable[[Row], dict] = lambda _: {},
        record: DataFrame | None = None,
    ) -> None:
        with self._log.commit(kind, self.version) as folder:
            metrics, observation = Row(months=[]), Observation()
            if df is not None:
                aggregates = [
                    F.collect_set("month").alias("months"),
                    *map(F.expr, metric_exprs),
                ]
                self._write(
                    df.hint("rebalance", "month").observe(observation, *aggregates),
                    files.join(folder, _ROWS),
                )
                metrics = Row(**observation.get)
            if record is not None:
                record.write.parquet(files.join(folder, _RECORD))
            commit_metadata = {
                "months": sorted(metrics.months),
                "notes": self.notes | notes(metrics),
            }
            files.write_text(
                self.spark, files.join(folder, _NOTES), json.dumps(commit_metadata)
            )
        self.commits, self.notes = [
            *self.commits,
            Commit(self.version, kind, folder),
        ], commit_metadata["notes"]
        self._put_in_place(rewrites_too=kind in _REWRITE_KINDS)
        if self.commits[-1] not in self._waiting():
            files.remove_temp_folder(self.spark, files.join(folder, _ROWS))

    def _write(self, df: DataFrame, location: str, mode: str = "error") -> None:
        sorted_df = df.sortWithinPartitions("month", self.schema.names[0])
        with changed_settings(df.sparkSession, _PARALLEL_WRITE_CONF):
            sorted_df.write.option("partitionOverwriteMode", "dynamic").parquet(
                location, mode, partitionBy="month"
            )

    def _waiting(self) -> list[Commit]:
        """Return the commits not yet applied to the table directory, oldest first."""

        def is_pending(commit: Commit) -> bool:
            return not files.exists(self.spark, files.join(commit.folder, _IN_PLACE))

        return list(itertools.takewhile(is_pending, reversed(self.commits)))[::-1]

    def _put_in_place(self, rewrites_too: bool) -> None:
        for commit in self._waiting():
            staging_path = files.join(commit.folder, _ROWS)
            if commit.kind not in _REWRITE_KINDS:
                files.move_matching(
                    self.spark, staging_path, "month=*/*.parquet", self._table
                )
            elif rewrites_too:
                self._write(self._scan(staging_path), self._table, "overwrite")
            else:
                # The rewrite job may still be running and would overwrite any files moved in now.
                return
            files.make_dirs(self.spark, files.join(commit.folder, _IN_PLACE))

    def _stored(self, months: Collection[str] | None) -> DataFrame:
        pending_commits = self._waiting()
        df = self._scan(self._table)
        for commit in pending_commits:
            if commit.kind in _REWRITE_KINDS:
                df = df.filter(~_month_filter(self._about(commit)["months"]))
            df = df.union(self._scan(files.join(commit.folder, _ROWS)))
        return df if months is None else df.filter(_month_filter(months))

    def _scan(self, folder: str) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema))
            .add("added_by", "integer")
            .add("month", "string")
        )
        if not files.exists(self.spark, folder):
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in storage_schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        with changed_settings(self.spark, _DRIVER_LISTING_CONF):
            return read_in_splits(self.spark, folder, storage_schema)

    def _scattered_months(self) -> list[str]:
        if not files.glob(self.spark, self._table, "month=*"):
            return []
        with changed_settings(self.spark, _DRIVER_LISTING_CONF):
            small_files_df = (
                self.spark.read.format("binaryFile")
                .load(self._table)
                .filter(F.col("length") < SMALL_FILE_BYTES)
            )
        return (
            small_files_df.groupBy("month")
            .count()
            .filter("count > 1")
            .agg(F.collect_list("month"))
            .first()[0]
        )


def _month_filter(months: Collection[str]) -> Column:
    return F.expr(f"month IN ({', '.join(map(repr, months))})" if months else "false")
