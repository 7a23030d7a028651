"""Atomic commits on plain files, for jobs that must tolerate interruption at any point.

Each write goes to a new directory and is committed by renaming a marker that references the directory
to ``_commits/NUMBER``. Readers see only committed directories, so partial writes are never read and
retries start clean. Where rename is atomic, as on HDFS and local disks, only one concurrent writer can
commit a given number and the others fail. On object stores, use a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchcurve.errors import MissingInputError, ConcurrentCommitError
from launchcurve.sources import files
from launchcurve.sources.scratch import materialize

COMMIT_MARKER = "_COMMITTED"

_COMMITS_DIR = "_commits"
_KEYS = "_keys"


class Commit(NamedTuple):
    number: int
    kind: str
    folder: str


class CommitLog:
    """Log of the committed writes at a location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return self._claimed("*")

    def newest(self) -> Commit | None:
        return max(self.commits(), default=None)

    def find(self, number: int) -> Commit | None:
        return next(iter(self._claimed(str(number))), None)

    @contextmanager
    def commit(self, kind: str, number: int | None = None) -> Iterator[str]:
        """Yield a directory to write to, and commit it if the block exits without an exception."""
        if number is None:
            number = max((commit.number + 1 for commit in self.commits()), default=0)
        dir_name = f"{number:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        yield files.join(self.location, dir_name)
        staged_marker_dir = files.join(self.location, f"_claim-{dir_name}")
        files.write_text(
            self.spark, files.join(staged_marker_dir, dir_name, COMMIT_MARKER)
        )
        files.move(
            self.spark,
            staged_marker_dir,
            files.join(self.location, _COMMITS_DIR, str(number)),
        )
        recorded_commit = self.find(number)
        if not (recorded_commit and recorded_commit.folder.endswith(dir_name)):
            if recorded_commit:
                files.remove_temp_folder(
                    self.spark, files.join(self.location, dir_name)
                )
            raise ConcurrentCommitError(
                f"another job wrote to {self.location} in the meantime; run this one again"
            )

    def _claimed(self, number_pattern: str) -> list[Commit]:
        commits = []
        for marker_path in files.glob(
            self.spark, self.location, f"{_COMMITS_DIR}/{number_pattern}/[0-9]*-*-*"
        ):
            dir_name = marker_path.rpartition("/")[2]
            number, kind, _ = dir_name.split("-")
            commits.append(
                Commit(int(number), kind, files.join(self.location, dir_name))
            )
        return sorted(commits)

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            raise MissingInputError(f"nothing has been committed at {self.location}")
        return self.spark.read.parquet(*[commit.folder for commit in commits])


class AppendTable(CommitLog):
    """Append-only table of numbered batches. Appends are idempotent per batch number."""

    def read(self) -> DataFrame:
        return self._read(self.commits())

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append a batch and return it as stored. ``number`` defaults to the next commit number."""
        if number is not None and (existing_commit := self.find(number)):
            return self._read([existing_commit])
        with self.commit("rows", number) as commit_dir:
            df.write.parquet(commit_dir)
        return self.spark.read.schema(df.schema).parquet(commit_dir)


class KeyedTable(CommitLog):
    """Merge-on-read table in which upserted rows replace all earlier rows with the same key.

    An upsert writes only a delta. After ``compact_after`` deltas, the next upsert compacts the table into
    a full snapshot, so a read merges one snapshot with a bounded number of deltas. Snapshots are sorted by
    ``order`` so that filters on those columns can skip most of the data using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        compact_after: int = 16,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, location)
        self.keys = list(keys)
        self.compact_after = compact_after
        self.order = list(order)

    def read(self) -> DataFrame:
        live_commits = self._live_commits()
        return self._merge(
            self._read(live_commits[:1]),
            self._read(live_commits[1:]) if live_commits[1:] else None,
        )

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with ``df`` as a new snapshot."""
        with self.commit("snapshot", number) as commit_dir:
            # Materialize first: a global sort reads its input twice, once to sample the range partition bounds.
            (materialize(df).orderBy(*self.order) if self.order else df).write.parquet(
                commit_dir
            )
            files.write_text(
                self.spark, files.join(commit_dir, _KEYS), ",".join(self.keys)
            )

    def upsert(
        self, df: DataFrame, number: int | None = None, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete the keys in ``removed`` unless they also appear in ``df``."""
        live_commits = self._live_commits()
        if not live_commits:
            self.replace(df, number)
            return
        number = live_commits[-1].number + 1 if number is None else number
        changes_df = df.withColumn("_present", F.lit(True))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.select(*self.keys), allowMissingColumns=True
            )
        changes_df = changes_df.withColumn("_commit", F.lit(number).cast("long"))
        if len(live_commits) > self.compact_after:
            self.replace(self._merge(self.read(), materialize(changes_df)), number)
        else:
            with self.commit("changes", number) as commit_dir:
                changes_df.write.parquet(commit_dir)

    def _live_commits(self) -> list[Commit]:
        """Return the latest snapshot commit and all subsequent delta commits."""
        commits = self.commits()
        snapshot_indices = [
            index for index, commit in enumerate(commits) if commit.kind == "snapshot"
        ]
        return commits[snapshot_indices[-1] :] if snapshot_indices else []

    def _merge(self, snapshot_df: DataFrame, changes_df: DataFrame | None) -> DataFrame:
        if changes_df is None:
            return snapshot_df
        recency_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_commit"))
        )
        latest_df = changes_df.withColumn("_age", recency_rank).filter(
            "_age = 1 AND _present"
        )
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.select(*snapshot_df.columns).union(
            latest_df.select(*snapshot_df.columns)
        )


def read_committed(spark: SparkSession, location: str) -> DataFrame | None:
    """Read the ``KeyedTable`` or ``AppendTable`` at ``location``, or return None if there is neither."""
    first_commit = next(iter(CommitLog(spark, location).commits()), None)
    if first_commit and first_commit.kind == "snapshot":
        return KeyedTable(
            spark,
            location,
            files.read_text(spark, files.join(first_commit.folder, _KEYS)).split(","),
        ).read()
    return (
        AppendTable(spark, location).read()
        if first_commit and first_commit.kind == "rows"
        else None
    )
