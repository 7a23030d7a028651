"""Run a resumable pipeline of document stages, so that an interrupted run loses at most one stage's work."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from launchcurve.errors import JobError
from launchcurve.llm.frames import write_new
from launchcurve.sources import files
from launchcurve.sources.commits import CommitLog

log = logging.getLogger(__name__)

_ORIGIN_FILE = "_origin"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, work_dir: str
) -> DataFrame:
    """Run named stages in order on file-backed documents. Each output is committed under ``work_dir`` and read back.

    Outputs are stored as Parquet. Committed stages are skipped, and partially written output is never read.
    Raises ``JobError`` if the directory holds results from different input files or stage names.
    An input file overwritten in place is not detected, so use a new directory in that case.
    """
    spark = docs.sparkSession
    commit_log = CommitLog(spark, work_dir)
    fingerprint = hashlib.sha256("\n".join(sorted(docs.inputFiles())).encode())
    for index, (name, stage) in enumerate(stages):
        fingerprint.update(f"\n{name}".encode())
        if not commit_log.find(index):
            with commit_log.commit("stage", index) as stage_dir:
                write_new(stage(spark, docs, data_dir), stage_dir)
                files.write_text(
                    spark, files.join(stage_dir, _ORIGIN_FILE), fingerprint.hexdigest()
                )
        stage_dir = commit_log.find(index).folder
        if (
            files.read_text(spark, files.join(stage_dir, _ORIGIN_FILE))
            != fingerprint.hexdigest()
        ):
            raise JobError(f"{work_dir} holds the results of other documents or stages")
        docs = spark.read.parquet(stage_dir)
        if log.isEnabledFor(logging.INFO):
            log.info("%s kept %s documents, in %s", name, docs.count(), stage_dir)
    return docs
