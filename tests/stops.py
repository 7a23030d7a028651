"""Fault injection helpers that fail a job just before or just after a commit."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest import mock

from launchcurve.sources import files
from launchcurve.sources.commits import COMMIT_MARKER
from launchcurve.streaming import runner


class Stopped(Exception):
    pass


def fail_before_commit(path_substring: str) -> AbstractContextManager:
    """Raise ``Stopped`` instead of committing any directory whose path contains ``path_substring``."""
    write_text = files.write_text

    def write_or_fail(spark, location: str, text: str = "") -> None:
        if location.endswith(COMMIT_MARKER) and path_substring in location:
            raise Stopped(location)
        write_text(spark, location, text)

    return mock.patch.object(files, "write_text", write_or_fail)


def fail_after_batch() -> AbstractContextManager:
    """Raise ``Stopped`` after a micro-batch is written but before Spark commits it to the checkpoint."""
    run = runner.run

    def run_with_failure(stream, location: str, write_batch, pace) -> None:
        def write_then_fail(batch_df, batch_id: int) -> None:
            write_batch(batch_df, batch_id)
            raise Stopped(location)

        run(stream, location, write_then_fail, pace)

    return mock.patch.object(runner, "run", run_with_failure)
