"""Tests for importing CSV files. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pytest
from launchcurve.plans import imports
from launchcurve.schemas import FEED_COLUMN_ALIASES
from launchcurve.sources.tables import FIRST_WEEKS, SEARCH_SPACE
from tests import rows
from tests.compare import assert_same_rows

HEADER = ",".join(imports.FEED_HEADER)
LOG_HEADER = "trial,learning_rate,num_layers,hidden_units,dropout_rate,batch_size,val_mae,val_mape,val_r2,time_seconds"


def write_files(base_dir: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content.encode())
    return str(base_dir)


def test_archive_is_fully_scanned_only_once(spark, tmp_path):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    weeks = [
        week | {"movie_nm": "", "unused": "x" * 5000}
        for week in rows.make_learnable_weeks(400)
    ]
    text = "\n".join(
        ",".join(map(str, line)) for line in [weeks[0], *map(dict.values, weeks)]
    )
    archive_dir = write_files(
        tmp_path / "archive", {f"{index}.csv": text for index in range(4)}
    )
    bytes_before = get_bytes_read()
    imports.import_film_archive(spark, archive_dir, str(tmp_path))
    assert 1 <= (get_bytes_read() - bytes_before) / (4 * len(text)) < 1.3


def test_film_archive_import_accepts_feed_column_aliases(spark, tmp_path):
    (week,) = rows.make_learnable_weeks(1)
    week |= {"movie_cd": "", "movie_nm": " Title "}
    lines = [
        ",".join(FEED_COLUMN_ALIASES.get(name, name) for name in week),
        ",".join(map(str, week.values())),
    ]
    archive_dir = write_files(tmp_path / "archive", {"weeks.txt": "\r\n".join(lines)})
    imports.import_film_archive(spark, archive_dir, str(tmp_path))
    assert_same_rows(
        FIRST_WEEKS.load(spark, str(tmp_path)), rows.make_df(spark, FIRST_WEEKS, [week])
    )
