"""Test that streaming results match batch results regardless of arrival order, micro-batching and restarts."""

from __future__ import annotations

import datetime
import shutil
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from launchcurve.errors import NoUsableModelError
from launchcurve.queries import load_sql
from launchcurve.sources import tables
from launchcurve.streaming import feeds, films
from launchcurve.streaming.runner import TriggerConfig
from tests import rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import fail_after_batch

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_landing_files(
    data_dir: str, table: tables.Table, landing_dir: Path, num_files: int
) -> None:
    arrow_table = pq.read_table(table.location(data_dir))
    for file_index, row_indices in enumerate(
        np.array_split(np.arange(len(arrow_table)), num_files)
    ):
        pq.write_table(
            arrow_table.take(row_indices), landing_dir / f"{file_index}.parquet"
        )


def test_forecasts_match_batch_when_models_are_too_large_to_broadcast(
    spark, odd_dir, landing, tmp_path, no_model_is_small
):
    write_landing_files(odd_dir, tables.FORECAST_REQUESTS, landing, 3)
    forecast_table = films.stream_forecasts(
        spark, str(landing), odd_dir, str(tmp_path), ONE_FILE_PER_BATCH
    )
    assert_matches_sql(forecast_table.read(), "forecast_batch", odd_dir)


@pytest.mark.parametrize("files_per_batch", [1, 2], ids=["two batches", "one batch"])
def test_padded_dates_are_deduplicated_regardless_of_batch_size(
    spark, landing, tmp_path, monkeypatch, files_per_batch
):
    monkeypatch.setattr(feeds, "COMPACT_AFTER", 1)
    archive_dir = rows.write(
        tmp_path,
        tables.DAILY_CHART,
        [{"line_no": 1, "market_id": 1, "chart_date": "20250202\t"}],
    )
    for file_stem, dates_by_id in (
        ("a", {2: " 20250101", 3: "20250101"}),
        ("b", {1: " 20250101", 4: " 20250202"}),
    ):
        responses = [
            rows.make_response(
                response_id, date, rows.make_response_body({"movie_cd": "1"})
            )
            for response_id, date in dates_by_id.items()
        ]
        pq.write_table(
            rows.to_arrow_table(tables.CHART_RESPONSES, responses),
            landing / f"{file_stem}.parquet",
        )
    stream_args = (
        spark,
        str(landing),
        str(tmp_path / "store"),
        archive_dir,
        TriggerConfig(files_per_batch),
    )
    with pytest.raises(StreamingQueryException, match="Stopped"), fail_after_batch():
        feeds.stream_chart(*stream_args)
    appended_df = feeds.stream_chart(*stream_args).appended()
    assert_same_rows(
        appended_df.select("chart_date", "response_id"),
        [(" 20250101", 1), ("20250101", 3)],
    )


def test_late_response_merges_two_collection_runs(
    spark, landing, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "COMPACT_AFTER", 1)

    def ingest_and_get_runs(
        file_name: str, minute_offsets_by_id: dict[int, int]
    ) -> list[tuple]:
        responses = [
            rows.make_response(
                response_id,
                "20250101",
                None,
                fetched_at=rows.NOON + datetime.timedelta(minutes=offset),
            )
            for response_id, offset in minute_offsets_by_id.items()
        ]
        pq.write_table(
            rows.to_arrow_table(tables.CHART_RESPONSES, responses), landing / file_name
        )
        table = feeds.stream_collection_runs(spark, str(landing), str(tmp_path))
        return sorted(
            table.read().select("first_response_id", "calls", "run_seconds").collect()
        )

    assert ingest_and_get_runs("a.parquet", {1: 0, 3: 60, 4: 91}) == [
        (1, 1, 0.0),
        (3, 1, 0.0),
        (4, 1, 0.0),
    ]
    assert ingest_and_get_runs("b.parquet", {2: 30, 3: 60}) == [
        (1, 3, 3600.0),
        (4, 1, 0.0),
    ]


def test_extreme_request_values_yield_null_forecast_without_failing_stream(
    spark, odd_dir, landing, tmp_path
):
    rows.write(
        landing,
        tables.FORECAST_REQUESTS,
        [rows.make_request(1, [2**63 - 1] * 7), rows.make_request(2, [5] * 7)],
    )
    forecasts_df = films.stream_forecasts(
        spark, str(landing), odd_dir, str(tmp_path)
    ).read()
    assert {
        row.request_id: row.forecast is not None for row in forecasts_df.collect()
    } == {1: False, 2: True}


def test_opening_forecasts_raise_without_usable_model(
    spark, odd_dir, landing, tmp_path
):
    shutil.copy(tables.MODEL_CONFIGS.location(odd_dir), tmp_path)
    rows.write(tmp_path, tables.MODEL_WEIGHTS, [])
    with pytest.raises(NoUsableModelError):
        films.stream_opening_forecasts(
            spark, str(landing), str(tmp_path), str(tmp_path / "output")
        )
