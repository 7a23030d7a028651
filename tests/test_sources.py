"""Tests for CSV round trips, commit-log tables, model persistence and scratch directories."""

from __future__ import annotations

import csv
import json
import math
import random
import threading
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from types import SimpleNamespace

import pytest

from launchcurve.errors import JobError, MissingColumnsError, MissingInputError
from launchcurve.sources import csv_files, scratch, tables
from launchcurve.sources.commits import AppendTable, CommitLog, KeyedTable
from launchcurve.sources.model_store import Models, load_models, save_models
from launchcurve.sources.tables import (
    DAILY_CHART,
    FORECAST_REQUESTS,
    MODEL_CONFIGS,
    MODEL_WEIGHTS,
    TRIAL_LOG,
)
from tests import rows
from tests.compare import assert_same_rows
from tests.stops import Stopped, fail_before_commit


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = [
        "",
        *" \t\r\n\",\\#'a가🎬\N{COMBINING ACUTE ACCENT}\N{LINE SEPARATOR}\N{BYTE ORDER MARK}\x00",
    ]
    texts = sorted(
        {"".join(combination) for combination in product(characters, repeat=3)}
    )
    chart_rows = rows.numbered(
        {"market_id": 1, "movie_nm": text, "movie_cd": text} for text in texts
    )
    tables.save_and_reload_table(
        rows.make_df(spark, DAILY_CHART, chart_rows),
        str(tmp_path),
        DAILY_CHART.name,
        "csv",
    )
    reloaded_rows = (
        DAILY_CHART.read(spark, DAILY_CHART.location(str(tmp_path), "csv"))
        .orderBy("line_no")
        .collect()
    )
    assert [(row.movie_nm, row.movie_cd) for row in reloaded_rows] == [
        (text or None, text or None) for text in texts
    ]


@pytest.mark.parametrize("block_lines", [1, 3])
def test_chunked_csv_read_matches_whole_file_read(
    spark, settings, monkeypatch, tmp_path, block_lines
):
    # Generate synthetic files with random combinations of quotes and line endings.
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        ',"',
        '",',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "가",
        "\N{BYTE ORDER MARK}",
    ]
    for index in range(12):
        prefix = rng.choice(["", "\N{BYTE ORDER MARK}", "\n\r\n\n\n"])
        suffix = ["", "\r", "\n"][index % 3]
        text = f'{prefix}a,"b\n{index}"\r\n{"".join(rng.choices(tokens, k=60 * index))}end{suffix}'
        (tmp_path / f"market_id={index}").mkdir()
        (tmp_path / f"market_id={index}" / "chart.csv").write_bytes(text.encode())

    def collect_records(df) -> list:
        return (
            csv_files.parse_records(df.withColumn("names", df.header))
            .orderBy("file", "record_no")
            .collect()
        )

    expected = collect_records(csv_files.read_chunks(spark, str(tmp_path)))
    monkeypatch.setattr(csv_files, "PIECE_BYTES", 200)
    monkeypatch.setattr(csv_files, "BLOCK_LINES", block_lines)
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    ):
        chunks_df = csv_files.read_chunks(spark, str(tmp_path))
    assert chunks_df.count() > 100
    assert collect_records(chunks_df) == expected


def test_csv_matches_columns_by_name_and_allows_missing_optional_columns(
    spark, tmp_path
):
    path = tmp_path / "requests.csv"
    header = "model_id,day1,day2,day3,day4,day5,day6,day7,note,request_id,requested_at"
    path.write_text(f"{header}\n9,1,2,x,4,5,6,7,a,5,2025-03-05 12:00:00\n")
    expected_df = rows.make_df(
        spark,
        FORECAST_REQUESTS,
        [rows.make_request(5, [1, 2, None, 4, 5, 6, 7], model_id=9)],
    )
    assert_same_rows(FORECAST_REQUESTS.read(spark, str(path)), expected_df)


@pytest.mark.parametrize("table_format", tables.FORMATS)
def test_reading_missing_or_empty_directory_raises(spark, tmp_path, table_format):
    table_dir = tmp_path / f"chart.{table_format}"
    with pytest.raises(MissingInputError, match="nothing is stored"):
        DAILY_CHART.read(spark, str(table_dir))
    table_dir.mkdir()
    with pytest.raises(MissingInputError, match="no table"):
        DAILY_CHART.read(spark, str(table_dir))


def test_keyed_table_preserves_upserts_across_compaction(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2), {}
    for step in range(6):
        upserts, removed_keys = {step % 4: [step, -1], 7: [step]}, [(step + 1) % 4, 7]
        pairs = [(key, value) for key, values in upserts.items() for value in values]
        table.upsert(
            spark.createDataFrame(pairs, "key INT, value INT"),
            removed=spark.createDataFrame([(key,) for key in removed_keys], "key INT"),
        )
        expected = {
            key: values for key, values in expected.items() if key not in removed_keys
        } | upserts
        assert_same_rows(
            table.read(),
            [(key, value) for key, values in expected.items() for value in values],
        )
    assert [commit.kind for commit in table.commits()] == [
        "snapshot",
        "changes",
        "changes",
    ] * 2


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "with space, and comma"))
    with pytest.raises(MissingInputError):
        table.read()
    for batch_id in (0, 1, 1):
        table.append(spark.range(3), batch_id)
    assert table.read().count() == 6


def test_only_one_concurrent_writer_commits_the_same_version(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    barrier = threading.Barrier(2)

    def write(kind: str) -> None:
        with commit_log.commit(kind, 0):
            barrier.wait()

    with ThreadPoolExecutor(2) as pool:
        futures = {kind: pool.submit(write, kind) for kind in ("first", "second")}
    (winner,) = commit_log.commits()
    assert futures.pop(winner.kind).exception() is None
    assert isinstance(futures.popitem()[1].exception(), JobError)


@pytest.mark.parametrize("endings", [("\r\n", "\n"), ("\n", "\r\n")])
def test_csv_line_endings_and_headers_are_detected_per_file(spark, tmp_path, endings):
    table_dir = tmp_path / "search_space.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_text(
        "pool_pos,param_value,param_name\n1,0.5,a\n2.0,inf,b\n", newline=endings[0]
    )
    (table_dir / "b.csv").write_text(
        'param_name,param_value,pool_pos\n"c",,"3"\n', newline=endings[1]
    )
    assert_same_rows(
        tables.SEARCH_SPACE.read(spark, str(table_dir)),
        [("a", 1, 0.5), ("b", 2, math.inf), ("c", 3, None)],
    )
    (table_dir / "c.csv").write_text("param_name\nd\n")
    with pytest.raises(
        MissingColumnsError, match="c.csv lacks required columns: pool_pos, param_value"
    ):
        tables.SEARCH_SPACE.read(spark, str(table_dir))


def make_models(spark, model_id: int) -> Models:
    config, tensors = rows.make_model(model_id)
    return Models(
        rows.make_df(spark, MODEL_CONFIGS, [config]),
        rows.make_df(spark, MODEL_WEIGHTS, tensors),
    )


def test_interrupted_save_leaves_previous_model_intact(spark, tmp_path):
    def assert_stored_model(model_id: int) -> None:
        for loaded_df, expected_df in zip(
            load_models(spark, str(tmp_path)), make_models(spark, model_id)
        ):
            assert_same_rows(loaded_df, expected_df, tolerance=0)

    save_models(make_models(spark, 1), str(tmp_path))
    with pytest.raises(Stopped), fail_before_commit("-models-"):
        save_models(make_models(spark, 2), str(tmp_path))
    assert_stored_model(1)
    save_models(make_models(spark, 3), str(tmp_path))
    assert_stored_model(3)


def test_metadata_is_plain_json(spark, tmp_path):
    save_models(make_models(spark, 1), str(tmp_path))
    metadata = json.loads(
        "".join(
            path.read_text() for path in tmp_path.glob("*/model_configs.json/*.json")
        )
    )
    assert metadata["feature_mean"] == rows.make_model(1)[0]["feature_mean"]
    assert metadata["test_performance"] == {"mae": 1000.0, "mape": 40.0, "r2": 0.5}


@pytest.mark.parametrize(
    "present", [MODEL_CONFIGS, MODEL_WEIGHTS], ids=["no weights", "no metadata"]
)
def test_load_models_requires_both_configs_and_weights(spark, tmp_path, present):
    rows.write(tmp_path, present, [])
    with pytest.raises(MissingInputError):
        load_models(spark, str(tmp_path))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "work").startswith(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
