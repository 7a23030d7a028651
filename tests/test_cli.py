"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from launchcurve import cli
from launchcurve.sources.tables import (
    CHART_RESPONSES,
    DAILY_CHART,
    FORECAST_REQUESTS,
    MARKETS,
)


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_pipeline_runs_end_to_end(spark, tiny_dir, tmp_path):
    input_args = f"--markets {MARKETS.location(tiny_dir)} --responses {CHART_RESPONSES.location(tiny_dir)}"
    commands = [
        f"collect {input_args} --archive {DAILY_CHART.location(tiny_dir)} --store {tmp_path}/chart --run-date 2026-01-01",
        f"preprocess --chart {tmp_path}/chart --output {tmp_path}",
        f"derive-features --first-weeks {tmp_path}/first_weeks.parquet --output {tmp_path}",
        f"final-fit --films {tmp_path}/film_features.parquet --output {tmp_path} --hidden-units 8 --model-id 107",
        f"forecast --requests {FORECAST_REQUESTS.location(tiny_dir)} --models {tmp_path}/models --output {tmp_path}",
    ]
    assert [cli.main(command.split(), spark) for command in commands] == [0] * len(
        commands
    )
    forecasts_df = spark.read.parquet(f"{tmp_path}/forecasts.parquet").filter(
        "status = 'ok'"
    )
    assert {row.model_id for row in forecasts_df.collect()} == {107}


def test_failed_job_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert (
        cli.main(
            ["preprocess", "--chart", f"{tmp_path}/nowhere", "--output", str(tmp_path)],
            spark,
        )
        == 1
    )
    assert "nothing is stored at" in caplog.text
