"""Tests for the shuffle volume and per-task data size of chart jobs."""

from __future__ import annotations

import datetime

import pytest

from launchcurve.operators import grouped
from launchcurve.operators.chart import parse_chart_rows
from launchcurve.queries import chart as chart_queries
from launchcurve.sources import splits
from launchcurve.sources.tables import CHART_RESPONSES, DAILY_CHART
from tests import rows
from tests.compare import assert_same_rows
from tests.traffic import traffic

NUM_FILMS = 3_000


@pytest.fixture(scope="module")
def chart_dir(spark, tmp_path_factory) -> str:
    """Write one week of chart rows per film, each film in its own market, as about 2.8 MB of small row groups."""
    data_dir = str(tmp_path_factory.mktemp("chart"))
    column_exprs = {
        "line_no": "id + 1",
        "market_id": "id DIV 7",
        "chart_date": "string(20250101 + id % 7)",
        "open_dt": "'2025-01-01'",
        "movie_cd": "string(id DIV 7)",
        "movie_nm": "sha2(string(id), 512)",
    }
    columns = [
        f"{column_exprs.get(name, 'string(id % 7)')} AS {name}"
        for name in DAILY_CHART.schema.names
    ]
    chart_df = spark.range(7 * NUM_FILMS, numPartitions=1).selectExpr(*columns)
    chart_df.write.option("parquet.block.size", 1 << 16).parquet(
        DAILY_CHART.location(data_dir)
    )
    return data_dir


@pytest.fixture
def as_if_large(monkeypatch, settings):
    monkeypatch.setattr(splits, "SPLIT_BYTES", 1 << 17)
    conf_overrides = {
        "files.openCostInBytes": "1",
        "files.minPartitionNum": "2",
        "autoBroadcastJoinThreshold": "-1",
    }
    with settings(
        {f"spark.sql.{name}": value for name, value in conf_overrides.items()}
    ):
        yield


def test_anti_join_keeps_rows_whose_hashes_collide_with_removed_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(grouped, "_BITMAP_WORD_BITS", 1)
    keys_df = spark.range(300).selectExpr("nullif(id % 150, 0) AS key")
    removed_df = spark.range(50).selectExpr("int(nullif(id, 0)) AS key")
    assert_same_rows(
        grouped.without(keys_df, removed_df), keys_df.filter("key IS NULL OR key >= 50")
    )


def test_film_days_dedup_uses_small_splits_without_changing_session_conf(
    spark, chart_dir, as_if_large
):
    conf_before = spark.conf.getAll
    film_days_df = chart_queries.film_days_dedup(spark, chart_dir)
    assert film_days_df.sparkSession is spark and spark.conf.getAll == conf_before
    with traffic(spark) as metrics:
        assert film_days_df.filter("copies = 1").count() == 7 * NUM_FILMS
    assert metrics.most_tasks >= 20
