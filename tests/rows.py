"""Factories for small test inputs. All films, titles and figures are synthetic."""

from __future__ import annotations

import datetime
import json
import math
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from launchcurve import schemas
from launchcurve.learning.network import tensor_layout
from launchcurve.sources.tables import Table

NOON = datetime.datetime(2025, 3, 5, 12)


def to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def write(data_dir: Path, table: Table, rows: Iterable[dict]) -> str:
    path = table.location(str(data_dir))
    pq.write_table(to_arrow_table(table, rows), path)
    return path


def make_film_run(
    film_code: str,
    open_date: datetime.date,
    days: Iterable[int] = range(1, 8),
    **overrides,
) -> list[dict]:
    """Return valid chart rows, without line numbers, for a film with 100 admissions a day."""
    defaults = {
        "market_id": 1,
        "movie_cd": film_code,
        "movie_nm": f"Film {film_code}",
        "open_dt": open_date.isoformat(),
    }
    measures = {
        "audi_cnt": "100",
        "scrn_cnt": "10",
        "show_cnt": "40",
        "chart_rank": "1",
        "rank_inten": "0",
    }
    return [
        defaults
        | measures
        | {
            "chart_date": f"{open_date + datetime.timedelta(day - 1):%Y%m%d}",
            "audi_acc": str(100 * day),
        }
        | overrides
        for day in days
    ]


def numbered(rows: Iterable[dict]) -> list[dict]:
    return [row | {"line_no": line_no} for line_no, row in enumerate(rows, 1)]


def make_response_body(*chart_rows: dict) -> str:
    fields = schemas.FEED_FIELDS.items()
    entries = [
        {field: row[column] for column, field in fields if column in row}
        for row in chart_rows
    ]
    return json.dumps({"boxOfficeResult": {"dailyBoxOfficeList": entries}})


def make_response(
    response_id: int, chart_date: str, text: str | None, **overrides
) -> dict:
    defaults = {"market_id": 1, "fetched_at": NOON, "attempt": 1, "http_status": 200}
    return (
        defaults
        | {"response_id": response_id, "chart_date": chart_date, "body": text}
        | overrides
    )


def make_request(
    request_id: int, daily_admissions: Iterable[int | None], **overrides
) -> dict:
    defaults = {"request_id": request_id, "requested_at": NOON, "model_id": 1}
    return (
        defaults | dict(zip(schemas.REQUEST_DAY_COLUMNS, daily_admissions)) | overrides
    )


def make_trial(
    trial_number: int,
    val_mae: float | None,
    hyperparameters: tuple = (0.001, 3, 128, 0.1, 32),
    **overrides,
) -> dict:
    defaults = {
        "trial_id": trial_number,
        "search_id": 1,
        "stage": 1,
        "trial": trial_number,
        "time_seconds": 1.0,
    }
    return (
        defaults
        | dict(zip(schemas.HYPERPARAMETER_NAMES, hyperparameters))
        | {"val_mae": val_mae}
        | overrides
    )


def search_space(**pool_overrides: list[float]) -> list[dict]:
    pools = {
        "learning_rate": [0.0001, 0.0005, 0.001, 0.005, 0.01],
        "num_layers": [2, 3, 4, 5],
        "hidden_units": [64, 128, 256, 512],
        "dropout_rate": [0.0, 0.1, 0.2, 0.3, 0.5],
        "batch_size": [16, 32, 64, 128],
    }
    return [
        {"param_name": name, "pool_pos": position, "param_value": float(value)}
        for name, values in (pools | pool_overrides).items()
        for position, value in enumerate(values, 1)
    ]


def make_model(
    model_id: int, num_layers: int = 2, hidden_units: int = 3, **overrides
) -> tuple[dict, list[dict]]:
    """Return a model config and random weights that match its architecture."""
    rng = np.random.default_rng(model_id)
    config = {
        "model_id": model_id,
        "saved_at": NOON,
        "feature_mean": rng.uniform(0, 100, 16).tolist(),
        "feature_std": rng.uniform(1e4, 1e5, 16).tolist(),
        "best_hyperparameters": dict(
            zip(
                schemas.HYPERPARAMETER_NAMES, (0.001, num_layers, hidden_units, 0.2, 32)
            )
        ),
        "test_performance": {"mae": 1000.0, "mape": 40.0, "r2": 0.5},
    }
    tensors = []
    for layer, name, shape in tensor_layout(num_layers, hidden_units):
        values = (
            rng.uniform(0.5, 1.5, math.prod(shape))
            if name == "bn_var"
            else rng.normal(0, 0.5, math.prod(shape))
        )
        tensors.append(
            {
                "model_id": model_id,
                "layer": layer,
                "tensor": name,
                "shape": shape,
                "vals": values.tolist(),
            }
        )
    tensors[-1]["vals"] = [8.0]
    return config | overrides, tensors


def make_learnable_weeks(count: int, seed: int = 0) -> list[dict]:
    """Return first-week rows whose target is a noisy function of audience size and daily retention."""
    rng, weeks = np.random.default_rng(seed), []
    for film_id in range(count):
        open_date = datetime.date(2015, 1, 1) + datetime.timedelta(
            int(rng.integers(5 * 365))
        )
        audience = math.exp(rng.normal(9, 0.8))
        retention = rng.uniform(0.75, 1.0)
        week = {
            "movie_cd": f"{film_id:06d}",
            "open_dt": f"{open_date:%Y%m%d}",
            "open_year": open_date.year,
        }
        for day in range(1, 8):
            measures = (
                audience * retention**day,
                audience**0.6,
                audience**0.75,
                rng.integers(1, 11),
                rng.integers(-2, 3),
            )
            week |= {
                f"day{day}_{name}": int(value)
                for name, value in zip(schemas.DAILY_MEASURES, measures)
            }
        target = int(audience / (1.04 - retention) * math.exp(rng.normal(0, 0.1)))
        weeks.append(week | {"open_month": open_date.month, "target_audience": target})
    return weeks
