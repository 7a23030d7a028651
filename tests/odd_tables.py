"""Small random tables of edge-case values. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import datetime
import math
from pathlib import Path
from random import Random

from launchcurve import schemas
from launchcurve.sources import tables
from tests import rows

START_DATE = datetime.date(2025, 11, 20)
INVALID_NUMBERS = [None, "", " ", "x", "NaN", "inf", "12d", "1,234", "１２", "1e15"]
NONSTANDARD_NUMBERS = ["12.7", "-0.9", "120e-1", "+5", "\t7\n", "5.", ".5"]
EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "2025",
    "20250230",
    "2025/12/01",
    "2025-12-1",
    "00001201",
    "2025120",
    "19000101",
    "20251201 ",
]
EDGE_CASE_TITLES = [
    None,
    "",
    " 가을 ",
    'a, "b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "é 🎬",
    "#1",
    "NaN",
    "x" * 3000,
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
MALFORMED_BODIES = [
    None,
    "",
    "<html>closed</html>",
    "null",
    "[]",
    "{}",
    '{"boxOfficeResult": null}',
    '{"BoxOfficeResult": {}}',
    '{"boxOfficeResult": 3}',
    '{"boxOfficeResult": {}}',
    '{"boxOfficeResult": {"dailyBoxOfficeList": []}}',
    '{"boxOfficeResult": {"dailyBoxOfficeList": [{}, 1]}}',
    '{"boxOfficeResult": {"dailyBoxOfficeList": [{}, null]}}',
    '{"boxOfficeResult": {"dailyBoxOfficeList": [{"rank": "1"}, {"ra',
    '{"boxOfficeResult": {"dailyBoxOfficeList": [{}]}} and more',
]


def write_all_tables(data_dir: Path, seed: int) -> str:
    rng = Random(seed)
    chart_rows = _make_chart_rows(rng)
    archived_rows = [
        row
        for row in chart_rows
        if (row["market_id"], row["chart_date"][-1]) not in {(1, "3"), (2, "8")}
    ]
    configs, weights = _make_models()
    records_by_table = {
        tables.MARKETS: _make_markets(),
        tables.DAILY_CHART: rows.numbered(
            _corrupt_row(rng, row) for row in _add_duplicates(rng, archived_rows)
        ),
        tables.CHART_RESPONSES: _add_duplicates(rng, _make_responses(rng, chart_rows)),
        tables.FIRST_WEEKS: _make_first_weeks(rng),
        tables.FORECAST_REQUESTS: _add_duplicates(rng, _make_requests(rng)),
        tables.MODEL_CONFIGS: configs,
        tables.MODEL_WEIGHTS: weights,
        tables.SEARCH_SPACE: [
            entry | {"pool_pos": 3 * entry["pool_pos"]}
            for entry in reversed(rows.search_space())
        ],
        tables.TRIAL_LOG: _make_trials(rng),
        tables.EPOCH_LOSSES: _add_duplicates(rng, _make_epoch_losses(rng)),
        tables.HOLDOUT_SCORES: _add_duplicates(rng, _scores(rng)),
    }
    for table, records in records_by_table.items():
        rows.write(data_dir, table, records)
    return str(data_dir)


def _maybe_replace(rng: Random, value, replacements: list, probability: float = 0.1):
    return rng.choice(replacements) if rng.random() < probability else value


def _add_duplicates(rng: Random, records: list[dict]) -> list[dict]:
    records = records + rng.sample(records, len(records) // 3)
    rng.shuffle(records)
    return records


def _make_markets() -> list[dict]:
    windows = [
        (0, 400),
        (5, 30),
        (-4000, 20),
        (30, 5),
        (100, 200),
        (-2999, 0),
        (41, 41),
    ]
    dates = [
        [START_DATE + datetime.timedelta(days) for days in window] for window in windows
    ]
    return [
        {"market_id": market_id, "collect_start": start, "collect_end": end}
        for market_id, (start, end) in enumerate(dates, 1)
    ]


def _make_chart_rows(rng: Random) -> list[dict]:
    chart_rows = []
    for index in range(70):
        film_code = _maybe_replace(
            rng, f"{index:04d}a", ["0001a", "0001A", " 0001a", " "], 0.2
        )
        open_date = START_DATE + datetime.timedelta(rng.randrange(25))
        overrides = _maybe_replace(rng, {}, [{"audi_acc": None}])
        days = range(rng.choice([-1, 1, 1, 1, 9]), rng.choice([5, 8, 12, 18]))
        for row in rows.make_film_run(
            film_code,
            open_date,
            days,
            market_id=rng.choice([1, 1, 2, 3, 99]),
            **overrides,
        ):
            admissions = rng.choice([0, 100, 100, 160, 3200])
            rank_change = rng.randint(-3, 3)
            chart_rows.append(
                row | {"audi_cnt": str(admissions), "rank_inten": str(rank_change)}
            )
    return chart_rows


def _corrupt_row(rng: Random, row: dict) -> dict:
    row = row | {
        name: _maybe_replace(
            rng, row[name], INVALID_NUMBERS + NONSTANDARD_NUMBERS, 0.04
        )
        for name in schemas.MEASURES
    }
    for name in ("chart_date", "open_dt"):
        valid_variants = [
            f" {row[name]}\t",
            f"-{row[name]}",
            row[name].replace("-", ""),
        ]
        row[name] = _maybe_replace(
            rng, _maybe_replace(rng, row[name], valid_variants), EDGE_CASE_DATES, 0.02
        )
    return row | {
        "movie_nm": rng.choice(EDGE_CASE_TITLES),
        "movie_cd": _maybe_replace(rng, row["movie_cd"], [None, ""], 0.02),
    }


def _make_responses(rng: Random, chart_rows: list[dict]) -> list[dict]:
    responses, last_fetched_at = [], {}
    delays_us = [
        0,
        1,
        900_000_000,
        1_799_999_999,
        1_800_000_000,
        1_800_000_001,
        40_000_000_000,
    ]
    for market_id, chart_date in sorted(
        {(row["market_id"], row["chart_date"]) for row in chart_rows}
    ):
        for attempt in range(1, rng.randint(2, 4)):
            entries = [
                _corrupt_row(rng, row)
                for row in chart_rows
                if (row["market_id"], row["chart_date"]) == (market_id, chart_date)
            ]
            body = _maybe_replace(
                rng,
                rows.make_response_body(*entries, {"chart_rank": 11}),
                MALFORMED_BODIES,
                0.3,
            )
            last_fetched_at[market_id] = last_fetched_at.get(
                market_id, rows.NOON
            ) + datetime.timedelta(microseconds=rng.choice(delays_us))
            status = _maybe_replace(rng, 200, [None, 399, 400, 503], 0.2)
            overrides = {
                "market_id": market_id,
                "attempt": attempt,
                "fetched_at": last_fetched_at[market_id],
                "http_status": status,
            }
            responses.append(
                rows.make_response(len(responses), chart_date, body, **overrides)
            )
    return responses


def _make_first_weeks(rng: Random) -> list[dict]:
    weeks = rows.make_learnable_weeks(80, rng.randrange(1000))
    for week in weeks:
        for measure in schemas.DAILY_MEASURES:
            probability = rng.choice([0] * 8 + [0.3, 1])
            replacements = rng.choice([[None], [0], [None, 0, -5]])
            week |= {
                name: _maybe_replace(rng, week[name], replacements, probability)
                for name in schemas.daily_columns(measure)
            }
        open_date = week["open_dt"]
        date_variants = [
            *EDGE_CASE_DATES,
            f"{open_date}.0",
            f"\t{open_date} ",
            f"{open_date} .0",
            "2016-02-03",
        ]
        week["open_dt"] = _maybe_replace(rng, open_date, date_variants, 0.4)
        week["target_audience"] = _maybe_replace(rng, week["target_audience"], [0, -1])
        week["movie_nm"] = rng.choice(EDGE_CASE_TITLES)
    return weeks


def _make_requests(rng: Random) -> list[dict]:
    optional_fields = ("avg_screen", "avg_show", "avg_rank", "rank_trend")
    return [
        rows.make_request(
            request_id,
            [
                _maybe_replace(rng, rng.choice([1, 160, 3200]), [None, 0, -9999], 0.05)
                for _ in range(7)
            ],
            model_id=rng.randint(0, 6),
            requested_at=rng.choice(
                [rows.NOON, datetime.datetime(2025, 12, 31, 23, 59, 59, 999999)]
            ),
            open_date=_maybe_replace(
                rng,
                rng.choice(["2024-02-29", " 20251231\t", "2-0-2-5-0-6-0-7"]),
                EDGE_CASE_DATES,
                0.4,
            ),
            **{
                name: _maybe_replace(rng, 2.125, NON_FINITE_VALUES, 0.4)
                for name in optional_fields
            },
        )
        for request_id in range(200)
    ]


def _make_models() -> tuple[list[dict], list[dict]]:
    """Return model configs and weights. Models 1 to 3 are valid; the rest each have one defect and a later ``saved_at``."""
    overrides = {"saved_at": rows.NOON + datetime.timedelta(1)}
    models = {
        1: rows.make_model(1),
        2: rows.make_model(2, 1, 16),
        3: rows.make_model(3, 3, 1),
    }
    models |= {
        model_id: rows.make_model(model_id, **overrides) for model_id in range(4, 16)
    }
    models[4][1].clear()
    models[6][0]["feature_std"][3] = 0.0
    models[7][0]["feature_mean"].pop()
    models[8][0]["feature_mean"][0] = None
    models[9][0]["test_performance"]["mape"] = math.nan
    models[10][1].pop(2)
    models[11][1].append(models[11][1][-1] | {"tensor": "bn_var"})
    models[12][1][0]["shape"] = (16, 3)
    models[13][1][1]["vals"][0] = math.inf
    models[14][1][1]["vals"].pop()
    models[15][1][1]["vals"][0] = None
    configs = [config for model_id, (config, _) in models.items() if model_id != 5]
    return configs, [tensor for _, tensors in models.values() for tensor in tensors]


def _make_trials(rng: Random) -> list[dict]:
    pools = (
        [0.00002, 0.0001, 0.00018, 0.0025, 0.0055, 0.05],
        [2, 5, 9],
        [64, 256],
        [0.0, 0.25, 0.5],
        [32],
    )
    trial_counts = {
        (1, 1): 60,
        (1, 2): 150,
        (2, 1): 2,
        (3, 2): 5,
        (4, 1): 1,
        (4, 2): 1,
        (5, 1): 12,
        (5, 3): 4,
        (6, 1): 3,
    }
    trials = []
    for (search_id, stage), num_trials in trial_counts.items():
        for trial_number in range(1, num_trials + 1):
            failure_rate = 1 if search_id == 6 else 0.15
            val_mae = _maybe_replace(
                rng,
                float(rng.choice([10, 10, 11, 12, 14, 90])),
                NON_FINITE_VALUES,
                failure_rate,
            )
            overrides = {
                "trial_id": len(trials),
                "search_id": search_id,
                "stage": stage,
                "val_r2": rng.choice([*NON_FINITE_VALUES, 0.1 + 0.2]),
                "time_seconds": _maybe_replace(rng, 1.5, NON_FINITE_VALUES[1:]),
            }
            trials.append(
                rows.make_trial(
                    trial_number, val_mae, tuple(map(rng.choice, pools)), **overrides
                )
            )
    rng.shuffle(trials)
    return trials


def _make_epoch_losses(rng: Random) -> list[dict]:
    losses = []
    for trial_id in [*range(25), 9999]:
        trend = rng.choice([0, 0.05, 1])
        non_finite_rate = rng.choice([0.05, 0.05, 0.5, 1])
        for epoch in range(1, rng.choice([2, 11, 12, 40, 101, 120])):
            loss = _maybe_replace(
                rng,
                200.0 - int(trend * epoch) + rng.randrange(3),
                NON_FINITE_VALUES,
                non_finite_rate,
            )
            if rng.random() < 0.95:
                train_loss = _maybe_replace(rng, 1.0, NON_FINITE_VALUES)
                losses.append(
                    {
                        "trial_id": trial_id,
                        "epoch": epoch,
                        "train_loss": train_loss,
                        "val_loss": loss,
                    }
                )
    late_epoch_losses = [(1023, 150.0), (1024, 160.0), (5000, 100.0), (9000, 400.0)]
    return losses + [
        {"trial_id": 3, "epoch": epoch, "train_loss": 1.0, "val_loss": loss}
        for epoch, loss in late_epoch_losses
    ]


def _scores(rng: Random) -> list[dict]:
    return [
        {
            "trial_id": trial_id,
            "split_name": rng.choice(["val", "test", "test", "Test"]),
            "movie_cd": f"{film_id:06d}",
            "actual": {1: 0, 2: 333}.get(
                trial_id, _maybe_replace(rng, rng.randrange(10**6), [0, -1])
            ),
            "pred_log": _maybe_replace(
                rng, rng.uniform(5, 14), [*NON_FINITE_VALUES, -2.0, 0.0], 0.2
            ),
        }
        for trial_id in range(8)
        for film_id in rng.sample(range(90), 1 if trial_id == 0 else 40)
    ]
