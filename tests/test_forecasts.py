"""Tests for forecast requests, forecast bands, accuracy metrics, and broadcast and non-broadcast scoring."""

from __future__ import annotations

import pytest

from launchcurve.functions.forecast import forecast_band
from launchcurve.functions.metrics import accuracy
from launchcurve.learning.scoring import Scorer
from launchcurve.operators import bundles, features, requests
from launchcurve.plans.forecast import forecast
from launchcurve.schemas import FEATURES, daily_columns
from launchcurve.sources.model_store import load_models
from launchcurve.sources.tables import (
    FIRST_WEEKS,
    FORECAST_REQUESTS,
    MODEL_CONFIGS,
    MODEL_WEIGHTS,
)
from tests import rows
from tests.compare import assert_matches_sql, assert_same_rows


def test_request_features_for_sunday_opening(spark):
    request = rows.make_request(1, [160, 20, 30, 40, 50, 99, 1], open_date="2026-06-07")
    (actual,) = requests.build_request_features(
        rows.make_df(spark, FORECAST_REQUESTS, [request])
    ).collect()
    assert [actual[name] for name in FEATURES[7:]] == [
        2026,
        6,
        400,
        600.0,
        2500.0,
        3.0,
        0.0,
        0.0062,
        0.4025,
    ]


def test_request_features_match_training_features(spark):
    films_df = features.build_feature_table(
        rows.make_df(spark, FIRST_WEEKS, rows.make_learnable_weeks(40))
    )
    request_rows = [
        rows.make_request(
            request_id,
            [film[name] for name in daily_columns("audience")],
            open_date=film.open_dt,
            **{
                field: film[name]
                for name, (field, _) in requests.OPTIONAL_FIELDS.items()
            },
        )
        for request_id, film in enumerate(films_df.collect())
    ]
    request_features_df = requests.build_request_features(
        rows.make_df(spark, FORECAST_REQUESTS, request_rows)
    )
    assert_same_rows(
        request_features_df.select(*FEATURES), films_df.select(*FEATURES), tolerance=0
    )


def test_only_lower_bound_is_clamped_to_first_week_total(spark):
    cases_df = spark.createDataFrame(
        [(1000.0, 100), (1000.0, 700), (100.0, 200), (None, 5)],
        "forecast DOUBLE, week LONG",
    )
    bands = cases_df.select(*forecast_band("forecast", "40", "week").values()).collect()
    assert bands == [(600, 1400), (700, 1400), (200, 140), (None, None)]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        (
            [(100, 110.0), (200, 180.0), (0, 10.0), (400, 400.0)],
            (10.0, 20 / 3, 1 - 600 / 87500),
        ),
        ([(0, 1.0), (0, 3.0)], (2.0, 0.0, 0.0)),
        ([(49, 98.0)] * 49, (49.0, 100.0, 0.0)),
    ],
)
def test_accuracy_metrics_match_known_values(spark, pairs, expected):
    scores_df = spark.createDataFrame(pairs, "actual LONG, forecast DOUBLE")
    assert_same_rows(scores_df.agg(*accuracy("actual", "forecast")), [expected])


def test_models_too_large_to_broadcast_give_the_same_forecasts(
    spark, odd_dir, no_model_is_small
):
    scorer = Scorer(bundles.usable(load_models(spark, odd_dir)))
    requests_df = requests.deduplicate_requests(FORECAST_REQUESTS.load(spark, odd_dir))
    assert_matches_sql(scorer.answer(requests_df), "forecast_batch", odd_dir)
    films_df = features.filter_scorable_films(
        features.with_features(FIRST_WEEKS.load(spark, odd_dir))
    )
    scored_df = scorer.score_with_every_model(films_df).select(
        "model_id", "movie_cd", "pred_log", "forecast"
    )
    assert_matches_sql(scored_df, "score_films", odd_dir)


def test_requests_are_kept_without_usable_model_and_rerun_overwrites_output(
    spark, tmp_path
):
    rows.write(tmp_path, MODEL_CONFIGS, [rows.make_model(1)[0]])
    request_rows = [
        rows.make_request(1, [1] * 7),
        rows.make_request(2, [1] * 7, open_date=" "),
    ]
    requests_path = rows.write(tmp_path, FORECAST_REQUESTS, request_rows)
    for tensors, status in (([], "no_model"), (rows.make_model(1)[1], "ok")):
        rows.write(tmp_path, MODEL_WEIGHTS, tensors)
        forecasts_df = forecast(
            spark, requests_path, str(tmp_path), str(tmp_path / "output")
        )
        assert_same_rows(
            forecasts_df.select("request_id", "status"), [(1, status), (2, "bad_date")]
        )
