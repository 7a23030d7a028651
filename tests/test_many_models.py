"""Tests for scoring that avoids shuffling model weights when they are larger than the film rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from launchcurve.learning import scoring
from launchcurve.learning.scoring import Scorer
from launchcurve.sources.model_store import Models
from launchcurve.sources.tables import DAILY_CHART, MODEL_CONFIGS, MODEL_WEIGHTS
from tests import rows
from tests.compare import assert_same_rows


def test_scores_match_with_and_without_broadcasting_weights(spark, monkeypatch):
    configs, tensors = zip(
        *[
            rows.make_model(index, num_layers=2, hidden_units=16)
            for index in range(1, 5)
        ]
    )
    # Model 1 has many rows, 2 has few, 3 spans two partitions, 4 has no rows, and 5 does not exist.
    partition_id = F.expr("int(IF(model_id = 3, layer % 2, model_id))")
    weights_df = rows.make_df(
        spark,
        MODEL_WEIGHTS,
        [tensor for model_tensors in tensors for tensor in model_tensors],
    ).repartitionById(4, partition_id)
    models = Models(rows.make_df(spark, MODEL_CONFIGS, list(configs)), weights_df)
    model_id_expr = (
        "IF(id < 6, get(array(2L, 2, 3, 3, 5, NULL), int(id)), 1) AS model_id"
    )
    films_df = spark.range(50, numPartitions=2).selectExpr(
        "id", model_id_expr, "array_repeat(id / 9, 16) AS features"
    )
    expected = Scorer(models).score(films_df).collect()
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", 0)
    assert_same_rows(Scorer(models).score(films_df), expected)
