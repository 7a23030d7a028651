"""Validate that a saved model's metadata and weights are present and consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.errors import NoUsableModelError
from launchcurve.functions.numbers import all_finite, is_finite
from launchcurve.schemas import FEATURES, HIDDEN_TENSORS
from launchcurve.sources.model_store import Models

_EXPECTED_SHAPE = f"""
    CASE WHEN layer - 1L = num_layers THEN
             CASE tensor WHEN 'weight' THEN array(1, hidden_units) WHEN 'bias' THEN array(1) END
         WHEN layer NOT BETWEEN 1 AND num_layers THEN NULL
         WHEN tensor = 'weight' THEN array(hidden_units, IF(layer = 1, {len(FEATURES)}, hidden_units))
         WHEN tensor IN {HIDDEN_TENSORS} THEN array(hidden_units)
    END"""


def validate_models(models: Models) -> DataFrame:
    """Return each model's ``status``: 'ok', 'no_config', 'no_weights' or 'mismatch'."""
    return _compute_model_status(models).select(
        "model_id", "status", "tensors", "stored_values"
    )


def usable(models: Models) -> Models:
    """Filter the metadata to valid models. Weights are left unfiltered, as they are never used without metadata."""
    return Models(
        _compute_model_status(models).filter("status = 'ok'").select("config.*"),
        models.weights,
    )


def get_latest_valid_model(models: Models) -> Models:
    """Return the most recently saved valid model, or raise ``NoUsableModelError`` if there is none."""
    latest_id = (
        usable(models)
        .configs.agg(F.expr("max(struct(saved_at, model_id)).model_id"))
        .first()[0]
    )
    if latest_id is None:
        raise NoUsableModelError(
            "no saved model has metadata and weights that fit each other"
        )
    return Models(*[df.filter(F.col("model_id") == latest_id) for df in models])


def _compute_model_status(models: Models) -> DataFrame:
    """Compute each model's status. Tensor values are reduced to a length and a flag at scan time to avoid shuffling them."""
    is_valid_config = (
        all_finite("feature_mean")
        & all_finite("feature_std")
        & is_finite("test_performance.mape")
        & F.expr(
            f"size(feature_mean) = {len(FEATURES)} AND size(feature_std) = {len(FEATURES)}"
        )
        & F.expr("array_min(feature_std) > 0 AND num_layers > 0 AND hidden_units > 0")
    )
    configs = models.configs.selectExpr(
        "*",
        "struct(*) AS config",
        "best_hyperparameters.num_layers",
        "best_hyperparameters.hidden_units",
    ).select(
        "model_id",
        "config",
        "num_layers",
        "hidden_units",
        is_valid_config.alias("sound"),
    )
    tensors = models.weights.select(
        "model_id",
        "layer",
        "tensor",
        "shape",
        F.expr("size(vals) AS length"),
        all_finite("vals").alias("finite"),
    )
    expected_length = "bigint(get(shape, 0)) * coalesce(get(shape, 1), 1)"
    is_valid_tensor = (
        f"sound AND finite AND shape = {_EXPECTED_SHAPE} AND length = {expected_length}"
    )
    tensor_counts = (
        configs.join(tensors, "model_id", "full")
        .groupBy("model_id")
        .agg(
            F.expr("first(config) AS config"),
            F.expr(f"first(num_layers) * {len(HIDDEN_TENSORS)}L + 2 AS expected"),
            F.expr("count(tensor) AS tensors"),
            F.expr(f"count_if({is_valid_tensor}) AS fitting"),
            F.expr("coalesce(sum(length), 0) AS stored_values"),
        )
    )
    status_sql = """
        CASE WHEN config IS NULL THEN 'no_config'
             WHEN tensors = 0 THEN 'no_weights'
             WHEN tensors = expected AND fitting = expected THEN 'ok'
             ELSE 'mismatch'
        END"""
    return tensor_counts.withColumn("status", F.expr(status_sql))
