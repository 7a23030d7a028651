"""Jobs that export and import models between a model store and the folders read by a single-machine predictor."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from launchcurve.operators import bundles
from launchcurve.plans.train import with_saved_at
from launchcurve.sources import files, model_folders, tables
from launchcurve.sources.model_store import (
    Models,
    has_models,
    load_models,
    empty_models,
    save_models,
)
from launchcurve.sources.scratch import materialize

log = logging.getLogger(__name__)

MODEL_FOLDERS_DIR = "model_folders"


def export_models(spark: SparkSession, models: str, output: str) -> DataFrame:
    """Write each valid model as a folder of two JSON files under ``model_folders``, overwriting earlier exports.

    Returns the ``skipped_models`` table, which lists each invalid model with the reason.
    """
    stored_models = load_models(spark, models)
    valid_models = bundles.usable(stored_models)
    model_folders.write_folders(
        valid_models._replace(configs=materialize(valid_models.configs)),
        files.join(output, MODEL_FOLDERS_DIR),
    )
    return _report_invalid_models(stored_models, output, "skipped_models")


def import_models(spark: SparkSession, folders: str, models: str) -> DataFrame:
    """Upsert the models from ``model_id=N`` folders into a store by model id, in one commit.

    Folders with a missing or mismatched config or weights file are listed in the store's ``rejected_folders`` table.
    Returns the source name of each imported tensor.
    """
    source_models = Models(
        *map(materialize, model_folders.read_folders(spark, folders))
    )
    valid_configs = materialize(bundles.usable(source_models).configs)
    imported_models = with_saved_at(
        Models(
            valid_configs,
            source_models.weights.join(valid_configs, "model_id", "left_semi"),
        )
    )
    stored_models = (
        load_models(spark, models, with_marks=True)
        if has_models(spark, models)
        else empty_models(spark)
    )
    unchanged_dfs = [
        df.join(valid_configs, "model_id", "left_anti") for df in stored_models
    ]
    save_models(
        Models(
            *[
                old.unionByName(new, allowMissingColumns=True)
                for old, new in zip(unchanged_dfs, imported_models)
            ]
        ),
        models,
    )
    _report_invalid_models(source_models, models, "rejected_folders")
    return imported_models.weights.select("model_id", "layer", "tensor", "tensor_name")


def _report_invalid_models(
    models: Models, output_dir: str, table_name: str
) -> DataFrame:
    invalid_models = (
        bundles.validate_models(models)
        .filter("status != 'ok'")
        .selectExpr("model_id", "status AS reason")
    )
    report = tables.save_and_reload_table(invalid_models, output_dir, table_name)
    if invalid_count := report.count():
        log.warning(
            "%s models were left out; see %s",
            invalid_count,
            tables.table_location(output_dir, table_name),
        )
    return report
