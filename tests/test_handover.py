"""Tests for exchanging models as JSON folders and as pipeline stages. The corrupt files are synthetic."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from launchcurve.errors import MissingInputError
from launchcurve.plans import handover
from launchcurve.sources.model_folders import METADATA_FILE, WEIGHTS_FILE
from launchcurve.sources.model_store import load_models
from launchcurve.sources.tables import FIRST_WEEKS, MODEL_CONFIGS, MODEL_WEIGHTS
from tests import rows
from tests.compare import assert_same_rows


def run_export(spark, tmp_path, models: list[tuple[dict, list[dict]]]):
    rows.write(tmp_path, MODEL_CONFIGS, [config for config, _ in models])
    rows.write(
        tmp_path, MODEL_WEIGHTS, [tensor for _, tensors in models for tensor in tensors]
    )
    return handover.export_models(spark, str(tmp_path), str(tmp_path))


def read_model_files(model_dir) -> list[str]:
    return [(model_dir / name).read_text() for name in (METADATA_FILE, WEIGHTS_FILE)]


def test_export_writes_plain_json_and_round_trips_losslessly(spark, tmp_path):
    config, tensors = rows.make_model(
        1, test_performance={"mae": math.nan, "mape": 5e-324, "r2": -math.inf}
    )
    config["best_hyperparameters"] |= {
        "dropout_rate": math.nan,
        "batch_size": None,
        "learning_rate": math.inf,
    }
    tensors[0]["vals"][:4] = [-0.0, 1e-45, 3.4028234e38, 7.038531e-26]
    tensors[0]["vals"][4:] = (
        np.random.default_rng(0)
        .integers(0x7F000000, size=44, dtype=np.int32)
        .view("f")
        .tolist()
    )
    assert run_export(
        spark, tmp_path, [(config, tensors), rows.make_model(2, hidden_units=1)]
    ).isEmpty()

    export_dir = tmp_path / handover.MODEL_FOLDERS_DIR
    assert {file.name for file in export_dir.glob("model_id=1/[!.]*")} == {
        METADATA_FILE,
        WEIGHTS_FILE,
    }
    metadata, weights = map(json.loads, read_model_files(export_dir / "model_id=1"))
    assert (
        metadata["std"] == config["feature_std"]
        and metadata["test_performance"]["r2"] == -math.inf
    )
    shapes = {
        "network.0.weight": (3, 16),
        "network.4.running_var": (3,),
        "network.6.bias": (1,),
    }
    assert {name: np.shape(weights[name]) for name in shapes} == shapes
    assert "network.8.bias" in json.loads(
        (export_dir / "model_id=2" / WEIGHTS_FILE).read_text()
    )

    handover.import_models(spark, str(export_dir), f"{tmp_path}/store")
    for imported_df, original_df in zip(
        load_models(spark, f"{tmp_path}/store"), load_models(spark, str(tmp_path))
    ):
        actual, expected = (
            sorted(map(repr, df.drop("saved_at").collect()))
            for df in (imported_df, original_df)
        )
        assert actual == expected


def test_invalid_models_and_folders_are_reported_without_blocking_valid_ones(
    spark, tmp_path
):
    run_export(spark, tmp_path, [rows.make_model(99)])
    export_dir = tmp_path / handover.MODEL_FOLDERS_DIR
    store_dir = f"{tmp_path}/store"
    handover.import_models(spark, str(export_dir), store_dir)
    skipped_df = run_export(
        spark, tmp_path, [rows.make_model(1), (rows.make_model(2)[0], [])]
    )
    assert_same_rows(skipped_df, [(2, "no_weights")])
    assert [model_dir.name for model_dir in export_dir.glob("model_id=*")] == [
        "model_id=1"
    ]

    metadata, weights = read_model_files(export_dir / "model_id=1")
    tensors = dict(reversed(json.loads(weights).items()))
    ragged = {"network.4.weight": [[0.0] * size for size in (3, 2, 4)]}
    contents_by_model = {
        3: (
            metadata,
            json.dumps(tensors | {"network.1.num_batches_tracked": 12}, indent=2),
        ),
        4: (metadata, None),
        5: (None, weights),
        6: (metadata, weights[:500]),
        7: (metadata, json.dumps(tensors | ragged)),
        8: (metadata, json.dumps(tensors | {"network.2.weight": [1.0]})),
        9: ("<html>", weights),
    }
    for model_id, contents in contents_by_model.items():
        (model_dir := export_dir / f"model_id={model_id}").mkdir()
        for name, text in zip((METADATA_FILE, WEIGHTS_FILE), contents):
            if text:
                (model_dir / name).write_text(text)
    handover.import_models(spark, str(export_dir), store_dir)

    reasons = {4: "no_weights", 5: "no_config"} | dict.fromkeys(
        range(6, 10), "mismatch"
    )
    assert_same_rows(
        spark.read.parquet(f"{store_dir}/rejected_folders.parquet"), reasons.items()
    )
    configs_df, weights_df = load_models(spark, store_dir)
    assert_same_rows(configs_df.select("model_id"), [(1,), (3,), (99,)])
    assert_same_rows(
        *[
            weights_df.filter(f"model_id = {model_id}").drop("model_id")
            for model_id in (1, 3)
        ],
        tolerance=0,
    )
    with pytest.raises(MissingInputError):
        handover.import_models(spark, f"{tmp_path}/nowhere", store_dir)
