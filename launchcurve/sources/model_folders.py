"""Read and write models in the single-machine predictor's layout: one directory per model, with two JSON files.

The metadata file holds the scaler, hyperparameters and test metrics. The weights file maps tensor names to values.
Each name encodes the index of its module in a sequence of linear, batch norm, ReLU and dropout modules.
Values are serialised losslessly at full precision, with unquoted NaN and Infinity as Python's JSON parser expects.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from launchcurve.schemas import MODEL_CONFIGS
from launchcurve.sources import files
from launchcurve.sources.model_store import Models

METADATA_FILE = "scaler_config.json"
WEIGHTS_FILE = "weights.json"

# Metadata file key -> model table column.
METADATA_KEYS = {
    "mean": "feature_mean",
    "std": "feature_std",
    "best_hyperparameters": "best_hyperparameters",
    "test_performance": "test_performance",
}
# Tensor -> (module offset within the layer, tensor name suffix).
TENSOR_NAMES = {
    "weight": (0, "weight"),
    "bias": (0, "bias"),
    "bn_weight": (1, "weight"),
    "bn_bias": (1, "bias"),
    "bn_mean": (1, "running_mean"),
    "bn_var": (1, "running_var"),
}

# A layer has a dropout module only if the dropout rate is positive.
_MODULES_PER_LAYER_EXPR = (
    "IF(nanvl(best_hyperparameters.dropout_rate, 0) > 0, 4, 3) AS modules"
)
_TENSOR_NAME_PATTERN = r"r'\Anetwork\.(0|[1-9]\d{0,8})\.(\w+)\z'"


def write_folders(models: Models, location: str) -> None:
    """Overwrite ``location`` with a ``model_id=N`` directory for each model that has metadata."""
    spark = models.configs.sparkSession
    json_exprs = {}
    for key, column in METADATA_KEYS.items():
        if isinstance(data_type := MODEL_CONFIGS[column].dataType, ArrayType):
            json_exprs[key] = _json_array(column)
        else:
            json_exprs[key] = _json_object(
                {name: _json_number(f"{column}.{name}") for name in data_type.names}
            )
    metadata_df = models.configs.selectExpr(
        "model_id", "0 AS half", f"{_json_object(json_exprs)} AS text"
    )

    map_entries = ", ".join(
        f"'{tensor}', struct({offset}, '{suffix}')"
        for tensor, (offset, suffix) in TENSOR_NAMES.items()
    )
    name_expr = (
        "format_string('network.%d.%s', (layer - 1) * modules + named.col1, named.col2)"
    )
    rows_expr = f"transform(sequence(0, shape[0] - 1), row -> {_json_array('slice(vals, row * shape[1] + 1, shape[1])')})"
    values_expr = f"IF(size(shape) = 1, {_json_array('vals')}, '[' || array_join({rows_expr}, ', ') || ']')"
    weights_df = (
        models.weights.join(
            models.configs.selectExpr("model_id", _MODULES_PER_LAYER_EXPR), "model_id"
        )
        .withColumn("named", F.expr(f"map({map_entries})[tensor]"))
        .groupBy("model_id")
        .agg(
            F.expr(
                f"""sort_array(collect_list(struct(layer, '"' || {name_expr} || '": ' || {values_expr} AS text))) AS all"""
            )
        )
        .selectExpr(
            "model_id",
            "1 AS half",
            r"'{' || array_join(all.text, ',\n') || '}' AS text",
        )
    )
    sorted_df = (
        metadata_df.union(weights_df)
        .repartition("model_id")
        .sortWithinPartitions("model_id", "half")
        .drop("half")
    )
    sorted_df.write.partitionBy("model_id").option("maxRecordsPerFile", 1).mode(
        "overwrite"
    ).text(location)
    # Spark numbers the part files in each partition directory in row order.
    for file_index, file_name in enumerate((METADATA_FILE, WEIGHTS_FILE)):
        for part_file in files.glob(
            spark, location, f"model_id=*/part-*.c00{file_index}.txt"
        ):
            files.move(
                spark, part_file, files.join(part_file.rpartition("/")[0], file_name)
            )


def read_folders(spark: SparkSession, location: str) -> Models:
    """Read models from ``model_id=N`` directories, unvalidated and without ``saved_at``. Weights keep ``tensor_name``.

    Malformed files, unknown tensor names and ragged matrices produce rows that fail downstream validation.
    """
    files.require_exists(spark, location)
    metadata_schema = StructType(
        [
            StructField(key, MODEL_CONFIGS[column].dataType)
            for key, column in METADATA_KEYS.items()
        ]
    )
    parsed_df = _read_whole_files(spark, location, METADATA_FILE).select(
        "model_id", F.from_json("value", metadata_schema).alias("file")
    )
    configs_df = parsed_df.selectExpr(
        "model_id",
        *[f"file.{key} AS {column}" for key, column in METADATA_KEYS.items()],
    )

    map_entries = ", ".join(
        f"'{offset}.{suffix}', '{tensor}'"
        for tensor, (offset, suffix) in TENSOR_NAMES.items()
    )
    tensor_expr = f"map({map_entries})[place % modules || '.' || regexp_extract(tensor_name, {_TENSOR_NAME_PATTERN}, 2)]"
    row_widths_expr = "array_distinct(transform(matrix, row -> array_size(row)))"
    weights_df = (
        _read_whole_files(spark, location, WEIGHTS_FILE)
        .selectExpr(
            "model_id",
            "explode_outer(from_json(value, 'MAP<STRING, STRING>')) AS (tensor_name, numbers)",
        )
        .filter("endswith(tensor_name, 'num_batches_tracked') IS NOT TRUE")
        .dropDuplicates(["model_id", "tensor_name"])
        .join(
            configs_df.selectExpr("model_id", _MODULES_PER_LAYER_EXPR),
            "model_id",
            "left",
        )
        .selectExpr(
            "*",
            f"try_cast(regexp_extract(tensor_name, {_TENSOR_NAME_PATTERN}, 1) AS INT) AS place",
            r"numbers RLIKE r'\A\s*\[\s*\[' AS is_nested",
            "from_json(IF(is_nested, numbers, '[' || numbers || ']'), 'ARRAY<ARRAY<FLOAT>>') AS matrix",
        )
        .selectExpr(
            "model_id",
            "int(place DIV modules) + 1 AS layer",
            f"coalesce({tensor_expr}, 'unknown') AS tensor",
            "tensor_name",
            f"IF(is_nested, array(array_size(matrix)), array()) || {row_widths_expr} AS shape",
            "flatten(matrix) AS vals",
        )
    )
    return Models(configs_df, weights_df)


def _read_whole_files(spark: SparkSession, location: str, file_name: str) -> DataFrame:
    return spark.read.schema("value STRING, model_id BIGINT").text(
        location, wholetext=True, pathGlobFilter=file_name
    )


def _json_number(value_expr: str) -> str:
    return f"coalesce(string({value_expr}), 'null')"


def _json_array(array_expr: str) -> str:
    """Build SQL that serialises an array as JSON. Floats are widened to double so they round-trip in any parser."""
    return f"'[' || array_join({array_expr}::ARRAY<DOUBLE>::ARRAY<STRING>, ', ', 'null') || ']'"


def _json_object(value_exprs: Mapping[str, str]) -> str:
    members = ", ".join(
        f"""'"{key}": ' || {value_expr}""" for key, value_expr in value_exprs.items()
    )
    return f"'{{' || concat_ws(', ', {members}) || '}}'"
