"""Model storage: JSON metadata and Parquet weights, committed together atomically."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from launchcurve import schemas
from launchcurve.sources import files, tables
from launchcurve.sources.commits import CommitLog
from launchcurve.sources.scratch import changed_settings

METADATA_FILE_NAME = "model_configs.json"
# Metadata flag that is true when a fine-tuned model's test metrics were measured on its base model.
INHERITED_METRICS_COLUMN = "test_performance_inherited"
# Read and write weights in partitions small enough to fit in a task's memory.
SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


class Models(NamedTuple):
    """A collection of models, with one ``configs`` row per model and one ``weights`` row per tensor."""

    configs: DataFrame
    weights: DataFrame


def empty_models(spark: SparkSession) -> Models:
    table_schemas = (schemas.MODEL_CONFIGS, schemas.MODEL_WEIGHTS)
    return Models(
        *[spark.createDataFrame([], schema).limit(0) for schema in table_schemas]
    )


def has_models(spark: SparkSession, location: str) -> bool:
    return bool(
        CommitLog(spark, location).newest()
        or files.glob(spark, location, "model_*.parquet")
    )


def save_models(models: Models, location: str) -> None:
    """Commit models to ``location``. Readers see the previous version until metadata and weights are both written."""
    spark = models.configs.sparkSession
    with CommitLog(spark, location).commit("models") as folder, changed_settings(
        spark, SMALL_PARTITIONS_CONF
    ):
        models.weights.select(*schemas.MODEL_WEIGHTS.names).write.parquet(
            tables.MODEL_WEIGHTS.location(folder)
        )
        metadata_df = models.configs.select(
            *schemas.MODEL_CONFIGS.names,
            *{INHERITED_METRICS_COLUMN} & set(models.configs.columns),
        )
        metadata_df.write.option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        ).json(files.join(folder, METADATA_FILE_NAME))


def load_models(spark: SparkSession, location: str, with_marks: bool = False) -> Models:
    """Load the latest committed models at ``location``, or its two plain model tables if there are no commits.

    Raise if the metadata or weights do not exist. ``with_marks`` also reads ``INHERITED_METRICS_COLUMN``.
    """
    commits = CommitLog(spark, location).commits()
    if not commits:
        return Models(
            tables.MODEL_CONFIGS.load(spark, location),
            tables.MODEL_WEIGHTS.load(spark, location),
        )
    metadata_path = files.join(commits[-1].folder, METADATA_FILE_NAME)
    files.require_exists(spark, metadata_path)
    flag_fields = (
        [StructField(INHERITED_METRICS_COLUMN, BooleanType())] if with_marks else []
    )
    configs_df = spark.read.schema(
        StructType([*schemas.MODEL_CONFIGS, *flag_fields])
    ).json(metadata_path, mode="FAILFAST")
    return Models(configs_df, tables.MODEL_WEIGHTS.load(spark, commits[-1].folder))
