"""Feature importance by mean ablation: a network's error when one feature is replaced with its training mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchcurve.functions.metrics import log_mse
from launchcurve.learning.scoring import Scorer
from launchcurve.operators.grouped import join_group_summary
from launchcurve.schemas import FEATURES, TARGET
from launchcurve.sources.model_store import Models
from launchcurve.sources.scratch import materialize


def feature_reliance(models: Models, trainable_films_df: DataFrame) -> DataFrame:
    """For each model and feature, return the baseline errors over all films and the errors with that feature ablated.

    Each film is exploded into its ablated variants only at scoring time, and errors are pre-aggregated before the shuffle.
    """
    models = models._replace(configs=materialize(models.configs))
    scorer = Scorer(models)
    # Each film needs 17 forward passes per model, so repartition even small inputs to use all cores.
    num_partitions = max(
        trainable_films_df.rdd.getNumPartitions(),
        trainable_films_df.sparkSession.sparkContext.defaultParallelism,
    )
    model_films_df = scorer.for_every_model(
        trainable_films_df.select("features", TARGET).repartition(num_partitions)
    )
    variants_df = (
        join_group_summary(
            model_films_df,
            models.configs.select("model_id", "feature_mean"),
            ["model_id"],
        )
        .withColumn("held", F.explode(F.sequence(F.lit(-1), F.lit(len(FEATURES) - 1))))
        .withColumn(
            "features",
            F.expr(
                "transform(features, (value, at) -> IF(at = held, feature_mean[at], value))"
            ),
        )
        .drop("feature_mean")
    )
    metrics = {
        "mae": F.expr(f"avg(abs({TARGET} - forecast))"),
        "log_mse": log_mse(TARGET, "pred_log"),
    }
    model_window = Window.partitionBy("model_id").orderBy("held")
    return (
        scorer.score(variants_df)
        .groupBy("model_id", "held")
        .agg(
            F.count("*").alias("films"),
            *[metric.alias(f"held_{name}") for name, metric in metrics.items()],
        )
        .withColumns(
            {
                f"base_{name}": F.first(f"held_{name}").over(model_window)
                for name in metrics
            }
        )
        .filter("held >= 0")
        .withColumn("feature", F.lit(list(FEATURES))[F.col("held")])
        .select(
            "model_id",
            "feature",
            "films",
            "base_mae",
            "base_log_mse",
            "held_mae",
            "held_log_mse",
        )
    )
