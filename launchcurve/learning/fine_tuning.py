"""Fine-tune a saved network with full-batch gradient steps."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from launchcurve.errors import NoFilmsError
from launchcurve.functions.forecast import log_label
from launchcurve.learning import adam
from launchcurve.learning.network import PREDICT_BATCH_SIZE, Network
from launchcurve.learning.scoring import (
    load_network,
    standardize_features,
    scoring_configs,
)
from launchcurve.learning.vectors import as_matrix, sum_vectors
from launchcurve.schemas import FEATURES, MODEL_WEIGHTS, TARGET
from launchcurve.sources.model_store import Models
from launchcurve.sources.scratch import materialize

STEPS = 10
LEARNING_RATE = 0.0001

_LOSS_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "model_id": pa.int64(),
        "films": pa.int64(),
        "loss": pa.float64(),
    }
)


def fine_tune(
    model: Models,
    trainable_films_df: DataFrame,
    steps: int = STEPS,
    learning_rate: float = LEARNING_RATE,
) -> tuple[Models, DataFrame]:
    """Fine-tune one model on all films and return it with the initial loss and the loss after each step.

    The scaler and batch normalisation are frozen. Examples are therefore independent, so the gradient is an
    exact sum over partitions, regardless of how the data is partitioned.
    """
    spark = trainable_films_df.sparkSession
    config = scoring_configs(model).first().asDict()
    initial_network = load_network(config, model.weights.toArrow())
    adam_state = adam.new_state(len(initial_network.vector), np.float64)
    adam_state[0] = initial_network.vector
    network = Network(adam_state[0], *initial_network.dimensions)
    examples_df = materialize(
        trainable_films_df.select("features", log_label(TARGET).alias("label"))
    )
    if examples_df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        # Each step costs far more than a scan, so repartition even small inputs to use all cores.
        examples_df = materialize(
            examples_df.repartition(spark.sparkContext.defaultParallelism)
        )

    losses = []
    for step in range(steps + 1):
        num_films, squared_error, gradient = _compute_loss_and_gradient(
            examples_df, config, network
        )
        losses.append(
            {
                "step": step,
                "model_id": config["model_id"],
                "films": num_films,
                "loss": squared_error / num_films,
            }
        )
        if step < steps:
            adam.update(adam_state, gradient / num_films, step + 1, learning_rate)

    tensors = [
        {"model_id": config["model_id"], **tensor} for tensor in network.tensors()
    ]
    weights_df = spark.createDataFrame(
        pa.Table.from_pylist(tensors, to_arrow_schema(MODEL_WEIGHTS))
    )
    return Models(model.configs, weights_df), spark.createDataFrame(
        pa.Table.from_pylist(losses, _LOSS_SCHEMA)
    )


def _compute_loss_and_gradient(
    examples_df: DataFrame, config: Mapping, network: Network
) -> tuple[int, float, np.ndarray]:
    """Compute the film count, the sum of squared errors and its gradient in a single pass."""
    dimensions = network.dimensions
    broadcast_params = examples_df.sparkSession.sparkContext.broadcast(network.vector)

    def compute_batch_totals(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        inputs = standardize_features(
            config, as_matrix(batch["features"], len(FEATURES))
        )
        labels = batch["label"].to_numpy()
        local_network = Network(broadcast_params.value, *dimensions)
        gradient = local_network.zeros_like()
        chunks = [
            slice(start, start + PREDICT_BATCH_SIZE)
            for start in range(0, len(labels), PREDICT_BATCH_SIZE)
        ]
        squared_error = sum(
            local_network.frozen_gradient(inputs[chunk], labels[chunk], gradient)
            for chunk in chunks
        )
        yield 0, np.concatenate([[len(labels), squared_error], gradient.vector])

    try:
        totals = sum_vectors(examples_df, compute_batch_totals, len(network.vector))
    finally:
        broadcast_params.destroy()
    if not totals:
        raise NoFilmsError("there are no usable films to tune on")
    return int(totals[0][0]), float(totals[0][1]), totals[0][2:]
