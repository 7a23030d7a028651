"""Batch inference over DataFrames with saved models."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from launchcurve.functions.forecast import REPORT_UNIT, forecast_band, to_admissions
from launchcurve.functions.numbers import as_vector
from launchcurve.learning.network import Network, vector_size
from launchcurve.learning.vectors import as_matrix
from launchcurve.operators.grouped import join_group_summary
from launchcurve.operators.requests import build_request_features
from launchcurve.schemas import FEATURES
from launchcurve.sources.model_store import SMALL_PARTITIONS_CONF, Models
from launchcurve.sources.scratch import changed_settings, materialize

# Models are broadcast only if both their count and their total size are within these limits.
MAX_BROADCAST_MODELS = 1_000
BROADCAST_BYTES = 64 << 20

# When weights are shuffled instead, each model's rows are salted into slices of about this many rows.
SLICE_ROWS = 500_000
# Approximate size of one input row, measured in model weights.
_WEIGHTS_PER_ROW = 50

_OUTPUT_SCHEMA = StructType(
    [StructField("pred_log", DoubleType()), StructField("claimed_mape", DoubleType())]
)
_CONFIG_COLUMNS = (
    "model_id",
    "feature_mean",
    "feature_std",
    "best_hyperparameters.num_layers",
    "best_hyperparameters.hidden_units",
    "test_performance.mape",
)


def load_network(config: Mapping, tensors: pa.Table) -> Network:
    """Build a double-precision network from one model's rows in the weights table."""
    dimensions = (config["num_layers"], config["hidden_units"])
    network = Network(np.zeros(vector_size(*dimensions)), *dimensions)
    for layer, name, values in zip(
        tensors["layer"].to_pylist(), tensors["tensor"].to_pylist(), tensors["vals"]
    ):
        network.layers[layer - 1][name].ravel()[:] = values.values.to_numpy()
    return network


def standardize_features(config: Mapping, features: np.ndarray) -> np.ndarray:
    return (features - config["feature_mean"]) / config["feature_std"]


def scoring_configs(models: Models) -> DataFrame:
    """Select the model metadata needed for scoring as flat columns."""
    return models.configs.selectExpr(*_CONFIG_COLUMNS)


def with_forecast_band(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumns(
        forecast_band("forecast", "claimed_mape", "week1_total")
    )


class Scorer:
    """Scores rows with models whose metadata and weights are already known to be consistent.

    Models within the broadcast limits are loaded once and broadcast, so scoring needs no shuffle. Above
    the limits, the smaller side is shuffled: the weights if a model has many input rows, and otherwise
    (e.g. with one model per market) the rows, which are sent to the partition that holds its weights.
    """

    def __init__(self, models: Models):
        self._configs = scoring_configs(models)
        self._weights = models.weights
        self._shared = None
        configs = {
            row.model_id: row.asDict()
            for row in self._configs.take(MAX_BROADCAST_MODELS + 1)
        }
        size_bytes = 8 * sum(
            vector_size(config["num_layers"], config["hidden_units"])
            for config in configs.values()
        )
        if len(configs) > MAX_BROADCAST_MODELS or size_bytes > BROADCAST_BYTES:
            self._model_ids = self._configs.agg(F.collect_list("model_id")).scalar()
            return
        tensors = self._weights.filter(F.col("model_id").isin(list(configs))).toArrow()
        for model_id, config in configs.items():
            config["vector"] = load_network(
                config, tensors.filter(pc.field("model_id") == model_id)
            ).vector
        self._shared = self._configs.sparkSession.sparkContext.broadcast(configs)
        self._model_ids = F.expr(
            f"CAST(array({', '.join(map(str, configs))}) AS ARRAY<BIGINT>)"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pred_log``, ``forecast`` and ``claimed_mape`` based on each row's ``model_id`` and ``features``.

        All three are null if the model does not exist.
        """
        scored_df = (
            self._by_size(materialize(df))
            if self._shared is None
            else self._by_broadcast(df)
        )
        return scored_df.select(*df.columns, "_output.*").withColumn(
            "forecast", to_admissions("pred_log")
        )

    def for_every_model(self, films: DataFrame) -> DataFrame:
        """Return one row per film and ``model_id``."""
        return films.select(F.explode(self._model_ids).alias("model_id"), "*")

    def score_with_every_model(self, films: DataFrame) -> DataFrame:
        """Score each film with every model and add the forecast band. Requires ``features`` and ``week1_total``."""
        return with_forecast_band(self.score(self.for_every_model(films)))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return a forecast and its band for each request, or a ``status`` explaining why there is none."""
        features_df = build_request_features(requests).withColumn(
            "features", as_vector(FEATURES)
        )
        input_cols = (
            "request_id",
            "model_id",
            "status",
            "opening_date",
            "week1_total",
            "weekend_ratio",
            "features",
        )
        scored_df = with_forecast_band(
            self.score(features_df.selectExpr(*input_cols))
        ).withColumn(
            "status",
            F.expr("IF(status = 'ok' AND claimed_mape IS NULL, 'no_model', status)"),
        )
        output_exprs = {
            "open_weekday": "dayname(opening_date)",
            "week1_total": "week1_total",
            "weekend_pct": "100 * weekend_ratio",
            "forecast": "forecast",
            "forecast_10k": f"forecast / {REPORT_UNIT}",
            "lower_bound": "lower_bound",
            "upper_bound": "upper_bound",
        }
        masked_exprs = [
            f"IF(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in output_exprs.items()
        ]
        return scored_df.selectExpr("request_id", "model_id", "status", *masked_exprs)

    def _by_broadcast(self, df: DataFrame) -> DataFrame:
        broadcast_configs = self._shared

        @F.arrow_udf(_OUTPUT_SCHEMA)
        def predict_udf(model_ids: pa.Array, features: pa.Array) -> pa.Array:
            return _predict_batch(broadcast_configs.value, model_ids, features)

        return df.withColumn("_output", predict_udf("model_id", "features"))

    def _by_size(self, df: DataFrame) -> DataFrame:
        weights_rdd = _to_arrow_partitions(
            self._weights.select("model_id", "layer", "tensor", "vals")
        )
        partitions_df = weights_rdd.mapPartitionsWithIndex(_get_model_partitions).toDF(
            "model_id BIGINT, _part INT"
        )
        single_partition_df = (
            partitions_df.groupBy("model_id")
            .agg(F.expr("IF(count(*) = 1, min(_part), NULL) AS _part"))
            .dropna()
        )
        configs = self._configs.select(
            "model_id", F.struct(*self._configs.columns).alias("_config")
        )
        num_weights_expr = f"_config.hidden_units * ((_config.num_layers - 1L) * _config.hidden_units + {len(FEATURES)})"
        local_models_df = materialize(
            df.groupBy("model_id")
            .count()
            .join(configs.dropDuplicates(["model_id"]), "model_id")
            .filter(f"count * {_WEIGHTS_PER_ROW} <= {num_weights_expr}")
            .join(single_partition_df, "model_id")
            .drop("count")
        )
        if local_models_df.isEmpty():
            return self._by_shuffle(df, self._weights)
        routed_df = join_group_summary(df, local_models_df, ["model_id"])
        scored_df = _score_copartitioned(
            routed_df.filter("_part IS NOT NULL"), weights_rdd
        )
        remaining_df = materialize(
            routed_df.filter("_part IS NULL").select(*df.columns)
        )
        if remaining_df.isEmpty():
            return scored_df
        remaining_weights = self._weights.join(
            F.broadcast(remaining_df.select("model_id").distinct()),
            "model_id",
            "left_semi",
        )
        return scored_df.unionByName(
            self._by_shuffle(remaining_df, remaining_weights).select(*scored_df.columns)
        )

    def _by_shuffle(self, df: DataFrame, weights: DataFrame) -> DataFrame:
        def score_slice(rows: pa.Table, tensors: pa.Table) -> pa.Table:
            configs = {}
            for config in tensors.drop_columns("vals").slice(0, 1).to_pylist():
                configs[config["model_id"]] = config | {
                    "vector": load_network(config, tensors).vector
                }
            return rows.append_column(
                "_output", _predict_batch(configs, rows["model_id"], rows["features"])
            )

        slice_counts_df = df.groupBy("model_id").agg(
            F.expr(f"ceil(count(*) / {SLICE_ROWS}) AS _slices")
        )
        salt = F.pmod(F.xxhash64(*df.columns), "_slices")
        salted_df = join_group_summary(df, slice_counts_df, ["model_id"]).withColumn(
            "_slice", salt
        )
        salted_configs = self._configs.join(slice_counts_df, "model_id").selectExpr(
            "*", "explode(sequence(0, _slices - 1)) AS _slice"
        )
        weights = salted_configs.join(weights.hint("merge"), "model_id")
        # Both sides derive from ``df``, so re-alias the columns to keep the cogroup keys unambiguous.
        weights = weights.toDF(*weights.columns)
        cogrouped = salted_df.groupBy("model_id", "_slice").cogroup(
            weights.groupBy("model_id", "_slice")
        )
        return cogrouped.applyInArrow(
            score_slice, salted_df.schema.toNullable().add("_output", _OUTPUT_SCHEMA)
        )


def _to_arrow_partitions(df: DataFrame) -> RDD:
    """Serialize each partition as one list of Arrow IPC streams. Unlike a join, zipping two such RDDs needs no shuffle."""

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "models": [pc.unique(batch["model_id"]).to_pylist()],
                    "stream": [_to_ipc_stream(batch)],
                }
            )

    with changed_settings(df.sparkSession, SMALL_PARTITIONS_CONF):
        return df.mapInArrow(
            serialize_batches, "models ARRAY<BIGINT>, stream BINARY"
        ).rdd.glom()


def _get_model_partitions(
    number: int, partition: Iterable[list[Row]]
) -> set[tuple[int, int]]:
    return {
        (model_id, number)
        for batches in partition
        for batch in batches
        for model_id in batch.models
    }


def _score_copartitioned(df: DataFrame, weights_rdd: RDD) -> DataFrame:
    """Score each row in the weights partition (``_part``) that holds its entire model. Requires ``_config``."""

    def score_partition(pair: tuple[list[Row], list[Row]]) -> Iterator[tuple[bytes]]:
        if not pair[0]:
            return
        films, tensors = (
            pa.concat_tables(_from_ipc_stream(batch.stream) for batch in side)
            for side in pair
        )
        film_model_ids = films["model_id"].to_numpy()
        tensor_model_ids = tensors["model_id"].to_numpy()
        for model_id in np.unique(film_model_ids).tolist():
            model_rows = films.filter(film_model_ids == model_id)
            model_tensors = pa.concat_tables(
                tensors.slice(i, 1)
                for i in np.flatnonzero(tensor_model_ids == model_id)
            )
            config = model_rows["_config"][0].as_py()
            config["vector"] = load_network(config, model_tensors).vector
            outputs = _predict_batch(
                {model_id: config}, model_rows["model_id"], model_rows["features"]
            )
            yield (
                _to_ipc_stream(
                    model_rows.drop_columns("_config").append_column("_output", outputs)
                ),
            )

    def deserialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stream in batch["stream"]:
                yield from _from_ipc_stream(stream.as_py()).to_batches()

    repartitioned_df = df.repartitionById(
        weights_rdd.getNumPartitions(), F.col("_part")
    ).drop("_part")
    scored_df = (
        _to_arrow_partitions(repartitioned_df)
        .zip(weights_rdd)
        .flatMap(score_partition)
        .toDF("stream BINARY")
    )
    return scored_df.mapInArrow(
        deserialize_batches,
        repartitioned_df.drop("_config")
        .schema.toNullable()
        .add("_output", _OUTPUT_SCHEMA),
    )


def _to_ipc_stream(data: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, data.schema) as writer:
        writer.write(data)
    return sink.getvalue().to_pybytes()


def _from_ipc_stream(stream: bytes) -> pa.Table:
    return pa.ipc.open_stream(stream).read_all()


def _predict_batch(
    configs: Mapping[int, Mapping], model_ids: pa.Array, features: pa.Array
) -> pa.Array:
    """Return each row's prediction and its model's test MAPE. A missing model or feature gives a null prediction."""
    ids = model_ids.to_numpy(zero_copy_only=False)
    matrix = as_matrix(features, len(FEATURES))
    pred_log, mape = np.full((2, len(ids)), np.nan)
    with np.errstate(all="ignore"):
        for model_id in configs.keys() & set(np.unique(ids).tolist()):
            config, mask = configs[model_id], ids == model_id
            network = Network(
                config["vector"], config["num_layers"], config["hidden_units"]
            )
            pred_log[mask], mape[mask] = (
                network.predict(standardize_features(config, matrix[mask])),
                config["mape"],
            )
    columns = [pa.array(values, mask=np.isnan(values)) for values in (pred_log, mape)]
    return pa.StructArray.from_arrays(columns, _OUTPUT_SCHEMA.names)
