"""``pyspark.ml`` stages that wrap the forecaster for use in pipelines, model selection and serving.

    Pipeline(stages=[FeatureAssembler(), NetworkRegressor(hiddenUnits=64), ForecastBand()]).fit(first_weeks)

The stages run the same code as the jobs, and a saved ``NetworkModel`` contains a standard model store.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReader,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.learning.options import Hyperparameters, TrainingOptions
from launchcurve.learning.scoring import Scorer, with_forecast_band
from launchcurve.learning.training_set import TrainingSet
from launchcurve.operators import bundles, features
from launchcurve.plans import train
from launchcurve.schemas import DERIVED_FEATURES, TARGET
from launchcurve.sources import files
from launchcurve.sources.model_store import Models, load_models, save_models

# Map ``NetworkRegressor`` params to ``Hyperparameters`` and ``TrainingOptions`` fields.
_NETWORK_PARAMS = {
    "learningRate": "learning_rate",
    "numLayers": "num_layers",
    "hiddenUnits": "hidden_units",
    "dropoutRate": "dropout_rate",
    "batchSize": "batch_size",
}
_TRAINING_PARAMS = {
    "seed": "seed",
    "maxEpochs": "max_epochs",
    "patience": "patience",
    "replicas": "replicas",
}


class FeatureAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Assembles the ``features`` array from a first-week or feature table, keeping films with all sixteen features."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        has_derived_features = set(DERIVED_FEATURES) <= set(dataset.columns)
        return features.filter_scorable_films(
            dataset if has_derived_features else features.with_features(dataset)
        )


class ForecastBand(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``lower_bound`` and ``upper_bound`` to the forecasts of a ``NetworkModel``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_forecast_band(dataset)


class NetworkModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted network and scaler. Scores ``features``, adding ``model_id``, ``pred_log``, ``claimed_mape`` and ``forecast``."""

    def __init__(self, models: Models | None = None):
        super().__init__()
        self.saved = models

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scorer = Scorer(self.saved)
        return scorer.score(scorer.for_every_model(dataset.drop("model_id")))

    def write(self) -> MLWriter:
        return _NetworkWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _NetworkReader(cls)


class NetworkRegressor(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits ``target_audience`` on ``features``. Films are split by ``movie_cd`` for early stopping and testing."""

    learningRate = Param(
        Params._dummy(),
        "learningRate",
        "step size of the optimiser",
        TypeConverters.toFloat,
    )
    numLayers = Param(
        Params._dummy(), "numLayers", "number of hidden layers", TypeConverters.toInt
    )
    hiddenUnits = Param(
        Params._dummy(), "hiddenUnits", "units per hidden layer", TypeConverters.toInt
    )
    dropoutRate = Param(
        Params._dummy(),
        "dropoutRate",
        "share of units dropped in training",
        TypeConverters.toFloat,
    )
    batchSize = Param(
        Params._dummy(), "batchSize", "films per training batch", TypeConverters.toInt
    )
    seed = Param(
        Params._dummy(),
        "seed",
        "seed of the split and the weights",
        TypeConverters.toInt,
    )
    maxEpochs = Param(
        Params._dummy(), "maxEpochs", "most epochs of a fit", TypeConverters.toInt
    )
    patience = Param(
        Params._dummy(),
        "patience",
        "epochs without improvement that end a fit",
        TypeConverters.toInt,
    )
    replicas = Param(
        Params._dummy(),
        "replicas",
        "copies that are trained side by side",
        TypeConverters.toInt,
    )

    def __init__(self, **params):
        super().__init__()
        for defaults, param_fields in (
            (Hyperparameters(), _NETWORK_PARAMS),
            (TrainingOptions(), _TRAINING_PARAMS),
        ):
            self._setDefault(
                **{
                    name: getattr(defaults, field)
                    for name, field in param_fields.items()
                }
            )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        network_kwargs, training_kwargs = (
            {fields[name]: self.getOrDefault(name) for name in fields}
            for fields in (_NETWORK_PARAMS, _TRAINING_PARAMS)
        )
        trainable = dataset.filter(F.col(TARGET) >= 0).select(
            "movie_cd", "features", TARGET
        )
        training_set = TrainingSet.of_one_model(
            trainable, TrainingOptions(**training_kwargs)
        )
        evaluated_models, _ = train.evaluate_models(
            training_set,
            train.fit_and_log(training_set, Hyperparameters(**network_kwargs)),
        )
        return NetworkModel(train.with_saved_at(evaluated_models))


def serving_pipeline(models: Models) -> PipelineModel:
    """Build a pipeline that turns first-week rows into forecasts with bounds, using the latest valid model."""
    return PipelineModel(
        [
            FeatureAssembler(),
            NetworkModel(bundles.get_latest_valid_model(models)),
            ForecastBand(),
        ]
    )


class _NetworkWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_models(self.instance.saved, files.join(path, "data"))


class _NetworkReader(DefaultParamsReader):
    def load(self, path: str) -> NetworkModel:
        model = super().load(path)
        model.saved = bundles.get_latest_valid_model(
            load_models(self.sparkSession, files.join(path, "data"))
        )
        return model
