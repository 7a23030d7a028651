"""Jobs that train, evaluate and publish neural networks with fixed hyperparameters."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcurve.errors import JobError, NoUsableModelError
from launchcurve.functions.metrics import accuracy
from launchcurve.learning import cohorts, fine_tuning, trainer
from launchcurve.learning.options import (
    KNOWN_BEST,
    SIDE_BY_SIDE,
    Hyperparameters,
    TrainingOptions,
)
from launchcurve.learning.scoring import Scorer
from launchcurve.learning.training_set import TrainingSet
from launchcurve.operators import bundles, evaluation, features
from launchcurve.operators import films as charted
from launchcurve.operators.chart import filter_valid_rows
from launchcurve.schemas import TARGET, VALIDATION_METRICS
from launchcurve.sources import files, tables
from launchcurve.sources.chart_store import read_chart
from launchcurve.sources.model_store import (
    INHERITED_METRICS_COLUMN,
    Models,
    load_models,
    save_models,
)
from launchcurve.sources.scratch import materialize

log = logging.getLogger(__name__)

MODELS_DIR = "models"
PROGRESS_DIR = "fit_progress"
TEST_METRICS = ("test_mae", "test_mape", "test_r2")

# Limits log output only; the output tables contain the metrics for every model.
MAX_LOGGED_MODELS = 20


def final_fit(
    spark: SparkSession,
    films: str,
    output: str,
    parameters: Hyperparameters = KNOWN_BEST,
    options: TrainingOptions = TrainingOptions(),
    model_id: int = 1,
) -> DataFrame:
    """Train, evaluate and save one model, then forecast every film with the reloaded model."""
    dataset = TrainingSet.of_one_model(
        read_trainable_films(spark, films), options, model_id
    )
    return publish_models(dataset, parameters, output).select(
        "movie_cd", "split_name", TARGET, "forecast", *TEST_METRICS
    )


def market_models(
    spark: SparkSession,
    chart: str,
    output: str,
    parameters: Hyperparameters = Hyperparameters(),
    options: TrainingOptions = SIDE_BY_SIDE,
) -> DataFrame:
    """Train, evaluate and save one model per market with enough films, using the market ID as ``model_id``.

    Markets whose training diverges are logged and get no model or forecasts; the other models are still saved.
    """
    openings_df = charted.labelled_openings(
        charted.openings(filter_valid_rows(read_chart(spark, chart)))
    )
    trainable_df = features.filter_trainable_films(
        features.with_features(openings_df)
    ).select("movie_cd", "market_id", "features", TARGET)
    dataset = TrainingSet.of_split_films(
        cohorts.by_market(trainable_df, options.seed), options
    )
    if dataset.models:
        forecasts_df = publish_models(dataset, parameters, output)
    else:
        log.warning(
            "No market has %s films, so any earlier models stay in place",
            cohorts.MIN_FILMS,
        )
        forecasts_df = dataset.films.withColumn("forecast", F.lit(None).cast("double"))
    return forecasts_df.select(
        "movie_cd", "market_id", "market_films", "split_name", TARGET, "forecast"
    )


def yearly_backtest(
    spark: SparkSession,
    films: str,
    output: str,
    parameters: Hyperparameters = Hyperparameters(),
    options: TrainingOptions = SIDE_BY_SIDE,
) -> DataFrame:
    """Forecast each year's films with a model trained only on earlier years."""
    trainable_df = read_trainable_films(spark, films, "open_year")
    dataset = TrainingSet.of_split_films(
        cohorts.by_year(trainable_df, options.seed), options
    )
    scorer = Scorer(
        trainer.as_models(dataset, fit_and_log(dataset, parameters, output))
    )
    scored_df = scorer.score(dataset.films.filter("split_name = 'test'"))
    forecasts_df = scored_df.select(
        "movie_cd", "open_year", TARGET, "earlier_films", "forecast"
    )
    return tables.save_and_reload_table(forecasts_df, output, "yearly_backtest")


def cross_validate(
    spark: SparkSession,
    films: str,
    output: str,
    folds: int = 5,
    parameters: Hyperparameters = Hyperparameters(),
    options: TrainingOptions = SIDE_BY_SIDE,
) -> DataFrame:
    """Run k-fold cross-validation to measure how sensitive the test metrics are to the split.

    Each fold's model and scaler are fitted on the other folds only. Writes the out-of-fold forecasts with their
    fold's metrics, and each metric's mean and range across folds. Returns no rows if there are too few films.
    """
    dataset = TrainingSet.of_split_films(
        cohorts.by_fold(read_trainable_films(spark, films), folds, options.seed),
        options,
    )
    scorer = Scorer(
        trainer.as_models(dataset, fit_and_log(dataset, parameters, output))
    )
    test_predictions_df = scorer.score(dataset.films.filter("split_name = 'test'"))
    scored_df = materialize(
        test_predictions_df.select(
            "model_id", "movie_cd", "fold", TARGET, "pred_log", "forecast"
        )
    )
    fold_metrics_df = (
        scored_df.filter("forecast IS NOT NULL")
        .groupBy("model_id")
        .agg(*accuracy(TARGET, "forecast"))
    )
    grouped_by_metric = fold_metrics_df.unpivot(
        "model_id", None, "metric", "value"
    ).groupBy("metric")
    summary_df = grouped_by_metric.agg(
        *[F.expr(f"{stat}(value) AS {stat}_value") for stat in ("mean", "min", "max")]
    )
    for row in tables.save_and_reload_table(
        summary_df, output, "fold_summary"
    ).collect():
        log.info("Over %s folds: %s", folds, row.asDict())
    forecasts_df = dataset.join_per_model(
        scored_df, fold_metrics_df.toDF("model_id", "fold_mae", "fold_mape", "fold_r2")
    )
    return tables.save_and_reload_table(
        forecasts_df.drop("model_id"), output, "cross_validation"
    )


def fine_tune(
    spark: SparkSession,
    films: str,
    models: str,
    output: str,
    steps: int = fine_tuning.STEPS,
    learning_rate: float = fine_tuning.LEARNING_RATE,
) -> DataFrame:
    """Fine-tune the latest valid model on all labelled films and save it to a separate location.

    There is no holdout set, so the fine-tuned model keeps the base model's test metrics, and its
    metadata marks them as inherited.
    """
    output_path = files.join(output, MODELS_DIR)
    if files.qualify_path(spark, output_path) == files.qualify_path(spark, models):
        raise JobError(
            "the tuned model needs a location of its own, so that the starting model stays in use"
        )
    base_model = bundles.get_latest_valid_model(load_models(spark, models))
    tuned_model, losses_df = fine_tuning.fine_tune(
        base_model, read_trainable_films(spark, films), steps, learning_rate
    )
    save_models(
        with_saved_at(
            tuned_model._replace(
                configs=tuned_model.configs.withColumn(
                    INHERITED_METRICS_COLUMN, F.lit(True)
                )
            )
        ),
        output_path,
    )
    return tables.save_and_reload_table(losses_df, output, "fine_tuning_losses")


def read_trainable_films(
    spark: SparkSession, location: str, *extra_columns: str
) -> DataFrame:
    """Read each trainable film's code, feature vector, target and ``extra_columns`` from a feature or first-week table."""
    table = tables.detect_film_table(spark, location)
    films_df = table.read(spark, location)
    if table is tables.FIRST_WEEKS:
        films_df = features.with_features(films_df)
    return features.filter_trainable_films(films_df).select(
        "movie_cd", "features", TARGET, *extra_columns
    )


def fit_and_log(
    dataset: TrainingSet, parameters: Hyperparameters, output: str | None = None
) -> DataFrame:
    """Fit each model in the training set, log validation metrics, and write all models' metrics to ``output``.

    Diverged fits have a null best epoch. They are logged, and the job fails only if every fit diverges.
    Training is also checkpointed in ``output``, so a restarted job resumes where it stopped.
    """
    fits_df = trainer.fit_models(
        dataset, parameters, output and files.join(output, PROGRESS_DIR)
    )
    summary_df = fits_df.selectExpr(
        "model_id", "size(history) AS epochs", "best_epoch", *VALIDATION_METRICS
    )
    if output:
        summary_df = tables.save_and_reload_table(
            summary_df, output, "validation_scores"
        )
    logged_fits = summary_df.orderBy(F.isnotnull("best_epoch"), "model_id").take(
        MAX_LOGGED_MODELS
    )
    for fit in logged_fits:
        log.info("Fitted %s", fit.asDict())
    if logged_fits and logged_fits[0].best_epoch is None:
        diverged_count = summary_df.filter("best_epoch IS NULL").count()
        if diverged_count == dataset.models:
            raise NoUsableModelError(f"training diverged with {parameters}")
        log.error(
            "Training of %s of %s models diverged, first that of %s",
            diverged_count,
            dataset.models,
            logged_fits[0].model_id,
        )
    return fits_df


def evaluate_models(
    dataset: TrainingSet, fits_df: DataFrame
) -> tuple[Models, DataFrame]:
    """Return the non-diverged models with their test metrics, and the test set predictions."""
    fitted_models = trainer.as_models(dataset, fits_df)
    test_predictions_df = materialize(
        Scorer(fitted_models)
        .score(dataset.films.filter("split_name = 'test'"))
        .drop("features")
    )
    metrics_df = test_predictions_df.groupBy("model_id").agg(
        F.struct(*accuracy(TARGET, "forecast")).alias("test_performance")
    )
    configs_df = dataset.join_per_model(
        fitted_models.configs.drop("test_performance"), metrics_df
    )
    return Models(configs_df, fitted_models.weights), test_predictions_df.filter(
        "forecast IS NOT NULL"
    )


def publish_models(
    dataset: TrainingSet, parameters: Hyperparameters, output: str
) -> DataFrame:
    """Fit, evaluate and save each model in the training set, along with learning curves and test forecasts.

    Returns all films with the ``forecast`` and test metrics from the reloaded models.
    """
    fits_df = fit_and_log(dataset, parameters, output)
    models, test_predictions_df = evaluate_models(dataset, fits_df)
    tables.save_and_reload_table(
        trainer.learning_curves(fits_df), output, "learning_curve"
    )
    tables.save_and_reload_table(
        evaluation.predicted_vs_actual(test_predictions_df, "model_id", TARGET),
        output,
        "predicted_vs_actual",
    )
    save_models(with_saved_at(models), files.join(output, MODELS_DIR))

    saved_models = load_models(fits_df.sparkSession, files.join(output, MODELS_DIR))
    metrics_df = saved_models.configs.select("model_id", "test_performance.*").toDF(
        "model_id", *TEST_METRICS
    )
    for row in metrics_df.orderBy(F.desc("test_mape")).take(MAX_LOGGED_MODELS):
        log.info("Saved %s", row.asDict())
    return dataset.join_per_model(Scorer(saved_models).score(dataset.films), metrics_df)


def with_saved_at(
    models: Models, not_before: datetime.datetime | None = None
) -> Models:
    """Set ``saved_at`` on the models to the current UTC time, or to ``not_before`` if that is later."""
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    now = max(now, not_before or now)
    return models._replace(
        configs=models.configs.withColumn("saved_at", F.expr(f"TIMESTAMP_NTZ '{now}'"))
    )
