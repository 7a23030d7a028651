"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from launchcurve.errors import JobError
from launchcurve.plans import (
    collect,
    daily,
    features,
    forecast,
    handover,
    imports,
    release,
    report,
    train,
    tune,
)
from launchcurve.queries import catalogue
from launchcurve.session import build_session
from launchcurve.sources.tables import FORMATS
from launchcurve.streaming import feeds, films, trials

log = logging.getLogger(__name__)

JOBS = (
    collect.collect,
    collect.compact_chart,
    collect.correct_chart,
    collect.export_chart_csv,
    imports.import_feed_csv,
    imports.import_film_archive,
    imports.import_search_logs,
    features.preprocess,
    features.derive_features,
    features.chart_to_features,
    tune.random_search,
    tune.refined_search,
    tune.resume_search,
    tune.train_and_publish,
    train.final_fit,
    train.market_models,
    train.yearly_backtest,
    train.cross_validate,
    train.fine_tune,
    release.promote_model,
    release.publish_search_winners,
    handover.export_models,
    handover.import_models,
    forecast.forecast,
    forecast.settle_forecasts,
    report.trial_report,
    daily.refresh_and_forecast,
    daily.retrain,
    daily.upsert_features,
    feeds.stream_chart,
    feeds.stream_fetch_health,
    feeds.stream_collection_runs,
    films.stream_film_features,
    films.stream_opening_forecasts,
    films.stream_forecasts,
    trials.stream_early_stop,
    trials.stream_leaderboard,
    trials.stream_holdout_metrics,
    catalogue.query,
)

HELP = {
    "archive": "chart table that a new store starts from; read in place and never changed",
    "batch_size": "films per training batch",
    "block_momentum": "share of the last change of the replicas' average by which they start ahead",
    "chart": "raw chart: a table or a chart store",
    "checkpoint_films": "films that a replica learns from before progress is saved; has no effect on results",
    "data_dir": "folder of NAME.parquet tables",
    "dropout_rate": "share of hidden units dropped in training",
    "epoch_losses": "landing folder of losses per trial and epoch",
    "feed_csv": "CSV file, or folder of them, with a date column and the feed's field names",
    "files_per_batch": "most files to take in one batch",
    "films": "feature table or first-week table",
    "first_weeks": "first-week table",
    "folders": "location of model_id=N folders, each with the two JSON files of a model",
    "folds": "number of folds",
    "hidden_units": "units per hidden layer",
    "holdout_scores": "landing folder of network outputs on held-out films",
    "learning_rate": "step size of the optimiser",
    "market_id": "market of all files, unless they lie in market_id=N folders",
    "markets": "table of markets and their collection windows",
    "max_epochs": "most epochs of a fit",
    "missing_values": "words that stand for a missing value, such as NA",
    "model_id": "id to save the model under",
    "models": "saved models, or a folder with the two model tables",
    "name": f"one of {', '.join(sorted(catalogue.QUERIES))}",
    "num_layers": "number of hidden layers",
    "output": "folder in which the job replaces its own tables",
    "patience": "epochs without a lower validation loss that end a fit",
    "poll_seconds": "keep running, and look for new files this often",
    "quota": "most dates to try per market",
    "replica_films": "about the most training films of one replica; more films get more replicas",
    "replicas": "copies of a network that are trained side by side",
    "requests": "forecast requests",
    "responses": "landed responses of the feeds",
    "run_date": "day of the run, yyyy-MM-dd; dates up to the day before are due",
    "search_id": "id to log the trials, and to save the model, under",
    "search_space": "table of the parameters' value pools",
    "seed": "seed of the split, the draw of trials and the weights",
    "stage_logs": "folder of CSV logs in search_id=N/stage=K folders",
    "starting_models": "saved models that a new model store starts from; never changed",
    "steps": "number of full-batch steps",
    "store": "chart store",
    "table_format": "format of the written tables",
    "through_line": "last line number to export",
    "trial_log": "log of tuning trials",
    "trials": "number of combinations that the random stage draws",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    parser = build_parser(
        "launchcurve", "Forecast final admissions from a film's first week.", JOBS, HELP
    )
    return run_job(parser, argv, spark)


def run_job(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> int:
    """Parse ``argv`` with a parser from ``build_parser``, run the selected job and return the exit status."""
    parsed_args = vars(parser.parse_args(argv))
    try:
        job_kwargs = {
            name: _resolve_argument(parsed_args, name, param_type)
            for name, param_type, _ in _get_job_parameters(parsed_args["job"])
        }
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("launchcurve").setLevel(logging.INFO)
    try:
        parsed_args["job"](spark or build_session(), **job_kwargs)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser(
    program: str,
    description: str,
    jobs: Sequence[Callable],
    help_texts: Mapping[str, str],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``help_texts`` maps parameter names to their help text."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        for name, param_type, default in _get_job_parameters(job):
            if dataclasses.is_dataclass(param_type):
                for field, field_type in typing.get_type_hints(param_type).items():
                    _add_option(
                        subparser,
                        field,
                        field_type,
                        getattr(default, field),
                        help_texts[field],
                    )
            else:
                _add_option(subparser, name, param_type, default, help_texts[name])
    return parser


def _get_job_parameters(job: Callable) -> list[tuple[str, type, object]]:
    """Return the name, type and default of each job parameter after the leading Spark session."""
    type_hints = typing.get_type_hints(job)
    return [
        (name, type_hints[name], param.default)
        for name, param in inspect.signature(job).parameters.items()
    ][1:]


def _resolve_argument(parsed_args: dict, name: str, param_type: type) -> object:
    """Return the value of a job argument, building a dataclass from the options for its fields."""
    if dataclasses.is_dataclass(param_type):
        return param_type(
            **{
                field.name: parsed_args[field.name]
                for field in dataclasses.fields(param_type)
            }
        )
    return parsed_args[name]


def _add_option(
    subparser: argparse.ArgumentParser,
    name: str,
    param_type: type,
    default: object,
    help_text: str,
) -> None:
    is_list = typing.get_origin(param_type) is Sequence
    param_type = next(iter(typing.get_args(param_type)), param_type)
    required = default is inspect.Parameter.empty
    subparser.add_argument(
        "--" + name.replace("_", "-"),
        type=datetime.date.fromisoformat if param_type is datetime.date else param_type,
        nargs="*" if is_list else None,
        choices=FORMATS if name == "table_format" else None,
        required=required,
        default=default,
        help=help_text
        + ("" if required or default in (None, ()) else f" (default: {default})"),
    )
