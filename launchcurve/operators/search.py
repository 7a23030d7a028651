"""Two-stage hyperparameter search: a random search over the parameter pools, then a grid around its best trials.

Candidate values are stored as five short array columns per search, one per parameter. A grid is built by
exploding those arrays within the partition that holds the search's row, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchcurve.functions.numbers import is_finite
from launchcurve.functions.text import format_plain_decimal
from launchcurve.operators.grouped import top_n_per_group
from launchcurve.operators.preparation import SEED
from launchcurve.schemas import (
    HYPERPARAMETER_TYPES,
    HYPERPARAMETER_NAMES,
    VALIDATION_METRICS,
)

RANDOM_STAGE, GRID_STAGE = 1, 2
RANDOM_TRIALS = 200
TOP_TRIALS = 3
TRIAL_RANK_ORDER = ("val_mae", "trial", "trial_id")

# The grid tries these multiples of each top trial's learning rate, within these bounds.
LEARNING_RATE_FACTORS = (0.5, 1.0, 2.0)
LEARNING_RATE_BOUNDS = (0.00009, 0.011)


def filter_scored_trials(trial_log: DataFrame) -> DataFrame:
    """Return the trials with a finite validation MAE. Only these are ever ranked or averaged."""
    return trial_log.filter(is_finite("val_mae"))


def unpivot_parameters(trials: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each trial into five ``param_name`` and ``param_value`` rows, keeping ``id_columns``."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in HYPERPARAMETER_NAMES)
    return trials.selectExpr(
        *id_columns,
        f"stack({len(HYPERPARAMETER_NAMES)}, {stack_args}) AS (param_name, param_value)",
    )


def format_parameter_value(name: str, value: Column) -> Column:
    """Format a parameter value as a string for reports."""
    return (
        format_plain_decimal(value)
        if HYPERPARAMETER_TYPES[name] == "double"
        else value.cast("string")
    )


def collect_parameter_pools(search_space: DataFrame) -> DataFrame:
    """Collect the search space into one row of five arrays, each in pool order."""
    pool_exprs = [
        f"sort_array(collect_list(struct(pool_pos, {data_type}(param_value) AS value))"
        f" FILTER (WHERE param_name = '{name}')).value AS {name}"
        for name, data_type in HYPERPARAMETER_TYPES.items()
    ]
    return search_space.selectExpr(*pool_exprs)


def expand_grid(candidates: DataFrame) -> DataFrame:
    """Return the Cartesian product of each row's five arrays, numbered in ``trial`` with the last parameter varying fastest."""
    id_columns = [
        name for name in candidates.columns if name not in HYPERPARAMETER_NAMES
    ]
    grid, index_expr = candidates, "0"
    for name in HYPERPARAMETER_NAMES:
        grid = grid.selectExpr("*", f"posexplode({name}) AS ({name}_at, {name}_value)")
        index_expr = f"({index_expr}) * size({name}) + {name}_at"
    return grid.selectExpr(
        *id_columns,
        f"{index_expr} + 1 AS trial",
        *[f"{name}_value AS {name}" for name in HYPERPARAMETER_NAMES],
    )


def sample_trials(
    search_space: DataFrame, num_trials: int = RANDOM_TRIALS, seed: int = SEED
) -> DataFrame:
    """Sample combinations uniformly without replacement by taking those with the lowest seeded hash."""
    grid = expand_grid(
        collect_parameter_pools(search_space).selectExpr(
            *[f"array_distinct({name}) AS {name}" for name in HYPERPARAMETER_NAMES]
        )
    )
    sort_keys = [
        F.expr(f"xxhash64({seed}L, {', '.join(HYPERPARAMETER_NAMES)})"),
        "trial",
    ]
    return (
        grid.orderBy(*sort_keys)
        .limit(num_trials)
        .withColumn("trial", F.row_number().over(Window.orderBy(*sort_keys)))
    )


def compute_space_coverage(search_space: DataFrame, trial_log: DataFrame) -> DataFrame:
    """Return every combination in the search space with its trial counts and its mean and best MAE."""
    grid = expand_grid(collect_parameter_pools(search_space))
    return grid.join(
        _aggregate_trials_by_parameters(trial_log), list(HYPERPARAMETER_NAMES), "left"
    ).selectExpr(
        "trial AS combo_no",
        *HYPERPARAMETER_NAMES,
        "coalesce(trials, 0) AS trials",
        "coalesce(scored, 0) AS scored",
        "mean_mae",
        "best_mae",
    )


def get_top_trials(trial_log: DataFrame) -> DataFrame:
    """Return the best random-stage trials of each search, breaking ties by the earlier trial."""
    random_trials = filter_scored_trials(trial_log).filter(f"stage = {RANDOM_STAGE}")
    top_trials = top_n_per_group(
        random_trials, ["search_id"], TRIAL_RANK_ORDER, TOP_TRIALS
    )
    return top_trials.select(
        "search_id",
        "place",
        "trial",
        *HYPERPARAMETER_NAMES,
        *VALIDATION_METRICS,
        "time_seconds",
    )


def get_top_trials_overall(trial_log: DataFrame) -> DataFrame:
    """Return the best random-stage trials across all searches."""
    return (
        filter_scored_trials(trial_log)
        .filter(f"stage = {RANDOM_STAGE}")
        .orderBy("val_mae", "trial_id")
        .limit(TOP_TRIALS)
    )


def build_grid_candidates(top_trials: DataFrame, search_space: DataFrame) -> DataFrame:
    """Expand the parameter values of each search's top trials into five ascending candidate arrays.

    A learning rate contributes itself, its half and its double, within bounds. Any other value contributes
    itself and its neighbours in the pool, or nothing if it is not in the pool.
    """
    neighbour_window = (
        Window.partitionBy("param_name").orderBy("pool_pos").rowsBetween(-1, 1)
    )
    neighbours = search_space.withColumn(
        "near", F.collect_list("param_value").over(neighbour_window)
    )
    multiples = ", ".join(
        f"param_value * {factor}D" for factor in LEARNING_RATE_FACTORS
    )
    rates_expr = f"filter(array({multiples}), rate -> rate BETWEEN {LEARNING_RATE_BOUNDS[0]}D AND {LEARNING_RATE_BOUNDS[1]}D)"
    candidate_values = (
        unpivot_parameters(top_trials, "search_id")
        .join(neighbours, ["param_name", "param_value"], "left")
        .selectExpr(
            "*",
            f"explode_outer(IF(param_name = 'learning_rate', {rates_expr}, near)) AS value",
        )
    )
    candidate_arrays = [
        F.expr(
            f"sort_array(collect_set({data_type}(value)) FILTER (WHERE param_name = '{name}')) AS {name}"
        )
        for name, data_type in HYPERPARAMETER_TYPES.items()
    ]
    return candidate_values.groupBy("search_id").agg(*candidate_arrays)


def format_candidate_table(candidates: DataFrame) -> DataFrame:
    """Format candidate arrays for display: one JSON list per parameter, plus the grid size."""

    def build_row(label: str, text: Column, count: Column) -> Column:
        return F.struct(
            F.lit(label).alias("param_name"),
            text.alias("value_list"),
            count.alias("num_values"),
        )

    def format_as_json(name: str) -> Column:
        return F.format_string(
            "[%s]",
            F.array_join(
                F.transform(name, lambda value: format_parameter_value(name, value)),
                ", ",
            ),
        )

    grid_size = F.expr(
        " * ".join(f"bigint(size({name}))" for name in HYPERPARAMETER_NAMES)
    )
    rows = [
        build_row(name, format_as_json(name), F.expr(f"bigint(size({name}))"))
        for name in HYPERPARAMETER_NAMES
    ]
    return candidates.select(
        "search_id",
        F.inline(
            F.array(
                *rows,
                build_row("TOTAL_COMBINATIONS", grid_size.cast("string"), grid_size),
            )
        ),
    )


def find_pending_trials(grid: DataFrame, trial_log: DataFrame) -> DataFrame:
    """Return the grid trials with no result yet. Logged trials are matched on parameter values, not trial number."""
    attempts = _aggregate_trials_by_parameters(
        trial_log.filter(f"stage = {GRID_STAGE}"), "search_id"
    )
    pending = grid.join(attempts, ["search_id", *HYPERPARAMETER_NAMES], "left").filter(
        "coalesce(scored, 0) = 0"
    )
    return pending.selectExpr(
        *grid.columns, "IF(scored IS NULL, 'not_run', 'failed') AS reason"
    )


def get_best_trials(trial_log: DataFrame) -> DataFrame:
    """Return each search's best grid trial, its MAE improvement over the random stage, and the total search time."""
    trials = trial_log.withColumns(
        {name: _finite_or_null(name) for name in ("val_mae", "time_seconds")}
    )
    ranking_struct = f"struct({', '.join([*TRIAL_RANK_ORDER, *HYPERPARAMETER_NAMES])})"
    searches = trials.groupBy("search_id").agg(
        F.expr(
            f"min({ranking_struct}) FILTER (WHERE stage = {GRID_STAGE} AND val_mae IS NOT NULL) AS best"
        ),
        F.expr(f"min(val_mae) FILTER (WHERE stage = {RANDOM_STAGE}) AS stage1_mae"),
        F.expr("coalesce(sum(time_seconds), 0D) AS total_seconds"),
    )
    return searches.filter("best IS NOT NULL").selectExpr(
        "search_id",
        *[f"best.{name}" for name in ("trial", *HYPERPARAMETER_NAMES, "val_mae")],
        "stage1_mae",
        "stage1_mae - best.val_mae AS gain",
        "total_seconds",
    )


def _finite_or_null(name: str) -> Column:
    return F.when(is_finite(name), F.col(name))


def _aggregate_trials_by_parameters(trial_log: DataFrame, *keys: str) -> DataFrame:
    return (
        trial_log.withColumn("val_mae", _finite_or_null("val_mae"))
        .groupBy(*keys, *HYPERPARAMETER_NAMES)
        .agg(
            F.expr("count(*) AS trials"),
            F.expr("count(val_mae) AS scored"),
            F.expr("avg(val_mae) AS mean_mae"),
            F.expr("min(val_mae) AS best_mae"),
        )
    )
