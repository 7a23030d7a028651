"""Derive model features from first-week rows and compute their summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchcurve.functions import features as formulas
from launchcurve.functions.numbers import as_vector, all_not_null
from launchcurve.functions.text import format_compact_date, parse_archived_date
from launchcurve.operators.grouped import (
    approximate_quantiles,
    evaluate_once,
    exact_quantiles,
)
from launchcurve.schemas import (
    DERIVED_FEATURES,
    FEATURES,
    FILM_IDENTITY_COLUMNS,
    MEAN_FEATURES,
    TARGET,
    DAYS_PER_WEEK,
    feature_names,
    first_week_columns,
    require_columns,
)

PROFILE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _derived_feature_columns(
    column_template: str, n_days: int, opening_date_col: str
) -> dict[str, Column]:
    """Build the seven derived features. ``column_template`` is a format string with ``{day}`` and ``{measure}``."""

    def daily_columns(measure: str) -> list[str]:
        return [
            column_template.format(day=day, measure=measure)
            for day in range(1, n_days + 1)
        ]

    return {
        "week1_total": formulas.window_total(daily_columns("audience")),
        **{
            name: formulas.window_mean(daily_columns(measure))
            for name, measure in MEAN_FEATURES.items()
        },
        "day_over_day_ratio": formulas.last_to_first_ratio(daily_columns("audience")),
        "weekend_ratio": formulas.weekend_ratio(
            daily_columns("audience"), opening_date_col
        ),
    }


def with_features(first_weeks: DataFrame, n_days: int = DAYS_PER_WEEK) -> DataFrame:
    """Add the derived features and keep all other columns. Requires no shuffle."""
    require_columns(
        first_weeks.columns, first_week_columns(n_days), "the first-week table"
    )
    derived_columns = _derived_feature_columns(
        "day{day}_{measure}", n_days, "opening_date"
    )
    mean_columns = {name: derived_columns.pop(name) for name in MEAN_FEATURES}
    # Use two projections: with a single one, Spark would generate a method too large for the JVM to compile.
    with_means = evaluate_once(
        first_weeks, opening_date=parse_archived_date("open_dt"), **mean_columns
    )
    return evaluate_once(with_means, **derived_columns).drop("opening_date")


def build_feature_table(
    first_weeks: DataFrame, n_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return the film identity columns, the features in model order, and the target."""
    return with_features(first_weeks, n_days).selectExpr(
        *FILM_IDENTITY_COLUMNS, *feature_names(n_days), TARGET
    )


def build_window_features(
    film_openings: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """Compute the derived features for several window lengths, reusing the openings built for the longest one."""
    aliases = {
        "week1_total": "window_total",
        "day_over_day_ratio": "last_to_first_ratio",
    }
    opening_dates, window_structs = {}, []
    for n_days in window_lengths:
        day_columns = [f"day{day}" for day in range(1, n_days + 1)]
        opening_date_col = f"opened_{n_days}"
        opening_dates[opening_date_col] = F.expr(
            f"array_min(array({', '.join(day_columns)})).open_dt"
        )
        derived_columns = _derived_feature_columns(
            "day{day}.{measure}", n_days, opening_date_col
        )
        window_struct = F.struct(
            F.lit(n_days).alias("n_days"),
            "movie_cd",
            format_compact_date(opening_date_col).alias("open_dt"),
            *[
                column.alias(aliases.get(name, name))
                for name, column in derived_columns.items()
            ],
            TARGET,
        )
        window_structs.append(
            F.when(all_not_null([*day_columns, TARGET]), window_struct)
        )
    per_film = film_openings.withColumns(opening_dates).select(
        F.array(*window_structs).alias("windows")
    )
    return per_film.select(F.inline_outer("windows")).filter("n_days IS NOT NULL")


def filter_scorable_films(films: DataFrame) -> DataFrame:
    """Keep films with no null features and assemble their features into the ``features`` array."""
    return films.filter(all_not_null(FEATURES)).withColumn(
        "features", as_vector(FEATURES)
    )


def filter_trainable_films(films: DataFrame) -> DataFrame:
    """Keep scorable films with a non-negative target."""
    return filter_scorable_films(films.filter(f"{TARGET} >= 0"))


def detect_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming feature rows that are new or differ from the existing ones, with a ``merge_action``."""
    previous = existing.select("movie_cd", F.struct(*incoming.columns).alias("before"))
    changed = incoming.join(previous, "movie_cd", "left").filter(
        ~F.col("before").eqNullSafe(F.struct(*incoming.columns))
    )
    return changed.withColumn(
        "merge_action", F.expr("IF(before IS NULL, 'inserted', 'updated')")
    ).drop("before")


def summarise_features(films: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median, minimum and maximum of each derived feature and the target."""
    aggregates = [
        F.expr("count(value) AS films"),
        F.expr("avg(value) AS mean_value"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    ]
    unpivoted = _unpivot_features(films, (*DERIVED_FEATURES, TARGET))
    stats = exact_quantiles(
        unpivoted, ["feature"], "value", {"median_value": 0.5}, aggregates
    )
    return stats.select(
        "feature", "films", "mean_value", "median_value", "min_value", "max_value"
    )


def build_quantile_profile(films: DataFrame) -> DataFrame:
    """Compute approximate quantiles of every feature and the target in one pass."""
    unpivoted = _unpivot_features(films, (*FEATURES, TARGET))
    return approximate_quantiles(
        unpivoted,
        ["feature"],
        "value",
        PROFILE_QUANTILES,
        [F.expr("count(value) AS films")],
    )


def _unpivot_features(films: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to long format, adding one null row per feature so that each appears even when the input is empty."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in columns)
    null_rows = ", ".join(f"('{name}', double(NULL))" for name in columns)
    unpivoted = films.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (feature, value)"
    )
    return unpivoted.union(films.sparkSession.sql(f"VALUES {null_rows}"))
