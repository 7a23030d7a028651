"""Model input preparation: reproducible exact-size splits and feature standardisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchcurve.functions.forecast import log_label
from launchcurve.operators.grouped import join_group_summary
from launchcurve.schemas import FEATURES, TARGET

SEED = 42

# Training and validation fractions; the remainder is the test set.
SPLIT_FRACTIONS = {"train": 0.7, "val": 0.15}

# Used as the standard deviation of a constant feature.
CONSTANT_STD_THRESHOLD = 1e-8

# Films are counted in 2^16 hash buckets to locate the split boundaries.
_BUCKET_BITS = 16


def with_split(
    films: DataFrame,
    seed: int = SEED,
    keys: Sequence[str] = (),
    fractions: Mapping[str, float] = SPLIT_FRACTIONS,
    remainder_split: str = "test",
    few_groups: bool = False,
) -> DataFrame:
    """Add ``split_name``, assigning exactly floor(n * fraction) of a group's n films to each named split.

    Films are ordered by a seeded hash of their code, so the result is independent of input order and partitioning.
    Only the hash buckets that contain a split boundary are sorted; all other films are just compared
    with the boundaries. With ``few_groups``, the boundaries are broadcast to avoid shuffling the films.
    """
    if sum(fractions.values()) >= 1:
        raise ValueError(f"the shares must leave some films for {remainder_split!r}")
    end_offsets = accumulate(
        (f"floor(total * {fraction}D)" for fraction in fractions.values()),
        "{} + {}".format,
    )
    assigned = _assign_splits(films, seed, keys, list(end_offsets), few_groups)
    return assigned.selectExpr(
        *films.columns, f"array{(*fractions, remainder_split)}[_set] AS split_name"
    )


def with_folds(films: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold`` using the same method as ``with_split``. Fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError("there must be at least two folds")
    end_offsets = [f"total * {fold} DIV {num_folds}" for fold in range(1, num_folds)]
    return _assign_splits(films, seed, (), end_offsets, few_groups=False).selectExpr(
        *films.columns, "_set + 1 AS fold"
    )


def _assign_splits(
    films: DataFrame,
    seed: int,
    keys: Sequence[str],
    end_offsets: Sequence[str],
    few_groups: bool,
) -> DataFrame:
    """Add the 0-based split index ``_set``. ``end_offsets`` are cumulative split sizes, as SQL over the group's ``total``."""
    hashed = films.withColumn(
        "_draw", F.expr(f"struct(xxhash64({seed}L, movie_cd) AS hash, movie_cd)")
    )
    offsets_by_split = {
        f"set{index}": offset for index, offset in enumerate(end_offsets)
    }
    boundaries = _compute_split_boundaries(
        hashed.select(*keys, "_draw"), keys, offsets_by_split, few_groups
    )
    when_clauses = " ".join(
        f"WHEN _draw < _after_set{index} THEN {index}"
        for index in range(len(end_offsets))
    )
    return join_group_summary(hashed, boundaries, keys).withColumn(
        "_set", F.expr(f"CASE {when_clauses} ELSE {len(end_offsets)} END")
    )


def _compute_split_boundaries(
    hashed: DataFrame,
    keys: Sequence[str],
    end_offsets: Mapping[str, str],
    few_groups: bool,
) -> DataFrame:
    """Return the exclusive upper bound on the sort key ``_draw`` for each group and split."""
    hashed = hashed.withColumn(
        "bucket", F.expr(f"shiftright(_draw.hash, {64 - _BUCKET_BITS})")
    )
    running_window = Window.partitionBy(*keys).orderBy("bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # For each split, find the bucket of the first film past its end, and that film's rank within the bucket.
    position_exprs = [
        F.expr(
            f"min(struct(bucket, {offset} - through + count + 1 AS place)) FILTER (WHERE through > {offset}) AS {name}"
        )
        for name, offset in end_offsets.items()
    ]
    positions = (
        hashed.groupBy(*keys, "bucket")
        .count()
        .withColumns(
            {
                "through": F.sum("count").over(running_window),
                "total": F.sum("count").over(group_window),
            }
        )
        .groupBy(*keys)
        .agg(*position_exprs)
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in end_offsets)
    boundaries = (
        join_group_summary(
            hashed, F.broadcast(positions) if few_groups else positions, keys
        )
        .selectExpr(
            *hashed.columns,
            f"stack({len(end_offsets)}, {stack_args}) AS (set_name, border)",
        )
        .filter("bucket = border.bucket")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*keys, "set_name").orderBy("_draw")),
        )
        .filter("place = border.place")
        .groupBy(*keys)
        .agg(
            *[
                F.expr(
                    f"min(_draw) FILTER (WHERE set_name = '{name}') AS _after_{name}"
                )
                for name in end_offsets
            ]
        )
    )
    return F.broadcast(boundaries) if few_groups else boundaries


def standardise_features() -> Column:
    """Return ``features`` as z-scores, using the row's ``feature_mean`` and ``feature_std``."""
    z_scores = [
        f"(features[{i}] - feature_mean[{i}]) / feature_std[{i}]"
        for i in range(len(FEATURES))
    ]
    return F.expr(f"array({', '.join(z_scores)})")


def feature_name_at(position: str) -> Column:
    """Return the name of the feature at a 0-based position in the feature vector."""
    return F.expr(f"array({', '.join(map(repr, FEATURES))})[{position}]")


def compute_feature_statistics(films: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the mean and population standard deviation per group and feature.

    Constant features are flagged, since any other value for such a feature scales to an extreme z-score.
    """
    feature_values = films.selectExpr(
        *keys, "posexplode(features) AS (position, value)"
    )
    stats = feature_values.groupBy(*keys, "position").agg(
        F.expr("count(*) AS films"),
        F.expr("IF(min(value) = max(value), min(value), avg(value)) AS mean_value"),
        F.expr(
            f"IF(min(value) = max(value), {CONSTANT_STD_THRESHOLD}D, stddev_pop(value)) AS std_value"
        ),
        F.expr("min(value) = max(value) AS is_constant"),
    )
    feature_id_columns = [
        F.expr("position + 1 AS feature_pos"),
        feature_name_at("position").alias("feature"),
    ]
    return stats.select(
        *keys, *feature_id_columns, "films", "mean_value", "std_value", "is_constant"
    )


def fit_scalers(films: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Collect ``compute_feature_statistics`` into ``feature_mean`` and ``feature_std`` arrays, one row per group."""
    sorted_stats = F.expr(
        "sort_array(collect_list(struct(feature_pos, mean_value, std_value))) AS ordered"
    )
    group_stats = (
        compute_feature_statistics(films, keys).groupBy(*keys).agg(sorted_stats)
    )
    return group_stats.selectExpr(
        *keys, "ordered.mean_value AS feature_mean", "ordered.std_value AS feature_std"
    )


def build_training_matrix(split_films: DataFrame) -> DataFrame:
    """Standardise all films with a scaler fitted on the training split only, and add the log-transformed label."""
    with_scaler = join_group_summary(
        split_films, fit_scalers(split_films.filter("split_name = 'train'")), ()
    )
    return with_scaler.select(
        "movie_cd",
        "split_name",
        standardise_features().alias("features"),
        log_label(TARGET).alias("label"),
        TARGET,
    )
