"""Tests for train/validation/test splits, feature scaling and the linear baseline."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchcurve.operators import preparation
from launchcurve.queries import features, load_sql, training
from tests.compare import assert_same_rows


def make_film_codes_df(spark, count: int):
    return spark.range(count).selectExpr("id", "string(id) AS movie_cd")


@pytest.mark.parametrize(
    "count, sizes",
    [(0, (0, 0, 0)), (1, (0, 0, 1)), (90, (62, 13, 15)), (100, (70, 15, 15))],
)
def test_split_sizes_use_double_precision_products(spark, count, sizes):
    split_counts = Counter(
        row.split_name
        for row in preparation.with_split(make_film_codes_df(spark, count)).collect()
    )
    assert (split_counts["train"], split_counts["val"], split_counts["test"]) == sizes


def test_split_matches_global_sort_with_many_rows_per_hash_range(spark):
    films_df = make_film_codes_df(spark, 300_001)
    split_df = preparation.with_split(films_df.repartition(5)).orderBy(
        F.xxhash64(F.lit(42).cast("long"), "movie_cd")
    )
    assert (
        split_df.toArrow()["split_name"].to_pylist()
        == ["train"] * 210_000 + ["val"] * 45_000 + ["test"] * 45_001
    )


def test_groups_are_split_independently(spark):
    films_df = make_film_codes_df(spark, 400).withColumn(
        "market", F.expr("int(log2(id + 1))")
    )
    all_market_rows = preparation.with_split(films_df, keys=["market"]).collect()
    for market in (0, 3, 7):
        single_market_df = preparation.with_split(
            films_df.where(f"market = {market}").orderBy(F.desc("id"))
        )
        assert_same_rows(
            [row for row in all_market_rows if row.market == market], single_market_df
        )


def test_different_seeds_give_different_splits(spark):
    splits = [
        set(preparation.with_split(make_film_codes_df(spark, 50), seed).collect())
        for seed in (1, 2)
    ]
    assert splits[0] != splits[1]


def test_splits_have_similar_mean_opening_year(spark, small_dir):
    films_pdf = features.film_split(spark, small_dir).toPandas()
    for _, years in films_pdf.groupby("split_name").open_year:
        assert (
            abs(years.mean() - films_pdf.open_year.mean())
            < 5 * films_pdf.open_year.std() / len(years) ** 0.5
        )


def test_constant_feature_uses_fallback_std(spark):
    films_df = spark.createDataFrame(
        [([float(value), 0.1],) for value in (1, 2, 3)], "features ARRAY<DOUBLE>"
    )
    stats_df = preparation.compute_feature_statistics(films_df).select(
        "mean_value", "std_value", "is_constant"
    )
    assert_same_rows(
        stats_df, [(2.0, (2 / 3) ** 0.5, False), (0.1, 1e-8, True)], tolerance=1e-15
    )


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_linear_baseline_matches_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matrix_pdf = (
        features.training_matrix(spark, data_dir).orderBy("movie_cd").toPandas()
    )
    design_matrix = np.column_stack(
        [np.ones(len(matrix_pdf)), np.stack(matrix_pdf.features)]
    )
    train_mask = matrix_pdf.split_name == "train"
    expected = (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix[train_mask], matrix_pdf.label[train_mask], rcond=1e-10
        )[0]
    )

    actual_pdf = (
        training.linear_baseline(spark, data_dir).orderBy("movie_cd").toPandas()
    )
    np.testing.assert_allclose(actual_pdf.pred_log, expected, rtol=1e-7)
    with np.errstate(over="ignore"):
        np.testing.assert_allclose(
            actual_pdf.forecast, np.maximum(np.expm1(actual_pdf.pred_log), 0)
        )
