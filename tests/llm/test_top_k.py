"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from launchcurve.llm import queries
from launchcurve.llm.top_k import BallTree, top_k
from launchcurve.llm.vectors import quantize
from tests.compare import assert_same_rows, run_sql

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            (-max(min(score, 2**63 - 1), 1 - 2**63), vec_id)
            for vec_id, score in scores.items()
        )
        neighbors = [(vec_id, -score) for score, vec_id in ranked if vec_id != query_id]
        results += [(query_id, rank, *hit) for rank, hit in enumerate(neighbors[:k], 1)]
    return results


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    # Force many ties: components take few distinct values, and a third of the rows are identical.
    matrix = np.random.default_rng(0).integers(-3, 4, (2400, 4))
    matrix[::3] = 3
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA).withColumns(
        {"score": F.lit(""), "shard": F.lit("")}
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 50 = 0"),
        vectors_df,
        k=7,
        shard_rows=250,
        block_rows=20,
    )
    assert_same_rows(
        result_df,
        brute_force_top_k(
            {vec_id: vectors[vec_id] for vec_id in range(0, 2400, 50)}, vectors, 7
        ),
    )


def test_edge_case_vectors_have_well_defined_scores(spark):
    valid_vectors = {
        0: [1, 2],
        1: [],
        2: [5],
        3: [1, 1, 9],
        4: [2**62, 1],
        5: [-(2**62), 2**30 + 1],
        6: [1, 2**30 + 1],
    }
    vectors_df = spark.createDataFrame(
        [
            *valid_vectors.items(),
            (2, [6]),
            (2, [5]),
            (7, None),
            (8, [None]),
            (None, [1]),
        ],
        VECTOR_SCHEMA,
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df, k=9),
        brute_force_top_k(valid_vectors, valid_vectors, 9),
    )
    assert top_k(vectors_df, vectors_df.limit(0)).isEmpty()
    assert top_k(vectors_df.limit(0), vectors_df).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [math.nan], [-math.inf], [None, 1.0], None]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    assert [
        row[0] for row in vectors_df.select(quantize(F.col("vector"))).collect()
    ] == [[128, -1], *[None] * 4]


def test_bounds_and_shared_score_thresholds_prune_most_tree_nodes():
    rng = np.random.default_rng(1)
    points = rng.integers(-1000, 1000, (8192, 3))
    query_vectors = points[:50]
    no_exclusions = np.full(50, -1)
    baseline_tree = BallTree(points)
    thresholded_tree = BallTree(points)
    _, _, scores = baseline_tree.search(
        query_vectors, np.full(50, -(2**62)), no_exclusions, 5
    )
    np.testing.assert_array_equal(
        scores.reshape(50, 5), -np.sort(-(query_vectors @ points.T))[:, :5]
    )
    thresholded_tree.search(query_vectors, scores[::5] + 50_000, no_exclusions, 5)
    assert thresholded_tree.products < baseline_tree.products < 0.25 * 50 * 8192


def test_query_matches_reference_sql(spark, small_dir):
    columns, rows = run_sql(queries.read_sql("nearest_vectors"), small_dir)
    result_df = queries.nearest_vectors(spark, small_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)
