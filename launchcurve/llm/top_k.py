"""Exact top-k search by inner product, with a ball tree per shard (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.llm.frames import scratch_tables, checkpoint_result
from launchcurve.llm.vectors import (
    MAX_SCORE,
    explode_partition_ids,
    inner_products,
    to_padded_matrices,
    hash_partition_id,
    clean_vectors,
)
from launchcurve.operators.grouped import top_n_per_group

LEAF_ROWS = 128
# Each search round multiplies the total number of shards searched by this factor.
ROUND_GROWTH_FACTOR = 8

_HIT_SCHEMA = "query_id long, vec_id long, score long"


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Vectors are hash-partitioned by ID into shards
    and queries into blocks, and each task searches one shard's ball tree for one block. Shards are searched
    in rounds of increasing size. Each round uses every query's current kth score as a threshold and prunes
    the tree nodes whose upper bound is below it.

    Ties are broken by the smaller ``vec_id``. Rows with a null ID, vector or component are dropped, and
    duplicate IDs are deduplicated by keeping the minimum vector. Shorter vectors are padded with zeros.
    Scores are exact but saturate at the limits of a long. Other columns are ignored, regardless of
    name. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    with scratch_tables(spark, "top-k") as materialize:
        queries, vectors = materialize(clean_vectors(queries)), materialize(
            clean_vectors(vectors)
        )
        num_blocks = math.ceil(queries.count() / block_rows)
        num_shards = math.ceil(vectors.count() / shard_rows)
        queries = queries.select(
            F.col("vec_id").alias("query_id"),
            "vector",
            hash_partition_id(num_blocks).alias("block"),
        )
        vectors = vectors.withColumn("shard", hash_partition_id(num_shards))

        def search(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, k, skip_own_id)

        top_hits, shards_searched = (
            spark.createDataFrame([], f"{_HIT_SCHEMA}, place int").limit(0),
            0,
        )
        while num_blocks and shards_searched < num_shards:
            round_shards = range(
                shards_searched,
                min(max(shards_searched * ROUND_GROWTH_FACTOR, 1), num_shards),
            )
            thresholds = top_hits.filter(F.col("place") == k).select(
                "query_id", F.col("score").alias("floor")
            )
            replicated_queries = queries.join(
                thresholds, "query_id", "left"
            ).withColumn("shard", explode_partition_ids(round_shards))
            round_vectors = vectors.filter(
                F.col("shard").between(round_shards[0], round_shards[-1])
            )
            replicated_vectors = round_vectors.withColumn(
                "block", explode_partition_ids(range(num_blocks))
            )
            cogrouped = replicated_queries.groupBy("shard", "block").cogroup(
                replicated_vectors.groupBy("shard", "block")
            )
            hits = cogrouped.applyInArrow(search, _HIT_SCHEMA).unionByName(
                top_hits.drop("place")
            )
            top_hits, shards_searched = (
                materialize(
                    top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
                ),
                round_shards.stop,
            )
        return checkpoint_result(
            top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
        )


class BallTree:
    """A ball tree over the rows of an integer matrix. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.balls: dict[int, tuple[np.ndarray, float]] = {}
        self.leaves: dict[int, np.ndarray] = {}
        self.products = 0
        self._grow(1, np.arange(len(points)))

    def _grow(self, node: int, rows: np.ndarray) -> None:
        node_points = self.points[rows].astype(float)
        centroid = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centroid, axis=1)
        # Pad the radius so that floating-point error never puts an upper bound below a true score.
        self.balls[node] = centroid, distances.max() + 1e-9 * (
            distances.max() + np.linalg.norm(centroid)
        )
        if len(rows) <= LEAF_ROWS:
            self.leaves[node] = rows
            return
        pivot_a = node_points[distances.argmax()]
        pivot_b = node_points[np.linalg.norm(node_points - pivot_a, axis=1).argmax()]
        for child_offset, child_rows in enumerate(
            np.array_split(rows[np.argsort(node_points @ (pivot_a - pivot_b))], 2)
        ):
            self._grow(2 * node + child_offset, child_rows)

    def search(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        excluded_rows: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, row indices and scores of each query's top ``k`` rows.

        A query's excluded row and any rows scoring below its threshold are omitted. The search is best-first
        branch and bound: nodes are visited in order of upper bound, and only for the queries whose current
        kth score they can still reach. ``products`` counts the inner products computed.
        """
        sentinel_row = len(self.points)
        rows = np.full((len(queries), k), sentinel_row)
        scores = np.full((len(queries), k), -MAX_SCORE)
        thresholds = thresholds.copy()
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        heap = [
            (-math.inf, 1, np.arange(len(queries)), np.full(len(queries), math.inf))
        ]
        while heap:
            _, node, active, upper_bounds = heapq.heappop(heap)
            active = active[np.maximum(upper_bounds, -MAX_SCORE) >= thresholds[active]]
            if not len(active):
                continue
            if node not in self.leaves:
                for child in (2 * node, 2 * node + 1):
                    centroid, radius = self.balls[child]
                    upper_bounds = (
                        float_queries[active] @ centroid + norms[active] * radius
                    )
                    heapq.heappush(
                        heap, (-upper_bounds.max(), child, active, upper_bounds)
                    )
                continue
            leaf_rows = self.leaves[node]
            leaf_scores = inner_products(queries[active], self.points[leaf_rows])
            self.products += leaf_scores.size
            meets_threshold = leaf_scores.max(axis=1) >= thresholds[active]
            active = active[meets_threshold]
            leaf_scores = leaf_scores[meets_threshold]
            is_candidate = (leaf_scores >= thresholds[active, None]) & (
                leaf_rows != excluded_rows[active, None]
            )
            merged_rows = np.hstack(
                [rows[active], np.where(is_candidate, leaf_rows, sentinel_row)]
            )
            merged_scores = np.hstack(
                [scores[active], np.where(is_candidate, leaf_scores, -MAX_SCORE)]
            )
            order = np.lexsort((merged_rows, -merged_scores))[:, :k]
            rows[active] = np.take_along_axis(merged_rows, order, 1)
            scores[active] = np.take_along_axis(merged_scores, order, 1)
            thresholds[active] = np.maximum(thresholds[active], scores[active, -1])
        is_hit = rows != sentinel_row
        return np.nonzero(is_hit)[0], rows[is_hit], scores[is_hit]


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    # The tree breaks ties by row index, so sort by ID to make the smaller ID win.
    shard = shard.sort_by("vec_id")
    query_ids = block["query_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    query_indices = rows = scores = np.zeros(0, np.int64)
    if len(block) and len(shard):
        queries, points = to_padded_matrices(block, shard)
        excluded_rows = np.where(
            np.isin(query_ids, vec_ids) & skip_own_id,
            np.searchsorted(vec_ids, query_ids),
            -1,
        )
        thresholds = block["floor"].fill_null(-MAX_SCORE).to_numpy()
        query_indices, rows, scores = BallTree(points).search(
            queries, thresholds, excluded_rows, k
        )
    return pa.table(
        {"query_id": query_ids[query_indices], "vec_id": vec_ids[rows], "score": scores}
    )
