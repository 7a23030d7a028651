"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from launchcurve.llm.arrays import flatten_list_array, group_indices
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

# Number of anchors scored against a full shard at a time, which bounds the in-memory score matrix.
SCORE_BATCH_SIZE = 64

_HIT_SCHEMA = pa.schema(
    {
        "anchor_id": pa.int64(),
        "slot": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)
_NO_SCORE = -MAX_SCORE - 1

# Takes a batch of anchors, their score matrix and a same-label mask, and yields one mask over the scores per slot.
SlotMasks = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    Both inputs need a ``vec_id``, an integer ``label`` and an integer ``vector``; scores are inner products.
    An anchor's positives are the top-scoring other rows with its label. Each positive defines a score window
    from ``lowest_percent`` of its score up to that score, and its negatives are the top-scoring rows in the
    window with a different label. Rows above the window are skipped as likely mislabelled positives.

    The windows overlap, but their upper bounds split the scores into disjoint slots: a positive's slot
    runs from its own score down to the next positive's. Each task scores a block of anchors against a
    shard and keeps only the top k rows per slot, which are then merged across shards. A window's result
    is the top k of its own slot and the following slots. Each score is therefore assigned to one slot,
    however many windows contain it, and shuffle size does not depend on how many rows fall in a window.

    Ties are broken by the smaller ``vec_id``, and positives with equal scores get the same negatives. A positive
    scoring below 0 has an empty window. Rows with a null id, label, vector or component are dropped, and
    duplicate ids are deduplicated by keeping the smallest vector. Shorter vectors are zero-padded, and scores
    are clamped to the range of a long. Other columns are ignored. If either input is empty, so is the result.
    """
    if min(positives, negatives) < 1 or not 0 <= lowest_percent <= 100:
        raise ValueError(
            "ask for at least one positive and one negative, and for a percentage from 0 to 100"
        )
    with scratch_tables(vectors.sparkSession, "hard-negatives") as store:
        anchors, vectors = store(clean_vectors(anchors, "label")), store(
            clean_vectors(vectors, "label")
        )
        blocks = math.ceil(anchors.count() / block_rows)
        shards = math.ceil(vectors.count() / shard_rows)
        find_top_k = partial(
            _top_k_per_slot,
            vectors=vectors,
            blocks=max(blocks, 1),
            shards=max(shards, 1),
        )

        score_windows = store(
            find_top_k(anchors, _same_label_masks, positives).selectExpr(
                "anchor_id",
                "place - 1 AS slot",
                "vec_id AS positive_id",
                "score AS positive_score",
                f"bigint(ceil(CAST(score AS DECIMAL(20)) * {lowest_percent} / 100)) AS lowest",
            )
        )
        bounds = score_windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.sort_array(F.collect_list("positive_score"), asc=False).alias("limits"),
            F.min("lowest").alias("lowest"),
        )
        slot_hits = find_top_k(
            anchors.join(bounds, "vec_id"), _score_range_masks, negatives
        )
        return checkpoint_result(_top_k_per_window(score_windows, slot_hits, negatives))


def _same_label_masks(
    anchors: pa.Table, scores: np.ndarray, same_label: np.ndarray
) -> Iterator[np.ndarray]:
    yield same_label


def _score_range_masks(
    anchors: pa.Table, scores: np.ndarray, same_label: np.ndarray
) -> Iterator[np.ndarray]:
    values, sizes = flatten_list_array(anchors["limits"])
    bounds = np.full((len(anchors), sizes.max() + 1), _NO_SCORE)
    bounds[group_indices(sizes)] = values
    is_candidate = ~same_label & (scores >= anchors["lowest"].to_numpy()[:, None])
    for slot in range(sizes.max()):
        yield is_candidate & (scores <= bounds[:, [slot]]) & (
            scores > bounds[:, [slot + 1]]
        )


def _top_k_per_slot(
    anchors: DataFrame,
    slots: SlotMasks,
    k: int,
    vectors: DataFrame,
    blocks: int,
    shards: int,
) -> DataFrame:
    """Return the ``k`` top-scoring rows per anchor and ``slot``, with their rank in ``place``."""

    def score_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = (
            _top_k_in_shard(block, shard.sort_by("vec_id"), slots, k)
            if len(block) and len(shard)
            else ()
        )
        return pa.Table.from_batches(hits, _HIT_SCHEMA).combine_chunks()

    queries = anchors.withColumn("block", hash_partition_id(blocks)).withColumn(
        "shard", explode_partition_ids(range(shards))
    )
    candidates = vectors.withColumn("shard", hash_partition_id(shards)).withColumn(
        "block", explode_partition_ids(range(blocks))
    )
    tiles = queries.groupBy("shard", "block").cogroup(
        candidates.groupBy("shard", "block")
    )
    hits = tiles.applyInArrow(score_tile, from_arrow_schema(_HIT_SCHEMA))
    return top_n_per_group(hits, ["anchor_id", "slot"], [F.desc("score"), "vec_id"], k)


def _top_k_in_shard(
    block: pa.Table, shard: pa.Table, slots: SlotMasks, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` hits per anchor and slot. The shard must be sorted by id so ties go to the smallest id."""
    (queries, candidates), ids, labels = (
        to_padded_matrices(block, shard),
        shard["vec_id"].to_numpy(),
        shard["label"].to_numpy(),
    )
    for start in range(0, len(block), SCORE_BATCH_SIZE):
        anchors = block.slice(start, SCORE_BATCH_SIZE)
        anchor_ids = anchors["vec_id"].to_numpy()
        scores = inner_products(queries[start:][:SCORE_BATCH_SIZE], candidates)
        scores[anchor_ids[:, None] == ids] = _NO_SCORE
        for slot, slot_mask in enumerate(
            slots(anchors, scores, anchors["label"].to_numpy()[:, None] == labels)
        ):
            remaining = np.where(slot_mask, scores, _NO_SCORE)
            for _ in range(k):
                top_idx = np.arange(len(anchors)), remaining.argmax(axis=1)
                hits = pa.record_batch(
                    [
                        anchor_ids,
                        np.full(len(anchors), slot),
                        ids[top_idx[1]],
                        remaining[top_idx],
                    ],
                    _HIT_SCHEMA,
                )
                yield hits.filter(remaining[top_idx] != _NO_SCORE)
                remaining[top_idx] = _NO_SCORE


def _top_k_per_window(
    score_windows: DataFrame, slot_hits: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` negatives per window. Scores decrease across slots, so concatenation keeps them sorted."""
    sorted_hits = F.sort_array(
        F.collect_list(F.struct("place", "vec_id", "score"))
    ).alias("best")
    suffix_window = (
        Window.partitionBy("anchor_id")
        .orderBy("slot")
        .rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        score_windows.join(
            slot_hits.groupBy("anchor_id", "slot").agg(sorted_hits),
            ["anchor_id", "slot"],
            "left",
        )
        .withColumn(
            "merged",
            F.slice(F.flatten(F.collect_list("best").over(suffix_window)), 1, k),
        )
        .selectExpr("*", "posexplode(merged) AS (position, negative)")
        .where("negative.score >= lowest")
        .selectExpr(
            "anchor_id",
            "positive_id",
            "position + 1 AS rank",
            "negative.vec_id AS negative_id",
            "positive_score",
            "negative.score AS negative_score",
        )
    )
