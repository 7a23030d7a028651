"""Bucketed storage for the suffix tree contexts that are too numerous to broadcast.

A token's history exits the broadcast part of the tree at some node. That node and the next preceding
word form the root of a branch, and each branch is stored in a single bucket. No branch is a hot key,
because a frequent root would have been broadcast. The table stores lifts: the change in a word's log10
probability from a context's parent to the context. A token's score is its node's score plus the lifts
along its branch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.llm import exchange
from launchcurve.llm.arrays import chain, find, mix_hash, find_runs
from launchcurve.llm.frames import Store, scratch_tables, checkpoint_result, share

# Histories are several times larger than their texts, so branches are partitioned into this many tables.
# The tables are built and queried sequentially, so only one pass's shuffle data is on disk at a time.
NUM_PASSES = 2
# Maximum size of the broadcast bitmap of retained contexts. A saturated bitmap only causes unnecessary lookups.
MARK_BYTES = 1 << 25

_TABLE_SCHEMA = f"{exchange.MESSAGE_SCHEMA}, load long, retained long, marks binary, nodes array<long>"

# Yields, per chunk of texts: the chunk, each token's text index, and arrays of each token's node, its symbol
# and the symbols preceding the node's words (nearest first, padded with 0).
HistoryExtractor = Callable[
    [Iterable[pa.RecordBatch]],
    Iterator[tuple[pa.RecordBatch, np.ndarray, exchange.Arrays]],
]


class Level(NamedTuple):
    """A bucket's contexts at one depth below their nodes, each with ``kinds`` distinct next symbols in flat arrays."""

    contexts: np.ndarray
    parents: np.ndarray
    kinds: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class RareContexts:
    """One pass's table, its context count, one bitmap row per bucket, and the nodes that have a branch."""

    table: DataFrame
    size: int
    marks: np.ndarray
    nodes: np.ndarray


def diverges(
    gains: np.ndarray, totals: np.ndarray, num_distinct: np.ndarray, penalty: float
) -> np.ndarray:
    return gains > penalty * num_distinct * np.log(np.maximum(totals, 1))


def estimate_discounts(singletons: np.ndarray, doubletons: np.ndarray) -> np.ndarray:
    return (singletons + 1) / (singletons + 2 * doubletons + 2)


def assign_passes(last: np.ndarray, second_last: np.ndarray) -> np.ndarray:
    """Assign each token to a pass by its two preceding symbols, so each pass traverses only its own tokens.

    All tokens in a branch share the preceding word and, if that word is frequent, the preceding two words.
    """
    return (
        _extend_contexts(last, second_last * (last > 0)) & 0xFFFFFFFF
    ) * NUM_PASSES >> 32


def factorize_texts(ids: np.ndarray, tags: np.ndarray) -> exchange.Arrays:
    """Return each token's index into the distinct texts, along with the IDs and tags of those texts."""
    codes, uniques = pd.factorize(mix_hash(ids).view(np.int64) + tags)
    representatives = np.empty(len(uniques), np.int64)
    representatives[codes] = np.arange(len(codes))
    return codes, ids[representatives], tags[representatives]


def unpack_levels(arrays: exchange.Arrays) -> list[Level]:
    num_fields = len(Level._fields)
    return [
        Level(*arrays[start : start + num_fields])
        for start in range(0, len(arrays), num_fields)
    ]


def count_branches(
    texts: DataFrame, histories: HistoryExtractor, num_buckets: int, min_count: int
) -> DataFrame:
    """Build a bucketed table, level by level, of all rare contexts that precede at least ``min_count`` tokens."""
    writer = exchange.ShuffleWriter(num_buckets, _encode_histories, _decode_histories)

    def emit_histories(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, (nodes, symbols, *preceding) in histories(batches):
            yield writer.send(
                _buckets(_extend_contexts(nodes, preceding[0]), num_buckets),
                [nodes, symbols, *preceding],
            )

    def build_bucket(
        messages: Iterator[exchange.Arrays],
    ) -> tuple[exchange.Arrays, int]:
        decoded = (
            _decode_histories(*message) for message in messages if len(message[0])
        )
        contexts, symbols, *preceding = [
            np.concatenate(parts) for parts in zip(*decoded)
        ] or np.empty((3, 0), np.int64)
        active, arrays = np.arange(len(symbols)), []
        for words in preceding:
            extended = _extend_contexts(contexts, words[active])
            candidates = np.flatnonzero(
                (words[active] != 0) & _may_reach_min_count(extended, min_count)
            )
            active = active[candidates]
            candidate_parents = contexts[candidates]
            codes, uniques = pd.factorize(
                extended[candidates], size_hint=len(active) // max(min_count, 1)
            )
            parents = np.empty_like(uniques)
            parents[codes] = candidate_parents
            frequent = np.flatnonzero((np.bincount(codes) >= min_count)[codes])
            active, codes = active[frequent], codes[frequent]
            if not arrays:
                # Factorize next symbols only at the first level, since deeper levels use a subset of them.
                symbols[active], vocabulary = pd.factorize(symbols[active])
            pairs, counts = np.unique(codes << 32 | symbols[active], return_counts=True)
            starts, num_distinct = find_runs(pairs >> 32)
            level_codes = pairs[starts] >> 32
            contexts = uniques[codes]
            arrays += Level(
                uniques[level_codes],
                parents[level_codes],
                num_distinct,
                vocabulary[pairs & 0xFFFFFFFF],
                counts,
            )
        return arrays, 0

    return exchange.build_bucket_table(
        writer.relayed(texts.mapInArrow(emit_histories, exchange.MESSAGE_SCHEMA)),
        num_buckets,
        3,
        build_bucket,
    )


def prune_branches(
    branch_counts: DataFrame,
    responses: DataFrame,
    totals: np.ndarray,
    num_buckets: int,
    penalty: float,
    store: Store,
) -> RareContexts:
    """Retain the counted contexts that diverge from their parents, along with their suffixes.

    For each next symbol in a first level, ``responses`` holds its index in that level, its count after the
    broadcast node, and its smoothed probability as raw float64 bits. ``totals`` holds the count of each node.
    """
    load_totals = share(branch_counts.sparkSession, totals)
    bitmap_bytes = max(min(int(totals[0]) // 8, MARK_BYTES) // num_buckets, 1)

    def prune_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, messages in exchange.read_messages(batches):
            levels = unpack_levels(next(messages))
            roots = levels[0]
            raw_probs, smoothed_probs = np.empty((2, len(roots.symbols)))
            for indices, counts, prob_bits in messages:
                raw_probs[indices], smoothed_probs[indices] = counts, prob_bits.view(
                    np.float64
                )
            raw_probs /= np.repeat(load_totals()[roots.parents], roots.kinds)
            arrays, is_retained = _compute_lifts(
                levels, raw_probs, smoothed_probs, penalty
            )
            bitmap = np.zeros(bitmap_bytes, np.uint8)
            np.bitwise_or.at(bitmap, *_bitmap_position(arrays[0], bitmap_bytes))
            yield pa.record_batch(
                {
                    "part": np.int32([partition_id]),
                    "payload": [exchange.pack(arrays)],
                    "load": [
                        int(roots.counts[np.repeat(is_retained, roots.kinds)].sum())
                    ],
                    "retained": [len(arrays[0])],
                    "marks": [bitmap.tobytes()],
                    "nodes": pa.array(
                        [np.unique(roots.parents[is_retained])], pa.list_(pa.int64())
                    ),
                }
            )

    pruned = (
        exchange.BucketRouter(branch_counts, num_buckets, scale=0)
        .meet(branch_counts, responses)
        .mapInArrow(prune_buckets, _TABLE_SCHEMA)
    )
    # Write the table before checkpointing so that this pass's shuffle files are released immediately.
    table = checkpoint_result(store(pruned))
    summary = table.select("part", "retained", "marks").toArrow().sort_by("part")
    bitmaps = np.frombuffer(b"".join(summary["marks"].to_pylist()), np.uint8).reshape(
        num_buckets, bitmap_bytes
    )
    nodes = (
        table.select(F.explode("nodes").alias("node"))
        .distinct()
        .toArrow()["node"]
        .to_numpy()
    )
    return RareContexts(table, sum(summary["retained"].to_pylist()), bitmaps, nodes)


def sum_lifts(
    texts: DataFrame, histories: HistoryExtractor, rare: RareContexts, scale: float
) -> DataFrame:
    """Sum rare-context lifts into a ``score`` per ``id`` and ``tag``. ``scale`` is input size over training size."""
    num_buckets = len(rare.marks)
    load_bitmaps = share(texts.sparkSession, rare.marks)
    router = exchange.BucketRouter(rare.table, num_buckets, scale)
    writer = exchange.ShuffleWriter(router.count, _encode_requests, _decode_requests)

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = load_bitmaps()
        for chunk, text_idx, (nodes, symbols, *preceding) in histories(batches):
            bucket_ids = _buckets(_extend_contexts(nodes, preceding[0]), num_buckets)
            active, contexts, matched = (
                np.arange(len(nodes)),
                nodes,
                np.zeros((len(preceding), len(nodes)), np.int64),
            )
            for words, matched_words in zip(preceding, matched):
                contexts = _extend_contexts(contexts, words[active])
                offsets, masks = _bitmap_position(contexts, bitmaps.shape[1])
                hits = np.flatnonzero(
                    bitmaps.take(bucket_ids[active] * bitmaps.shape[1] + offsets)
                    & masks
                    != 0
                )
                active, contexts = active[hits], contexts[hits]
                matched_words[active] = words[active]
            active = np.flatnonzero(matched[0] != 0)
            ids, tags = (
                chunk[name].to_numpy()[text_idx[active]] for name in ("id", "tag")
            )
            yield writer.send(
                router.parts(bucket_ids[active], ids),
                [ids, tags, nodes[active], symbols[active], *matched.take(active, 1)],
            )

    def look_up_lifts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, messages in exchange.read_messages(batches):
            retained, unseen_lifts, pairs, seen_lifts = next(messages)
            retained = pd.Index(retained)
            pairs = pd.Index(pairs)
            # get_indexer returns -1 for missing keys, so append a zero lift for them to select.
            unseen_lifts, seen_lifts = (
                np.append(bits.view(np.float64), 0)
                for bits in (unseen_lifts, seen_lifts)
            )
            for text_idx, ids, tags, *request in messages:
                contexts, symbols, *preceding = _decode_histories(*request)
                active = np.arange(len(symbols))
                lifts = np.zeros(len(symbols))
                for words in preceding:
                    extendable = np.flatnonzero(words[active] != 0)
                    active = active[extendable]
                    contexts = _extend_contexts(contexts[extendable], words[active])
                    pair_idx = pairs.get_indexer(
                        _extend_contexts(contexts, symbols[active])
                    )
                    unseen = np.flatnonzero(pair_idx < 0)
                    lifts[active] += seen_lifts[pair_idx]
                    lifts[active[unseen]] += unseen_lifts[
                        retained.get_indexer(contexts[unseen])
                    ]
                yield pa.record_batch(
                    {"id": ids, "tag": tags, "score": np.bincount(text_idx, lifts)}
                )

    requests = writer.relayed(texts.mapInArrow(emit_requests, exchange.MESSAGE_SCHEMA))
    partial_scores = router.meet(rare.table, requests).mapInArrow(
        look_up_lifts, "id long, tag long, score double"
    )
    with scratch_tables(texts.sparkSession, "rare-lifts") as store:
        return checkpoint_result(
            store(
                partial_scores.groupBy("id", "tag").agg(F.sum("score").alias("score"))
            )
        )


def _compute_lifts(
    levels: list[Level],
    parent_probs: np.ndarray,
    parent_smoothed: np.ndarray,
    penalty: float,
) -> tuple[exchange.Arrays, np.ndarray]:
    """Return one table bucket and a mask of its retained roots, given the nodes' raw and smoothed probabilities.

    The bucket holds the retained contexts with their lifts for unseen words, and the observed
    (context, next symbol) pairs with their lifts.
    """
    level_stats, pairs = [], None
    for contexts, parents, num_distinct, symbols, counts in levels:
        context_idx = np.repeat(np.arange(len(contexts)), num_distinct)
        if pairs is not None:
            order = np.argsort(pairs)
            parent_idx = find(
                pairs[order], order, _extend_contexts(parents[context_idx], symbols)
            )
            parent_probs = parent_probs[parent_idx]
            parent_smoothed = parent_smoothed[parent_idx]
        totals, singletons, doubletons = (
            np.bincount(context_idx, values)
            for values in (counts, counts == 1, counts == 2)
        )
        probs = counts / totals[context_idx]
        discounts = estimate_discounts(singletons, doubletons)
        is_divergent = diverges(
            np.bincount(context_idx, counts * np.log(probs / parent_probs)),
            totals,
            num_distinct,
            penalty,
        )
        backoff_weights = discounts * num_distinct / totals
        smoothed = (counts - discounts[context_idx]) / totals[
            context_idx
        ] + backoff_weights[context_idx] * parent_smoothed
        pairs = _extend_contexts(contexts[context_idx], symbols)
        level_stats.append(
            (
                is_divergent,
                np.log10(backoff_weights),
                pairs,
                np.log10(smoothed / parent_smoothed),
            )
        )
        parent_probs, parent_smoothed = probs, smoothed

    retained = []
    required_parents = np.empty(0, np.int64)
    for level, (is_divergent, unseen_lifts, pairs, seen_lifts) in zip(
        reversed(levels), reversed(level_stats)
    ):
        is_retained = is_divergent | np.isin(level.contexts, required_parents)
        required_parents = level.parents[is_retained]
        pair_mask = np.repeat(is_retained, level.kinds)
        retained.append(
            (
                level.contexts[is_retained],
                unseen_lifts[is_retained],
                pairs[pair_mask],
                seen_lifts[pair_mask],
            )
        )
    contexts, unseen_lifts, pairs, seen_lifts = (
        np.concatenate(column).view(np.int64) for column in zip(*retained)
    )
    by_context = np.argsort(contexts)
    by_pair = np.argsort(pairs)
    return [
        contexts[by_context],
        unseen_lifts[by_context],
        pairs[by_pair],
        seen_lifts[by_pair],
    ], is_retained


def _extend_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return chain(contexts.view(np.uint64), symbols.view(np.uint64)).view(np.int64)


def _may_reach_min_count(contexts: np.ndarray, min_count: int) -> np.ndarray:
    """Prefilter by counting on the low hash bits. This is cheap, never undercounts, and drops most rare contexts."""
    slots = contexts & (1 << (len(contexts) // 4).bit_length()) - 1
    return (np.bincount(slots) >= min_count)[slots]


def _buckets(roots: np.ndarray, count: int) -> np.ndarray:
    return ((roots.view(np.uint64) >> 32) * count >> 32).view(np.int64)


def _bitmap_position(
    contexts: np.ndarray, bitmap_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's byte offset and bit mask within a bitmap row."""
    return (contexts >> 3 & 0x1FFFFFFF) * bitmap_bytes >> 29, 1 << (
        contexts.astype(np.uint8) & 7
    )


def _encode_histories(nodes: np.ndarray, *columns: np.ndarray) -> exchange.Arrays:
    """Encode the small integer symbols of frequent words separately from the hashes of all other words."""
    symbols = np.concatenate(columns)
    return nodes, np.maximum(symbols, -1), symbols[np.flatnonzero(symbols < 0)]


def _decode_histories(
    nodes: np.ndarray, small: np.ndarray, hashes: np.ndarray
) -> exchange.Arrays:
    symbols = small.copy()
    symbols[np.flatnonzero(small < 0)] = hashes
    return nodes, *symbols.reshape(-1, len(nodes))


def _encode_requests(
    ids: np.ndarray, tags: np.ndarray, *histories: np.ndarray
) -> exchange.Arrays:
    return *factorize_texts(ids, tags), *_encode_histories(*histories)


def _decode_requests(
    texts: np.ndarray, ids: np.ndarray, tags: np.ndarray, *histories: np.ndarray
) -> exchange.Arrays:
    return ids[texts], tags[texts], *_decode_histories(*histories)
