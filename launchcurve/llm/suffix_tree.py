"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The set of frequent contexts is small, so it is broadcast; see ``frequent_contexts``. Their successor
(next-word) counts grow with the corpus, so they are stored in a bucketed table and tokens are shuffled
to the matching bucket for scoring. All other contexts live in separate tables managed by ``rare_contexts``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.llm import exchange, rare_contexts
from launchcurve.llm.arrays import find, find_runs, sum_by
from launchcurve.llm.frames import scratch_tables, checkpoint_result, share
from launchcurve.llm.frequent_contexts import (
    ContextTrie,
    Tokens,
    map_token_chunks,
    find_frequent_contexts,
)
from launchcurve.llm.rare_contexts import unpack_levels, factorize_texts, assign_passes
from launchcurve.llm.text import chunks, sanitized_text

# Additive smoothing for the empty context, applied to every word including the unknown word.
PSEUDO_COUNT = 0.1

_NULL_ID = np.iinfo(np.int64).min
_SUM_COLUMNS = ("copies", "n_tokens", "n_known", "base_score", "score")
_PARTIAL_SUM_SCHEMA = "id long, tag long, copies long, n_tokens long, n_known long, base_score double, score double"


class SuccessorCounts:
    """Counts of how often each symbol in one bucket follows each context, including the context's suffixes."""

    def __init__(self, arrays: exchange.Arrays, contexts: ContextTrie):
        self.symbols, self.keys, self.counts = arrays
        self.contexts, self.places = contexts, np.arange(len(self.symbols))
        self.numbers = self.keys // contexts.size
        self.nodes = self.keys - self.numbers * contexts.size
        # The trailing zero is the count for unknown symbols, whose index is -1.
        self._overall = np.append(self.counts[np.flatnonzero(self.nodes == 0)], 0)

    def numbers_of(self, symbols: np.ndarray) -> np.ndarray:
        return find(self.symbols, self.places, symbols, default=-1)

    def after(self, symbol_indices: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        return find(self.keys, self.counts, symbol_indices * self.contexts.size + nodes)

    def anywhere(
        self, symbols: np.ndarray, symbol_indices: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Return corpus-wide unigram counts. A frequent word's count equals the total of its context node."""
        return np.where(
            symbols > 0, totals[np.maximum(symbols, 0)], self._overall[symbol_indices]
        )


@dataclass(frozen=True)
class TreeStats:
    """Per-node statistics: total count, distinct successor count, discount and longest retained suffix."""

    contexts: ContextTrie
    totals: np.ndarray
    kinds: np.ndarray
    discounts: np.ndarray
    states: np.ndarray

    def probabilities(
        self,
        successors: SuccessorCounts,
        symbols: np.ndarray,
        repeats: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the unigram count, in-context count, unigram probability and smoothed probability per token.

        ``symbols`` is run-length encoded by ``repeats``, and ``states`` has one entry per token.
        """
        symbol_indices = successors.numbers_of(symbols)
        unigram_counts = np.repeat(
            successors.anywhere(symbols, symbol_indices, self.totals), repeats
        )
        symbol_indices = np.repeat(symbol_indices, repeats)
        context_counts = unigram_counts.copy()
        base_probs = (unigram_counts + PSEUDO_COUNT) / (
            self.totals[0] + PSEUDO_COUNT * (self.kinds[0] + 1)
        )
        smoothed_probs = base_probs.copy()
        depths = self.contexts.depths[states]
        for depth in range(1, self.contexts.height + 1):
            active = np.flatnonzero(depths >= depth)
            nodes = self.contexts.suffixes[depth][states[active]]
            discounts = self.discounts[nodes]
            context_counts[active] = level_counts = successors.after(
                symbol_indices[active], nodes
            )
            discounted = np.maximum(level_counts - discounts, 0)
            smoothed_probs[active] = (
                discounted + discounts * self.kinds[nodes] * smoothed_probs[active]
            ) / self.totals[nodes]
        return unigram_counts, context_counts, base_probs, smoothed_probs


@dataclass(frozen=True)
class SuffixTreeModel:
    tree: TreeStats
    followers: DataFrame
    rare: list[rare_contexts.RareContexts]
    max_depth: int
    buckets: int
    train_documents: int
    train_tokens: int


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    min_share: float = 1e-5,
    min_count: int = 8,
    penalty: float = 0.5,
) -> SuffixTreeModel:
    """Fit a variable-order word model on the full text of every document.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
    Tokens are identified by 63-bit hashes. A context of up to ``max_depth`` words is a candidate if it
    precedes at least ``min_count`` tokens, regardless of corpus size. It is retained, with its suffixes,
    if its count times the KL divergence of its next-word distribution from its parent's exceeds
    ``penalty`` times its number of distinct successors times the log of its count, following the Bayesian
    information criterion. Each distribution is smoothed towards its parent's by absolute discounting.

    Contexts that precede at least ``min_share`` of all tokens are broadcast, and the rest stay distributed.
    This threshold only controls where a context is stored and does not affect the scores.

    Null texts are treated as empty, and duplicate rows are each counted. The model is independent of the
    input partitioning. If the input is empty, every token is the unknown word and has probability 1.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitized_text())
    contexts, train_tokens = find_frequent_contexts(texts, max_depth, min_share)
    num_buckets = exchange.bucket_count(train_tokens)
    load_contexts = share(spark, contexts)
    successors_df = checkpoint_result(
        _count_successors(texts, load_contexts, num_buckets)
    )
    unpruned, gains = _build_unpruned_tree(successors_df, contexts, load_contexts)

    rare_tables = []
    num_rare_buckets = math.ceil(num_buckets / rare_contexts.NUM_PASSES)
    router = exchange.BucketRouter(successors_df, num_buckets)
    load_unpruned = share(spark, unpruned)
    for pass_index in range(rare_contexts.NUM_PASSES):
        with scratch_tables(spark, "rare-contexts") as materialize:
            extract_histories = _make_history_extractor(
                load_contexts, max_depth, pass_index
            )
            branch_counts = materialize(
                rare_contexts.count_branches(
                    texts, extract_histories, num_rare_buckets, min_count
                )
            )
            parent_stats = _lookup_parent_stats(
                branch_counts, num_rare_buckets, successors_df, router, load_unpruned
            )
            rare_tables.append(
                rare_contexts.prune_branches(
                    branch_counts,
                    parent_stats,
                    unpruned.totals,
                    num_rare_buckets,
                    penalty,
                    materialize,
                )
            )

    is_selected = (unpruned.totals >= min_count) & rare_contexts.diverges(
        gains, unpruned.totals, unpruned.kinds, penalty
    )
    is_selected[np.concatenate([rare_table.nodes for rare_table in rare_tables])] = True
    is_retained = np.zeros(contexts.size, bool)
    states = np.zeros(contexts.size, np.int64)
    is_retained[contexts.suffixes[:, is_selected]] = True
    for suffixes in contexts.suffixes:
        states = np.where(is_retained[suffixes], suffixes, states)
    tree = replace(unpruned, states=states)
    return SuffixTreeModel(
        tree,
        successors_df,
        rare_tables,
        max_depth,
        num_buckets,
        docs.count(),
        train_tokens,
    )


def _build_unpruned_tree(
    successors_df: DataFrame,
    contexts: ContextTrie,
    load_contexts: Callable[[], ContextTrie],
) -> tuple[TreeStats, np.ndarray]:
    """Return the tree of all broadcast contexts and each node's count-weighted KL divergence from its parent."""

    def compute_count_stats(bucket: SuccessorCounts) -> list[np.ndarray]:
        include_in_distinct = (bucket.nodes > 0) | (bucket.symbols[bucket.numbers] < 0)
        return [
            bucket.counts,
            include_in_distinct,
            bucket.counts == 1,
            bucket.counts == 2,
        ]

    totals, distinct_counts, singletons, doubletons = _sum_per_node(
        successors_df, contexts.size, load_contexts, compute_count_stats, 4
    )
    distinct_counts[0] += (contexts.depths == 1).sum()
    load_totals = share(successors_df.sparkSession, totals)

    def compute_divergence(bucket: SuccessorCounts) -> list[np.ndarray]:
        node_totals = load_totals()
        parents = bucket.contexts.parents[bucket.nodes]
        parent_counts = bucket.anywhere(bucket.symbols, bucket.places, node_totals)[
            bucket.numbers
        ]
        with_nonroot_parent = np.flatnonzero(parents > 0)
        parent_counts[with_nonroot_parent] = bucket.after(
            bucket.numbers[with_nonroot_parent], parents[with_nonroot_parent]
        )
        return [
            bucket.counts
            * np.log(
                bucket.counts
                / node_totals[bucket.nodes]
                / (parent_counts / node_totals[parents])
            )
        ]

    (gains,) = _sum_per_node(
        successors_df, contexts.size, load_contexts, compute_divergence, 1
    )
    return (
        TreeStats(
            contexts,
            totals,
            distinct_counts,
            rare_contexts.estimate_discounts(singletons, doubletons),
            np.arange(contexts.size),
        ),
        gains,
    )


def score_texts(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``score`` is the log10 probability of the full text, with each token predicted from the longest
    retained context before it. ``base_score`` uses only the empty context. ``n_known`` counts the
    tokens seen in training. A null or empty text contains only the end-of-text token. IDs may be null or
    duplicated. Other columns are ignored, regardless of name. Empty input produces an empty result.
    """
    num_buckets = model.buckets
    load_tree = share(docs.sparkSession, model.tree)
    scale = docs.count() / max(model.train_documents, 1)
    router = exchange.BucketRouter(model.followers, num_buckets, scale)
    writer = exchange.ShuffleWriter(router.count, _encode_requests, _decode_requests)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = load_tree()
        for chunk in chunks(batches):
            symbols, nodes, text_indices = map_token_chunks(
                chunk["text"],
                lambda tokens, indices: (*tree.contexts.walk(tokens), indices),
            )
            order = np.argsort(symbols)
            symbols = symbols[order]
            nodes = nodes[order]
            text_indices = text_indices[order]
            ids = chunk["id"].to_numpy()[text_indices]
            tags = chunk["tag"].to_numpy()[text_indices]
            partitions = router.parts(
                tree.contexts.buckets(symbols, nodes, num_buckets), ids
            )
            yield writer.send(partitions, [symbols, tree.states[nodes], ids, tags])

    def score_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, messages in exchange.read_messages(batches):
            tree = load_tree()
            successors = SuccessorCounts(next(messages), tree.contexts)
            for request in messages:
                yield _partial_sums(request, tree, successors)

    id_col = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)).alias("id")
    texts = docs.select(id_col, F.hash("text").alias("tag"), sanitized_text())
    requests = writer.relayed(texts.mapInArrow(build_requests, exchange.MESSAGE_SCHEMA))
    partial_sums = router.meet(model.followers, requests).mapInArrow(
        score_requests, _PARTIAL_SUM_SCHEMA
    )
    for pass_index, rare_table in enumerate(model.rare):
        if rare_table.size:
            extract_histories = _make_history_extractor(
                lambda: load_tree().contexts, model.max_depth, pass_index
            )
            score_adjustments = rare_contexts.sum_lifts(
                texts, extract_histories, rare_table, scale
            )
            partial_sums = partial_sums.unionByName(
                score_adjustments, allowMissingColumns=True
            )
    # Rows with the same ID and text are aggregated together; the end-of-text token count recovers how many there were.
    return (
        partial_sums.groupBy("id", "tag")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
        .withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
        .select(
            F.nullif("id", F.lit(_NULL_ID)).alias("doc_id"),
            *[
                F.expr(f"{name} div copies").alias(name)
                for name in ("n_tokens", "n_known")
            ],
            *[
                (F.col(name) / F.col("copies")).alias(name)
                for name in ("base_score", "score")
            ],
        )
    )


def _make_history_extractor(
    load_contexts: Callable[[], ContextTrie], max_depth: int, pass_index: int
) -> rare_contexts.HistoryExtractor:
    """Build an extractor for the tokens in this pass whose history extends beyond their longest broadcast context."""

    def extract_histories(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, exchange.Arrays]]:
        contexts = load_contexts()

        def extract_from_tokens(
            tokens: Tokens, text_indices: np.ndarray
        ) -> exchange.Arrays:
            symbols = contexts.symbols(tokens.hashes)
            positions = np.flatnonzero(
                assign_passes(np.roll(symbols, 1), np.roll(symbols, 2)) == pass_index
            )
            nodes = contexts.longest(tokens, symbols, positions)
            starts = positions - contexts.depths[nodes]
            extendable = np.flatnonzero(
                (positions - starts < max_depth)
                & ((nodes == 0) | (symbols[starts] != contexts.border))
            )
            positions = positions[extendable]
            nodes = nodes[extendable]
            starts = starts[extendable]
            history = [symbols[starts - 1]]
            for step in range(2, max_depth + 1):
                can_extend = (
                    (history[-1] != 0)
                    & (history[-1] != contexts.border)
                    & (positions - starts <= max_depth - step)
                )
                history.append(symbols.take(starts - step, mode="wrap") * can_extend)
            return text_indices[positions], nodes, symbols[positions], *history

        for chunk in chunks(batches):
            text_indices, *columns = map_token_chunks(
                chunk["text"], extract_from_tokens
            )
            if len(text_indices):
                yield chunk, text_indices, columns

    return extract_histories


def _lookup_parent_stats(
    branch_counts: DataFrame,
    num_rare_buckets: int,
    successors_df: DataFrame,
    router: exchange.BucketRouter,
    load_tree: Callable[[], TreeStats],
) -> DataFrame:
    """Look up the count and smoothed probability of each rare branch root's successors in its broadcast parent.

    The results are returned as messages addressed to the branch's bucket.
    """
    num_buckets = len(router.copies)
    request_writer = exchange.ShuffleWriter(
        router.count, _encode_symbols, _decode_symbols
    )
    response_writer = exchange.ShuffleWriter(num_rare_buckets)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = load_tree().contexts
        for source_partition, (arrays,) in exchange.read_messages(batches):
            roots = unpack_levels(arrays)[0]
            positions = np.argsort(roots.symbols)
            symbols = roots.symbols[positions]
            nodes = np.repeat(roots.parents, roots.kinds)[positions]
            partitions = router.parts(
                contexts.buckets(symbols, nodes, num_buckets), positions
            )
            yield request_writer.send(
                partitions,
                [symbols, nodes, positions, np.full(len(positions), source_partition)],
            )

    def build_responses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, messages in exchange.read_messages(batches):
            tree = load_tree()
            bucket = SuccessorCounts(next(messages), tree.contexts)
            for symbols, repeats, nodes, positions, source_partitions in messages:
                _, counts, _, smoothed_probs = tree.probabilities(
                    bucket, symbols, repeats, nodes
                )
                yield response_writer.send(
                    source_partitions,
                    [positions, counts, smoothed_probs.view(np.int64)],
                )

    requests = request_writer.relayed(
        branch_counts.mapInArrow(build_requests, exchange.MESSAGE_SCHEMA)
    )
    return response_writer.relayed(
        router.meet(successors_df, requests).mapInArrow(
            build_responses, exchange.MESSAGE_SCHEMA
        )
    )


def _count_successors(
    texts: DataFrame, load_contexts: Callable[[], ContextTrie], num_buckets: int
) -> DataFrame:
    writer = exchange.ShuffleWriter(num_buckets, _encode_symbols, _decode_symbols)

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = load_contexts()
        for chunk in chunks(batches):
            symbols, nodes = map_token_chunks(
                chunk["text"], lambda tokens, _: contexts.walk(tokens)
            )
            symbols, nodes, counts = _sum_pairs(symbols, nodes)
            yield writer.send(
                contexts.buckets(symbols, nodes, num_buckets), [symbols, nodes, counts]
            )

    def build_bucket(
        messages: Iterator[exchange.Arrays],
    ) -> tuple[exchange.Arrays, int]:
        contexts = load_contexts()
        pairs = exchange.reduce_messages(
            (_decode_symbols(*message) for message in messages), _sum_pairs
        )
        symbols, repeats, nodes, counts = _encode_symbols(*pairs)
        key_offsets = np.repeat(np.arange(len(symbols)) * contexts.size, repeats)
        depths = contexts.depths[nodes]
        # A word that follows a context also follows each of its suffixes.
        levels = [
            (depths >= depth, suffixes)
            for depth, suffixes in enumerate(contexts.suffixes)
        ]
        keys = np.concatenate(
            [key_offsets[mask] + suffixes[nodes[mask]] for mask, suffixes in levels]
        )
        return [
            symbols,
            *sum_by(keys, np.concatenate([counts[mask] for mask, _ in levels])),
        ], counts.sum()

    return exchange.build_bucket_table(
        writer.relayed(texts.mapInArrow(count_pairs, exchange.MESSAGE_SCHEMA)),
        num_buckets,
        4,
        build_bucket,
    )


def _sum_per_node(
    successors_df: DataFrame,
    num_nodes: int,
    load_contexts: Callable[[], ContextTrie],
    compute_metrics: Callable[[SuccessorCounts], list[np.ndarray]],
    num_metrics: int,
) -> list[np.ndarray]:
    """Compute metrics for each successor count and sum them by node across all buckets."""
    names = [f"sum{i}" for i in range(num_metrics)]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        contexts, sums = load_contexts(), np.zeros((num_metrics, num_nodes))
        for _, (arrays,) in exchange.read_messages(batches):
            bucket = SuccessorCounts(arrays, contexts)
            sums += [
                np.bincount(bucket.nodes, values, num_nodes)
                for values in compute_metrics(bucket)
            ]
        nodes = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            {
                "node": nodes,
                **{name: metric_sums[nodes] for name, metric_sums in zip(names, sums)},
            }
        )

    partial_sums = successors_df.mapInArrow(
        aggregate_partition,
        ", ".join(["node long", *[f"{name} double" for name in names]]),
    )
    table = (
        partial_sums.groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in names])
        .toArrow()
    )
    return [
        np.bincount(table["node"].to_numpy(), table[name].to_numpy(), num_nodes)
        for name in names
    ]


def _partial_sums(
    request: exchange.Arrays, tree: TreeStats, successors: SuccessorCounts
) -> pa.RecordBatch:
    symbols, repeats, states, text_indices, ids, tags = request
    counts, _, base_probs, smoothed_probs = tree.probabilities(
        successors, symbols, repeats, states
    )
    is_end = np.repeat(symbols == tree.contexts.border, repeats)
    sums = [
        np.bincount(indices, minlength=len(ids))
        for indices in (text_indices[is_end], text_indices, text_indices[counts > 0])
    ]
    sums += [
        np.bincount(text_indices, np.log10(probabilities))
        for probabilities in (base_probs, smoothed_probs)
    ]
    return pa.record_batch({"id": ids, "tag": tags, **dict(zip(_SUM_COLUMNS, sums))})


def _sum_pairs(
    symbols: np.ndarray, nodes: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (symbol, node) pairs with their summed ``counts``, or their frequencies if omitted."""
    codes, unique_symbols = pd.factorize(symbols, sort=True)
    keys = codes << 32 | nodes
    keys, counts = (
        np.unique(keys, return_counts=True) if counts is None else sum_by(keys, counts)
    )
    return unique_symbols[keys >> 32], keys & 0xFFFFFFFF, counts


def _encode_symbols(symbols: np.ndarray, *others: np.ndarray) -> exchange.Arrays:
    """Run-length encode sorted symbols to reduce shuffle size."""
    starts, repeats = find_runs(symbols)
    return symbols[starts], repeats, *others


def _decode_symbols(
    symbols: np.ndarray, repeats: np.ndarray, *others: np.ndarray
) -> exchange.Arrays:
    return np.repeat(symbols, repeats), *others


def _encode_requests(
    symbols: np.ndarray, states: np.ndarray, ids: np.ndarray, tags: np.ndarray
) -> exchange.Arrays:
    """Run-length encode the symbols and dictionary-encode each token's (id, tag) pair within the message."""
    return _encode_symbols(symbols, states, *factorize_texts(ids, tags))


def _decode_requests(*request: np.ndarray) -> exchange.Arrays:
    symbols, states, text_indices, ids, tags = _decode_symbols(*request)
    return symbols, states, ids[text_indices], tags[text_indices]
