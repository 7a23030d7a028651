"""Find the frequent suffix tree contexts to broadcast, and match tokenized text against them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.llm.arrays import chain, find_runs
from launchcurve.llm.exchange import Arrays
from launchcurve.llm.frames import scratch_tables
from launchcurve.llm.text import chunks, word_hashes

# Bytes of text per chunk. Processing makes dozens of passes over a chunk's tokens, so they should fit in CPU cache.
PIECE_BYTES = 400_000

# Hash of the empty context.
_ROOT = 0
# The separator between texts is tokenized as a word. This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_SIGN_BIT = np.iinfo(np.int64).min
# Minimum slots per node in the hash table, which is indexed by hash prefix, and the sentinel that marks a collision.
_PLACES_PER_NODE, _CROWDED = 4, -1


class Tokens:
    """Word hashes for a batch of texts. Each text ends with a separator, which is the next text's initial context."""

    def __init__(self, texts: pa.Array):
        lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        data = b" " + (b" %b " % _SEPARATOR).join([*lowercased, b""])
        byte_values = np.frombuffer(data, np.uint8)
        is_space = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = boundaries[::2] + 1
        self.hashes = word_hashes(data, starts, boundaries[1::2] - boundaries[::2])
        self.is_border = byte_values[starts] == _SEPARATOR[0]
        self.counts = np.diff(np.flatnonzero(self.is_border), prepend=-1)


def map_token_chunks(
    texts: pa.Array, func: Callable[[Tokens, np.ndarray], Arrays]
) -> list[np.ndarray]:
    """Apply ``func`` to the tokens and their text indices in chunks of whole texts, and concatenate the results."""
    starts, sizes = find_runs(
        np.cumsum(pc.binary_length(texts).to_numpy()) // PIECE_BYTES
    )
    results = []
    for start, size in zip(starts, sizes):
        tokens = Tokens(texts.slice(start, size))
        results.append(
            func(
                tokens,
                np.repeat(
                    np.arange(start, start + size, dtype=np.int32), tokens.counts
                ),
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


class ContextTrie:
    """Trie of broadcast contexts, ordered by depth. Node 0 is the empty context; a parent is one word shorter."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("depth", "ascending"), ("count", "descending")])
        hashes, parents, self.depths = (
            np.append(0, table[name].to_numpy())
            for name in ("context", "parent", "depth")
        )
        self.parents = pd.Index(hashes).get_indexer(parents)
        self.size, self.height = len(hashes), int(self.depths[-1])
        self._levels = [
            _LevelIndex(hashes, self.depths, depth)
            for depth in range(1, max(self.height, 1) + 1)
        ]
        (self.border,) = self.symbols(
            word_hashes(_SEPARATOR, np.array([0]), np.array([len(_SEPARATOR)]))
        )
        # Row d maps each node to its d-word suffix, or to itself if it has at most d words.
        self.suffixes = np.tile(np.arange(self.size), (self.height + 2, 1))
        for depth in range(self.height - 1, -1, -1):
            deeper = self.suffixes[depth + 1]
            self.suffixes[depth] = np.where(
                self.depths[deeper] > depth, self.parents[deeper], deeper
            )

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Encode word hashes as symbols: the node id for a frequent word, otherwise a negative hash."""
        symbols = hashes.view(np.int64) | _SIGN_BIT
        frequent_indices, nodes = self._levels[0].find(hashes)
        symbols[frequent_indices] = nodes
        return symbols

    def walk(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and the longest broadcast context that precedes it."""
        symbols = self.symbols(tokens.hashes)
        return symbols, self.longest(tokens, symbols, np.arange(len(symbols)))

    def longest(
        self, tokens: Tokens, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest broadcast context before each of ``positions``. Contexts never cross a text boundary."""
        nodes = np.maximum(symbols[positions - 1], 0)
        active = np.flatnonzero(nodes > 0)
        contexts = tokens.hashes[positions[active] - 1]
        for depth, level in enumerate(self._levels[1:], 2):
            contexts = chain(
                contexts, tokens.hashes.take(positions[active] - depth, mode="wrap")
            )
            matched, child_nodes = level.find(contexts)
            active = active[matched]
            contexts = contexts[matched]
            nodes[active] = child_nodes
        return nodes

    def buckets(self, symbols: np.ndarray, nodes: np.ndarray, count: int) -> np.ndarray:
        """Assign hash buckets. A rare word maps to one bucket; a frequent word is salted with the preceding word."""
        salts = self.suffixes[1][nodes] * (symbols > 0)
        return (
            (chain(symbols.view(np.uint64), salts.view(np.uint64)) >> 32) * count >> 32
        ).view(np.int64)


class _LevelIndex:
    """Hash table of the nodes at one depth. The few hash prefix collisions fall back to a pandas index."""

    def __init__(self, hashes: np.ndarray, depths: np.ndarray, depth: int):
        # Empty slots point to entry 0, so every slot has a hash to compare against.
        self.index = pd.Index(np.append(_ROOT, hashes[depths == depth]))
        self.before = np.searchsorted(depths, depth) - 1
        self.shift = 64 - (_PLACES_PER_NODE * len(self.index)).bit_length()
        slots = self._places(self.index.to_numpy()[1:])
        self.entries = np.zeros(1 << 64 - self.shift, np.int32)
        self.entries[slots] = np.where(
            np.bincount(slots)[slots] > 1, _CROWDED, np.arange(1, len(self.index))
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that match a node, and the matching node ids."""
        hashes = hashes.view(np.int64)
        entries = self.entries[self._places(hashes)].astype(np.int64)
        collisions = np.flatnonzero(entries == _CROWDED)
        entries[collisions] = self.index.get_indexer(hashes[collisions])
        matched = np.flatnonzero(
            (self.index.to_numpy()[entries] == hashes) & (entries > 0)
        )
        return matched, entries[matched] + self.before

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.uint64) >> self.shift).view(np.int64)


def find_frequent_contexts(
    texts: DataFrame, max_depth: int, min_share: float
) -> tuple[ContextTrie, int]:
    """Return a trie covering every context with relative frequency of at least ``min_share``, and the token count.

    Each chunk emits counts for the contexts whose local frequency exceeds ``min_share / 2``. The omitted
    counts add up to at most ``min_share / 2`` of all tokens, so a frequent context's emitted counts still
    reach ``min_share / 2``. At most ``2 / min_share`` contexts per depth can meet that threshold.
    """

    def count_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            hashes, is_separator = map_token_chunks(
                chunk["text"], lambda tokens, _: (tokens.hashes, tokens.is_border)
            )
            positions = np.arange(len(hashes))
            parent_hashes = np.full(len(hashes), _ROOT, np.uint64)
            yield pa.record_batch(
                {
                    "depth": [0],
                    "context": [_ROOT],
                    "parent": [_ROOT],
                    "count": [len(positions)],
                }
            )
            for depth in range(1, max_depth + 1):
                positions -= 1
                contexts = (
                    hashes[positions]
                    if depth == 1
                    else chain(parent_hashes, hashes[positions])
                )
                codes, uniques = pd.factorize(contexts.view(np.int64))
                counts = np.bincount(codes)
                parents = np.empty_like(uniques)
                parents[codes] = parent_hashes.view(np.int64)
                is_common = counts > min_share / 2 * len(hashes)
                columns = {
                    "context": uniques[is_common],
                    "parent": parents[is_common],
                    "count": counts[is_common],
                }
                yield pa.record_batch(
                    {"depth": np.full(is_common.sum(), depth), **columns}
                )
                active = np.flatnonzero(is_common[codes] & ~is_separator[positions])
                positions = positions[active]
                parent_hashes = contexts[active]

    with scratch_tables(texts.sparkSession, "suffix-tree") as store:
        partial_counts = texts.mapInArrow(
            count_contexts, "depth long, context long, parent long, count long"
        )
        totals = store(
            partial_counts.groupBy("depth", "context", "parent").agg(
                F.sum("count").alias("count")
            )
        )
        num_tokens = (
            totals.where(F.col("depth") == 0).agg(F.sum("count")).first()[0] or 0
        )
        frequent = totals.where(
            (F.col("depth") > 0) & (F.col("count") >= min_share / 2 * num_tokens)
        )
        return ContextTrie(frequent.toArrow()), num_tokens
