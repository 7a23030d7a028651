"""Benchmark decontamination using word-level multi-pattern search (Wu and Manber, 1994)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchcurve.llm.arrays import (
    GOLDEN,
    sizes_to_offsets,
    group_indices,
    to_list_array,
)
from launchcurve.llm.frames import (
    broadcast_if_small,
    document_key,
    with_document_key,
    checkpoint_result,
    share,
)
from launchcurve.llm.text import ALPHANUMERIC, Words, chunks, sanitized_text

# Number of words scanned by each cursor. All cursors in a chunk of texts advance in one vectorized step.
LANE_WORDS = 128

_MATCH_SCHEMA = "key struct<doc_id long, text_hash long>, n_words long, hit_words array<int>, items array<string>"


class PatternTable:
    """Wu-Manber tables for distinct patterns of equal length. Patterns and texts are arrays of word IDs."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min((self.length + 1) // 2, 3)
        self.bits = min((8 * patterns.size).bit_length(), 24)
        self.shifts = np.full(
            1 << self.bits,
            self.length - self.block + 1,
            np.min_scalar_type(self.length),
        )
        # Later blocks overwrite earlier ones, which leaves the smallest safe shift.
        for end in range(self.block, self.length + 1):
            self.shifts[self._slots(patterns[:, end - self.block : end])] = (
                self.length - end
            )
        buckets = self._buckets(patterns)
        self.by_bucket = np.argsort(buckets)
        self.buckets = buckets[self.by_bucket]

    def occurrences(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match."""
        matches = [np.zeros((2, 0), np.int64)]
        if len(word_ids) >= self.length:
            windows = sliding_window_view(word_ids, self.length)
            starts = self._possible_starts(windows)
            buckets = self._buckets(windows[starts])
            cursor, end = (
                np.searchsorted(self.buckets, buckets, side)
                for side in ("left", "right")
            )
            while (has_candidates := cursor < end).any():
                starts = starts[has_candidates]
                cursor = cursor[has_candidates]
                end = end[has_candidates]
                candidates = self.by_bucket[cursor]
                is_match = (windows[starts] == self.patterns[candidates]).all(axis=1)
                matches.append(np.stack([starts[is_match], candidates[is_match]]))
                cursor = np.where(is_match, end, cursor + 1)
        return tuple(np.hstack(matches))

    def _possible_starts(self, windows: np.ndarray) -> np.ndarray:
        """Return the start positions of zero-shift windows, whose last block hashes like that of a pattern."""
        cursors = np.arange(0, len(windows), LANE_WORDS)
        ends = np.minimum(cursors + LANE_WORDS, len(windows))
        last_blocks = windows[:, -self.block :]
        candidates = []
        while len(cursors):
            shifts = self.shifts[self._slots(last_blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(candidates)

    def _buckets(self, windows: np.ndarray) -> np.ndarray:
        """Build bucket keys from the suffix and prefix hashes. The prefix reduces collisions on common suffixes."""
        return self._slots(windows[:, -self.block :]) << self.bits | self._slots(
            windows[:, : self.block]
        )

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(blocks), np.uint64)
        for word_ids in blocks.T:
            hashes = (hashes + word_ids.astype(np.uint64)) * GOLDEN
        return (hashes >> (64 - self.bits)).view(np.int64)


class BenchmarkMatcher:
    """Matches benchmark n-grams. Each length has its own tables, so short items do not reduce all shifts."""

    def __init__(self, items: pa.Table, window: int):
        words = _tokenize(items["text"].combine_chunks())
        encoded = words.strings().dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.tables: list[tuple[PatternTable, np.ndarray, np.ndarray]] = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices, positions = group_indices(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            windows = sliding_window_view(encoded.indices.to_numpy(), length)[
                words.bounds[item_indices] + positions
            ]
            patterns, pattern_ids, counts = np.unique(
                windows, axis=0, return_inverse=True, return_counts=True
            )
            self.tables.append(
                (
                    PatternTable(patterns),
                    item_indices[np.argsort(pattern_ids.ravel())],
                    sizes_to_offsets(counts),
                )
            )

    def findings(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize(chunk["text"])
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        word_to_doc = words.owners()
        is_hit = np.zeros(len(word_ids), bool)
        pairs = [np.zeros(0, np.int64)]
        for table, postings, offsets in self.tables:
            starts, pattern_ids = table.occurrences(word_ids)
            is_within_doc = (
                word_to_doc[starts] == word_to_doc[starts + table.length - 1]
            )
            starts = starts[is_within_doc]
            pattern_ids = pattern_ids[is_within_doc]
            for position in range(table.length):
                is_hit[starts + position] = True
            doc_indices, pattern_ids = np.divmod(
                np.unique(word_to_doc[starts] << 32 | pattern_ids), 1 << 32
            )
            match_indices, positions = group_indices(
                offsets[pattern_ids + 1] - offsets[pattern_ids]
            )
            pairs.append(
                doc_indices[match_indices] << 32
                | postings[offsets[pattern_ids[match_indices]] + positions]
            )
        doc_indices, item_indices = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
        hits = np.flatnonzero(is_hit)
        hit_words = (hits - words.bounds[word_to_doc[hits]]).astype(np.int32)
        return pa.record_batch(
            {
                "key": chunk["key"],
                "n_words": words.counts,
                "hit_words": to_list_array(
                    hit_words, np.bincount(word_to_doc[hits], minlength=len(chunk))
                ),
                "items": to_list_array(
                    self.item_ids.take(item_indices),
                    np.bincount(doc_indices, minlength=len(chunk)),
                ),
            }
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    part_bytes: int = 1 << 22,
) -> DataFrame:
    """Search the full text of each document for n-grams from the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An n-gram
    is ``window`` consecutive words of an item, or the whole item if it is shorter. A document is
    contaminated if at least one in ``words_per_hit`` of its words is covered by a matching n-gram.

    Returns one row per input row: ``key``, ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions),
    the matched ``items`` (sorted distinct IDs as strings), and ``contaminated``. The benchmark is broadcast
    in partitions of at most ``part_bytes`` of text or twice its longest item, whichever is larger, with one
    scan of the documents per partition. Document text is never shuffled. Other columns may have any names.

    Null and empty texts have no words, in both inputs. An item with a null ID contributes to ``hit_words``
    but is omitted from ``items``. Duplicate items count once, while duplicate documents each get a row.
    An empty benchmark produces no matches, and an empty ``docs`` produces no rows.
    """
    texts = docs.select(document_key(), sanitized_text())
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text()
    ).distinct()
    first_part, *other_parts = _partition_items(items, part_bytes)
    matches_df = _find_matches(texts, first_part, window)
    if other_parts:
        other_matches = (
            checkpoint_result(
                _find_matches(texts, part, window).filter(F.size("hit_words") > 0)
            )
            for part in other_parts
        )
        array_cols = ("hit_words", "items")
        agg_exprs = [
            F.flatten(F.collect_set(name)).alias(f"more_{name}") for name in array_cols
        ]
        matches_df = matches_df.join(
            reduce(DataFrame.union, other_matches).groupBy("key").agg(*agg_exprs),
            "key",
            "left",
        ).withColumns(
            {
                name: F.array_union(name, F.coalesce(f"more_{name}", F.array()))
                for name in array_cols
            }
        )
    hit_count = F.size("hit_words").cast("long")
    return matches_df.select(
        "key",
        "key.doc_id",
        "n_words",
        F.sort_array("hit_words").alias("hit_words"),
        F.sort_array(F.array_distinct(F.array_compact("items"))).alias("items"),
        ((hit_count > 0) & (hit_count * words_per_hit >= F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    contaminated_keys = (
        find_contamination(docs, benchmark, **options)
        .filter("contaminated")
        .select("key")
    )
    return (
        with_document_key(docs)
        .join(
            broadcast_if_small(checkpoint_result(contaminated_keys)), "key", "left_anti"
        )
        .select("document.*")
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)


def _partition_items(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition the items, increasing the partition count until each measured size is within the limit."""

    def partition_id(num_partitions: int) -> Column:
        return F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))

    num_partitions, text_bytes = 1, F.octet_length("text")
    while True:
        sizes_df = items.groupBy(partition_id(num_partitions)).agg(
            F.sum(text_bytes).alias("total"), F.max(text_bytes).alias("longest")
        )
        largest_partition, longest_item = (
            value or 0
            for value in sizes_df.agg(F.max("total"), F.max("longest")).first()
        )
        max_bytes = max(part_bytes, 2 * longest_item)
        if largest_partition <= max_bytes:
            return [
                items.filter(partition_id(num_partitions) == i)
                for i in range(num_partitions)
            ]
        num_partitions = num_partitions * largest_partition // max_bytes + 1


def _find_matches(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    load_matcher = share(texts.sparkSession, BenchmarkMatcher(items.toArrow(), window))

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(load_matcher().findings, chunks(batches))

    return texts.mapInArrow(match_partition, _MATCH_SCHEMA)
