"""TF-IDF weights of word shingles, with document frequencies counted over the whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.llm import exchange
from launchcurve.llm.arrays import (
    GOLDEN,
    sizes_to_offsets,
    mix_hash,
    find_runs,
    group_indices,
    sum_by,
)
from launchcurve.llm.frames import Store
from launchcurve.llm.text import ALPHANUMERIC, CHUNK_ROWS, Words, chunks

# A shingle's hash and its text's index within the chunk are packed into 64 bits, so a single sort orders by both.
_TEXT_BITS = CHUNK_ROWS.bit_length() - 1
# Rough estimate, used only to choose the number of buckets.
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class ShingleProfile:
    """A text's ``total`` TF-IDF weight, and the shingles it shares with at least one other text."""

    node: int
    total: float
    shingles: np.ndarray
    counts: np.ndarray
    idf: np.ndarray


def count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (48-bit shingle hash, text index) pairs in sorted order, with their counts.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
    # Zero-pad each text so that its shingles do not extend into the next text.
    offsets = sizes_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.starts)) + width * words.owners()] = words.hashes()
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN
        hashes += padded[shift : shift - width]
    text_idx, positions = group_indices(
        np.maximum(words.counts - width + 1, words.counts > 0)
    )
    keys = mix_hash(
        hashes[offsets[text_idx] + positions]
    ) << _TEXT_BITS | text_idx.view(np.uint64)
    keys.sort()
    starts, counts = find_runs(keys)
    keys = keys[starts]
    return (
        (keys >> _TEXT_BITS).view(np.int64),
        keys.view(np.int64) & (CHUNK_ROWS - 1),
        counts,
    )


def map_profiles(
    texts: DataFrame,
    width: int,
    smoothing: float,
    map_fn: Callable[[Iterator[ShingleProfile]], Iterator[pa.RecordBatch]],
    schema: str,
    store: Store,
) -> DataFrame:
    """Apply ``map_fn`` to the shingle profiles of materialized texts (``node``, ``text``, ``bytes``).

    With ``n`` texts and ``s = smoothing * n``, a shingle that occurs in ``df`` of them has inverse document
    frequency ``1 + ln((n + s) / (df + s))``. To avoid skew, counts are combined map-side and buckets with
    very frequent shingles are replicated, so no task receives every text containing such a shingle.
    Texts that share no shingle have no profile.
    """
    num_texts, total_bytes = texts.agg(
        F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
    ).first()
    num_buckets = exchange.bucket_count(total_bytes // _BYTES_PER_WORD)
    frequencies = store(_shared_document_frequencies(texts, width, num_buckets))
    router = exchange.BucketRouter(frequencies, num_buckets)
    request_writer = exchange.ShuffleWriter(router.count)
    response_writer = exchange.ShuffleWriter(num_buckets)

    def idf(doc_freqs: np.ndarray | int) -> np.ndarray:
        return 1 + np.log(
            (1 + smoothing) * num_texts / (doc_freqs + smoothing * num_texts)
        )

    def bucket_by_node(nodes: np.ndarray) -> np.ndarray:
        return mix_hash(nodes).view(np.int64) % num_buckets

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingles, text_idx, counts = count_shingles(chunk["text"], width)
            nodes = chunk["node"].to_numpy()
            lengths = np.bincount(text_idx, counts, len(chunk)).astype(np.int64)
            # Send each text's length in shingles as a sentinel entry with a count of 0.
            by_length = np.argsort(lengths)
            request_nodes = nodes[np.append(by_length, text_idx)]
            partition_ids = router.parts(
                np.append(
                    bucket_by_node(nodes[by_length]), _buckets(shingles, num_buckets)
                ),
                request_nodes,
            )
            yield request_writer.send(
                partition_ids,
                [
                    np.append(lengths[by_length], shingles),
                    request_nodes,
                    np.append(0 * lengths, counts),
                ],
            )

    def look_up_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, messages in exchange.read_messages(batches):
            shared, doc_freqs = next(messages)
            shared = pd.Index(shared)
            doc_freqs = np.append(doc_freqs, 1)
            matches = [np.zeros((4, 0), np.int64)]
            for shingles, nodes, counts in messages:
                indices = shared.get_indexer(shingles)
                selected = np.flatnonzero((indices >= 0) | (counts == 0))
                matches.append(
                    np.stack(
                        [
                            nodes[selected],
                            shingles[selected],
                            counts[selected],
                            doc_freqs[indices[selected]],
                        ]
                    )
                )
            entries = np.hstack(matches)
            entries = entries.take(np.argsort(entries[0]), axis=1)
            yield response_writer.send(bucket_by_node(entries[0]), entries)

    def build_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[ShingleProfile]:
        for _, messages in exchange.read_messages(batches):
            nodes, shingles, counts, doc_freqs = map(np.concatenate, zip(*messages))
            order = np.argsort(2 * nodes + (counts > 0), kind="stable")
            for start, num_entries in zip(*find_runs(nodes[order])):
                sentinel_idx = order[start]
                shared_idx = order[start + 1 : start + num_entries]
                if len(shared_idx):
                    weights = idf(doc_freqs[shared_idx])
                    num_unshared = shingles[sentinel_idx] - counts[shared_idx].sum()
                    total = counts[shared_idx] @ weights + num_unshared * idf(1)
                    yield ShingleProfile(
                        nodes[sentinel_idx],
                        total,
                        shingles[shared_idx],
                        counts[shared_idx],
                        weights,
                    )

    requests = request_writer.relayed(
        texts.select("node", "text").mapInArrow(emit_requests, exchange.MESSAGE_SCHEMA)
    )
    responses = response_writer.relayed(
        router.meet(frequencies, requests).mapInArrow(
            look_up_frequencies, exchange.MESSAGE_SCHEMA
        )
    )
    return exchange.shuffle_messages(responses, num_buckets).mapInArrow(
        lambda batches: map_fn(build_profiles(batches)), schema
    )


def _shared_document_frequencies(
    texts: DataFrame, width: int, num_buckets: int
) -> DataFrame:
    """Build a bucketed table of document frequencies for the shingles that occur in more than one text."""
    writer = exchange.ShuffleWriter(num_buckets)

    def emit_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingles = count_shingles(chunk["text"], width)[0]
            starts, doc_freqs = find_runs(shingles)
            distinct = shingles[starts]
            yield writer.send(_buckets(distinct, num_buckets), [distinct, doc_freqs])

    def build_bucket(
        messages: Iterator[exchange.Arrays],
    ) -> tuple[exchange.Arrays, int]:
        shingles, doc_freqs = exchange.reduce_messages(messages, sum_by)
        return [shingles[doc_freqs > 1], doc_freqs[doc_freqs > 1]], doc_freqs.sum()

    partial_counts = writer.relayed(
        texts.select("text").mapInArrow(emit_counts, exchange.MESSAGE_SCHEMA)
    )
    return exchange.build_bucket_table(partial_counts, num_buckets, 2, build_bucket)


def _buckets(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    return (shingles >> (32 - _TEXT_BITS)) * num_buckets >> 32
