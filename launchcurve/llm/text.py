"""Vectorised word tokenization that operates directly on the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from launchcurve.llm.arrays import sizes_to_offsets, mix_hash, group_indices

# Limits on how much a task processes at a time. Texts are never split, so an oversized text gets its own chunk.
CHUNK_BYTES = 1 << 22
CHUNK_ROWS = 1 << 16

# Lookup tables that map each byte to a class. A word is a run of bytes with the same nonzero class.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
WITH_PUNCTUATION = bytes(
    is_non_space + is_alnum
    for is_non_space, is_alnum in zip(NON_WHITESPACE, ALPHANUMERIC)
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices bounded by row count and total ``text`` size."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), CHUNK_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. The array must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


class Words:
    """The words in a batch of texts, in order. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, byte_classes: bytes):
        self.data, self.offsets = to_utf8_buffer(texts)
        self.classes = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self.classes[1:] != self.classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(self.classes[boundaries[:-1]] != 0)
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        word_bytes = np.frombuffer(self.data, np.uint8)[self.classes != 0]
        offsets = sizes_to_offsets(self.ends - self.starts)
        return pa.LargeStringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        return word_hashes(self.data, self.starts, self.ends - self.starts)

    def stems(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``length`` bytes (at most 8), independent of its full-word hash."""
        return mix_hash(
            _sliding_uint64_view(self.data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, length)]
        )

    def characters_before(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert buffer byte offsets, such as ``starts``, to character offsets within the given texts."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_starts = self.offsets[text_indices]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )


def word_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
    windows = _sliding_uint64_view(data)
    hashes = mix_hash(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_words] - 1) // 8
    word_indices, block_indices = group_indices(tail_block_counts)
    word_indices = long_words[word_indices]
    block_offsets = 8 * (block_indices + 1)
    tail_blocks = (
        windows[starts[word_indices] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix_hash(mix_hash(tail_blocks) + block_offsets.view(np.uint64)),
        sizes_to_offsets(tail_block_counts)[:-1],
    )
    return mix_hash(hashes)


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
