"""Arrow-to-NumPy vector conversion and distributed vector aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Partial sums up to this total size are collected directly; larger ones are merged on the executors first.
MAX_COLLECT_BYTES = 32 << 20

_CHUNK_LENGTH = 1 << 16
_CHUNK_SCHEMA = "key BIGINT, start BIGINT, piece BINARY"

KeyedVectors = Iterable[tuple[int, np.ndarray]]


def as_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix. Null elements become NaN."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sum_vectors(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], KeyedVectors],
    length: int,
    max_collect_bytes: int = MAX_COLLECT_BYTES,
) -> dict[int, np.ndarray]:
    """Sum by key the vectors that ``compute`` yields for each batch of ``df``.

    ``length`` is the combined length of the result vectors. Each task computes partial sums, which are
    split into chunks and merged chunk by chunk, so no node has to receive every task's full vector.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, total in _sum_by_key(
            pair for batch in batches for pair in compute(batch)
        ).items():
            for start in range(0, len(total), _CHUNK_LENGTH):
                yield _encode_chunk(key, start, total[start : start + _CHUNK_LENGTH])

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, start), total in _sum_by_key(_decode_chunks(batches)).items():
            yield _encode_chunk(key, start, total)

    chunks_df = df.mapInArrow(sum_partition, _CHUNK_SCHEMA)
    if df.rdd.getNumPartitions() * length * 8 > max_collect_bytes:
        chunks_df = chunks_df.repartition("key", "start").mapInArrow(
            merge_chunks, _CHUNK_SCHEMA
        )
    chunks_by_key: dict[int, list[np.ndarray]] = {}
    totals = _sum_by_key(_decode_chunks(chunks_df.toArrow().to_batches()))
    for key, start in sorted(totals):
        chunks_by_key.setdefault(key, []).append(totals[key, start])
    return {key: np.concatenate(chunks) for key, chunks in chunks_by_key.items()}


def _sum_by_key(vectors: Iterable[tuple]) -> dict:
    totals = {}
    for key, vector in vectors:
        if key in totals:
            totals[key] += vector
        else:
            totals[key] = np.array(vector, np.float64)
    return totals


def _encode_chunk(key: int, start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": [key], "start": [start], "piece": [values.tobytes()]}
    )


def _decode_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield (row["key"], row["start"]), np.frombuffer(row["piece"])
