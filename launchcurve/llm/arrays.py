"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finalizer, so every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of the sequence's next item."""
    return mix_hash(hashes * GOLDEN + following)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def sum_by(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of ``counts`` for each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts, _ = find_runs(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)


def find(
    sorted_keys: np.ndarray,
    values: np.ndarray,
    query_keys: np.ndarray,
    default: float = 0,
) -> np.ndarray:
    """Look up the value of each query key by binary search, returning ``default`` for missing keys."""
    if not len(sorted_keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, values[indices], default)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. The lists must not contain nulls."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
