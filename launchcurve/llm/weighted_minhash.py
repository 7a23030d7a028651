"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), and weighted Jaccard similarity."""

from __future__ import annotations

import numpy as np

from launchcurve.llm.arrays import chain, mix_hash

# Each of a shingle's three random variables is looked up independently in a table of 2 ** TABLE_BITS rows.
TABLE_BITS = 13
# Number of shingles per batch when sampling and when comparing, respectively.
SAMPLE_BATCH_SIZE = 512
COMPARED_TOGETHER = 4096


class WeightedMinHashSampler:
    """Samples weighted sets. The collision probability of two sets equals their weighted Jaccard similarity."""

    def __init__(self, num_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (1 << TABLE_BITS, num_samples)
        self.steps = rng.standard_gamma(2, shape, np.float32)
        self.log_scales = np.log(rng.standard_gamma(2, shape, np.float32))
        self.phases = rng.random(shape, np.float32)

    def signature(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return, for each sample, a hash of the selected shingle and its quantized log weight."""
        hashes = mix_hash(shingles)
        log_weights = np.log(weights, dtype=np.float32)[:, None]
        table_rows = [
            (hashes >> i * TABLE_BITS).view(np.int64) & (len(self.steps) - 1)
            for i in range(3)
        ]
        sample_indices = np.arange(self.steps.shape[1])
        min_cost = np.full(len(sample_indices), np.inf)
        min_hashes = np.zeros(len(sample_indices), np.uint64)
        for start in range(0, len(hashes), SAMPLE_BATCH_SIZE):
            batch = slice(start, start + SAMPLE_BATCH_SIZE)
            steps = self.steps[table_rows[0][batch]]
            phases = self.phases[table_rows[1][batch]]
            levels = np.floor(log_weights[batch] / steps + phases)
            costs = self.log_scales[table_rows[2][batch]] - steps * (
                levels - phases + 1
            )
            best = costs.argmin(axis=0)
            cost = costs[best, sample_indices]
            level = levels[best, sample_indices].astype(np.int64)
            min_hashes = np.where(
                cost < min_cost, hashes[batch][best] + level.view(np.uint64), min_hashes
            )
            min_cost = np.minimum(cost, min_cost)
        return min_hashes


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of consecutive samples in each signature to an LSH bucket key."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), 1))
    rows_per_band = signatures.shape[1] // bands
    for row in range(rows_per_band):
        keys = chain(keys, signatures[:, row::rows_per_band])
    return keys.view(np.int64)


def weighted_jaccard(
    features: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    total_weights: np.ndarray,
) -> np.ndarray:
    """Compute the pairwise similarities of concatenated sets. A feature must have the same weight in every set.

    ``total_weights`` holds each set's total weight, which may include features omitted because no other set has them.
    """
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    _, feature_ids, set_counts = np.unique(
        features, return_inverse=True, return_counts=True
    )
    is_shared = set_counts[feature_ids] > 1
    blocks, columns = np.divmod(
        np.cumsum(set_counts > 1)[feature_ids[is_shared]] - 1, COMPARED_TOGETHER
    )
    set_indices = set_indices[is_shared]
    sqrt_weights = np.sqrt(weights[is_shared], dtype=float)
    intersection = np.zeros((len(sizes), len(sizes)))
    for block in range(blocks.max(initial=-1) + 1):
        in_block = blocks == block
        matrix = np.zeros((len(sizes), columns[in_block].max() + 1))
        matrix[set_indices[in_block], columns[in_block]] = sqrt_weights[in_block]
        intersection += matrix @ matrix.T
    return intersection / (total_weights[:, None] + total_weights - intersection)
