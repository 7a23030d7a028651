"""Integer vector utilities for searches that require exact scores."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchcurve.llm.arrays import flatten_list_array, group_indices

MAX_SCORE = np.iinfo(np.int64).max


def quantize(vector: Column, scale: int = 256) -> Column:
    """Apply ``floor(scale * x)`` to every component. Return null if any component is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def clean_vectors(df: DataFrame, *int_columns: str) -> DataFrame:
    """Select ``vec_id``, ``vector`` and ``int_columns``, drop rows with nulls, and keep the smallest row per ID."""
    long_columns = [F.col(name).cast("long") for name in ("vec_id", *int_columns)]
    valid = (
        df.select(*long_columns, F.col("vector").cast("array<long>"))
        .dropna()
        .filter(F.forall("vector", F.isnotnull))
    )
    return (
        valid.groupBy("vec_id")
        .agg(F.min(F.struct("vector", *int_columns)).alias("least"))
        .select("vec_id", "least.*")
    )


def hash_partition_id(num_partitions: int) -> Column:
    """Return the partition ID that a row's ``vec_id`` hashes to."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(num_partitions, 1))).cast("int")


def explode_partition_ids(partition_ids: range) -> Column:
    return F.explode(F.sequence(F.lit(partition_ids[0]), F.lit(partition_ids[-1])))


def to_padded_matrices(
    left: pa.Table, right: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the ``vector`` columns of two tables to matrices, zero-padded to the same width."""
    components, sizes = flatten_list_array(
        pa.chunked_array(left["vector"].chunks + right["vector"].chunks)
    )
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[group_indices(sizes)] = components
    return matrix[: len(left)], matrix[len(left) :]


def inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clipped to ``[-MAX_SCORE, MAX_SCORE]``."""
    left = queries.astype(float)
    right = points.astype(float)
    # Doubles are fast, and exact as long as no partial sum can exceed 2 ** 53.
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ points.T.astype(object), -MAX_SCORE, MAX_SCORE
    ).astype(np.int64)
