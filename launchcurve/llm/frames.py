"""Shared DataFrame utilities: intermediate tables, size-checked broadcasts and running totals."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchcurve.errors import JobError
from launchcurve.sources import files
from launchcurve.sources.scratch import (
    SHUFFLE_CLEANUP_CONF,
    changed_settings,
    materialize,
    temporary_folder,
)

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 1 << 28

Value = TypeVar("Value")
Store = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame in shared temporary storage. The tables are deleted on exit."""
    table_ids = itertools.count()
    with temporary_folder(spark, purpose) as temp_dir:
        yield lambda df: write_new(df, files.join(temp_dir, str(next(table_ids))))


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table where nothing is stored yet, and read it back."""
    with changed_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Checkpoint a result so it stays readable after its upstream scratch tables and shuffle files are deleted."""
    with changed_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def share(spark: SparkSession, model: Value) -> Callable[[], Value]:
    """Broadcast a model after checking its size, and return a loader that tasks call to deserialize their own copy."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > BROADCAST_BYTES:
        raise JobError(
            f"a model of {len(pickled):,} bytes is too large to broadcast; lower its size parameters"
        )
    broadcast_var = spark.sparkContext.broadcast(pickled)
    return lambda: pickle.loads(broadcast_var.value)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count is small, else a shuffle hash join. Expects narrow, materialized rows."""
    return (
        F.broadcast(keys)
        if keys.count() <= BROADCAST_ROWS
        else keys.hint("shuffle_hash")
    )


def document_key() -> Column:
    """Build a composite key of id and text hash, which distinguishes documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add ``key`` and nest all input columns in a ``document`` struct to avoid collisions with operator columns."""
    return docs.select(document_key(), F.struct("*").alias("document"))


def sample_labelled(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_examples`` hash-sampled ids, using each id's max non-null label."""
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    # Downsample first so the number of rows the final limit has to merge stays close to the sample size.
    fraction = 2 * max_examples / max(doc_labels.count(), 1)
    rand = uniform(F.col("doc_id"), F.lit("sample"))
    sample = checkpoint_result(
        doc_labels.filter(rand < fraction).orderBy(rand, "doc_id").limit(max_examples)
    )
    return docs.select("doc_id", "text").join(broadcast_if_small(sample), "doc_id")


def uniform(*columns: Column) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    order: Sequence[Column | str],
    store: Store,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value``, sorted by ``order`` within each ``by`` group.

    Rows are range-partitioned and summed within each partition, and only the partition totals are
    combined to compute offsets. This avoids processing a large group in a single task.
    """
    partitioned = store(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    partition_key = F.struct(*by, "_range").alias("_part")
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.sum(value).alias("_total"))
        .select(
            partition_key,
            F.coalesce(F.sum("_total").over(offset_window), F.lit(0)).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_offset") + F.sum(value).over(running_window)
    return (
        partitioned.select("*", partition_key)
        .join(offsets, "_part", "left")
        .select(*df.columns, total.alias(name))
    )
