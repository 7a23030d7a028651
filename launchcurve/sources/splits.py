"""Read highly compressed Parquet tables in splits small enough to fit in task memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# A chart row takes under 20 bytes in Parquet, but over ten times that in memory during a sort or aggregation.
SPLIT_BYTES = 16 << 20

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def read_in_splits(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with at most about ``SPLIT_BYTES`` per task, or one row group if that is larger.

    Spark computes splits at execution time, using the configuration of the session that opened the files. Large
    tables are therefore read through a separate session, leaving the caller's settings and other scans unaffected.
    """
    df = spark.read.schema(schema).parquet(location)
    num_splits = _input_file_bytes(df) // SPLIT_BYTES + 1
    if num_splits <= int(
        spark.conf.get(_MIN_PARTITION_NUM_KEY, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    reader_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(name, value)
    reader_session.conf.set(_MIN_PARTITION_NUM_KEY, num_splits)
    # The empty side of the union is optimised away, but binds the result to the caller's session.
    return df.limit(0).union(reader_session.read.schema(schema).parquet(location))


def repartition_if_large(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into partitions of about half a split if the input files exceed ``SPLIT_BYTES``.

    A scan cannot split a row group, which may hold millions of rows. This bounds sort size regardless of file layout.
    """
    input_bytes = 0 if df.isStreaming else _input_file_bytes(df)
    if input_bytes <= SPLIT_BYTES:
        return df
    return df.repartition(
        max(
            2 * input_bytes // SPLIT_BYTES,
            df.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def _input_file_bytes(df: DataFrame) -> int:
    """Return the total size of the input files. Spark's size estimate for the DataFrame itself can be far off."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        int(str(node.stats().sizeInBytes()))
        for node in leaf_nodes
        if node.nodeName() == "LogicalRelation"
    )
