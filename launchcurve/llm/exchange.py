"""Compact shuffle for data with one entry per corpus word, at a few bytes per entry.

One Spark row per entry would be several times larger than the text itself. Instead, each task sends one
row per target partition (``part``), whose ``payload`` holds compressed integer arrays. With very many
partitions those rows would become tiny again, so entries are then shuffled in several hops, as in a radix sort.
"""

from __future__ import annotations

import itertools
import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.llm.arrays import sizes_to_offsets, mix_hash, find_runs

MESSAGE_SCHEMA = "part int, payload binary"
# Target number of entries per hash bucket, and the minimum bucket count that keeps a cluster busy.
BUCKET_ENTRIES = 2_000_000
FEWEST_BUCKETS = 64
# Maximum number of partitions that one task sends to.
FAN_OUT = 4096

# Array header: length, minimum value, bytes per entry, and whether the entries are delta-encoded.
_HEADER_FORMAT = "<IqB?"

Arrays = Sequence[np.ndarray]


def pack(arrays: Arrays) -> bytes:
    """Compress integer arrays. Sorted arrays are delta-encoded, and all arrays are split into byte planes."""
    segments = []
    for array in arrays:
        array = np.asarray(array, np.int64)
        min_value = array.min() if len(array) else 0
        is_sorted = bool((array[1:] >= array[:-1]).all())
        entries = (
            np.diff(array, prepend=min_value) if is_sorted else array - min_value
        ).view("<u8")
        width = (int(entries.max(initial=0)).bit_length() + 7) // 8
        planes = entries.view(np.uint8).reshape(-1, 8)[:, :width].T.copy()
        segments += [
            struct.pack(_HEADER_FORMAT, len(array), min_value, width, is_sorted),
            planes.tobytes(),
        ]
    return zstandard.compress(b"".join(segments), 1)


def unpack(payload: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(payload)
    offset = 0
    arrays = []
    while offset < len(data):
        length, min_value, width, is_sorted = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        entries = np.zeros(length, "<i8")
        for plane in range(width):
            entries.view(np.uint8)[plane::8] = np.frombuffer(
                data, np.uint8, length, offset
            )
            offset += length
        arrays.append((np.cumsum(entries) if is_sorted else entries) + min_value)
    return arrays


def bucket_count(num_entries: int) -> int:
    """Return the number of buckets for ``num_entries``. Small inputs get fewer buckets to limit task overhead."""
    return max(
        math.ceil(num_entries / BUCKET_ENTRIES),
        min(FEWEST_BUCKETS, 1 + 20 * num_entries // BUCKET_ENTRIES),
    )


class ShuffleWriter:
    """Routes entries to partitions by ID. Entries are equal-length integer columns, ideally sorted by the first.

    ``shrink`` optionally encodes a message's columns as smaller arrays, and ``expand`` decodes them.
    Receivers get the encoded form.
    """

    def __init__(
        self,
        num_partitions: int,
        shrink: Callable[..., Arrays] = lambda *columns: columns,
        expand: Callable[..., Arrays] = lambda *arrays: arrays,
    ):
        self.parts = num_partitions
        self.shrink = shrink
        self.expand = expand
        num_hops = max(math.ceil(math.log(num_partitions, FAN_OUT)), 1)
        # Number of target partitions that share one message at each hop.
        self.spans = [
            math.ceil(num_partitions ** (1 / num_hops)) ** hops_left
            for hops_left in reversed(range(num_hops))
        ]

    def send(
        self, partition_ids: np.ndarray, columns: Arrays, hop: int = 0
    ) -> pa.RecordBatch:
        """Build the messages that move each entry one hop towards its target partition."""
        span = self.spans[hop]
        groups = (partition_ids // span).astype(np.min_scalar_type(self.parts // span))
        order = np.argsort(groups, kind="stable")
        starts, sizes = find_runs(groups[order])
        columns, partition_ids = [column[order] for column in columns], partition_ids[
            order
        ]
        payloads = [
            pack(
                [
                    *self.shrink(*[column[run] for column in columns]),
                    *([partition_ids[run]] if span > 1 else []),
                ]
            )
            for run in map(slice, starts, starts + sizes)
        ]
        # Assign relays round-robin within each group, so a relay receives no more data than a target partition.
        base_ids = partition_ids[starts] // span * span
        receivers = base_ids + TaskContext.get().partitionId() % np.minimum(
            span, self.parts - base_ids
        )
        return pa.record_batch(
            {
                "part": receivers.astype(np.int32),
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    def relayed(self, messages: DataFrame) -> DataFrame:
        """Run all shuffle hops except the last, so each message holds entries for a single target partition."""
        for hop in range(1, len(self.spans)):
            messages = shuffle_messages(messages, self.parts).mapInArrow(
                self._relay(hop), MESSAGE_SCHEMA
            )
        return messages

    def _relay(
        self, hop: int
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def relay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, messages in read_messages(batches):
                for *columns, partition_ids in _batch_messages(
                    [*self.expand(*arrays), ids] for *arrays, ids in messages
                ):
                    order = np.argsort(columns[0])
                    yield self.send(
                        partition_ids[order], [column[order] for column in columns], hop
                    )

        return relay


def read_messages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Arrays]]]:
    """Group a task's consecutive messages by ``part``, yielding each ID with an iterator of unpacked payloads."""
    messages = (
        message
        for batch in batches
        for message in zip(batch["part"].to_pylist(), batch["payload"])
    )
    for partition_id, group in itertools.groupby(messages, lambda message: message[0]):
        yield partition_id, (unpack(payload.as_py()) for _, payload in group)


def shuffle_messages(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition messages so that each ``part`` is processed by its own task."""
    return messages.repartitionById(num_partitions, F.col("part"))


def reduce_messages(
    messages: Iterable[Arrays], reduce_fn: Callable[..., Arrays]
) -> Arrays:
    """Reduce the concatenated message columns batch by batch, so memory scales with the number of distinct keys."""
    acc = None
    for columns in _batch_messages(messages):
        acc = reduce_fn(
            *(columns if acc is None else map(np.concatenate, zip(acc, columns)))
        )
    return acc


def build_bucket_table(
    messages: DataFrame,
    num_buckets: int,
    num_columns: int,
    build_fn: Callable[[Iterator[Arrays]], tuple[Arrays, int]],
) -> DataFrame:
    """Return one row per bucket, with the arrays and expected lookup count that ``build_fn`` derives from its messages."""

    def build_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_id, bucket_messages in read_messages(batches):
            arrays, load = build_fn(bucket_messages)
            yield pa.record_batch(
                {
                    "part": np.int32([bucket_id]),
                    "payload": [pack(arrays)],
                    "load": [int(load)],
                }
            )

    empty_payload = F.lit(pack([[]] * num_columns))
    placeholders_df = messages.sparkSession.range(num_buckets, numPartitions=1).select(
        F.col("id").cast("int"), empty_payload
    )
    return shuffle_messages(messages.union(placeholders_df), num_buckets).mapInArrow(
        build_buckets, f"{MESSAGE_SCHEMA}, load long"
    )


class BucketRouter:
    """Routes lookups to a bucketed table. Buckets with a high ``load`` are replicated to mitigate skew."""

    def __init__(self, table: DataFrame, num_buckets: int, scale: float = 1.0):
        loads = table.select("part", "load").toArrow()
        self.copies = np.ones(num_buckets, np.int64)
        self.copies[loads["part"].to_numpy()] += (
            loads["load"].to_numpy() * scale / (2 * BUCKET_ENTRIES)
        ).astype(int)
        self.firsts = sizes_to_offsets(self.copies)
        self.count = int(self.firsts[-1])

    def parts(self, buckets: np.ndarray, requester_ids: np.ndarray) -> np.ndarray:
        """Return the partition that serves each lookup. Requester IDs act as a salt across a bucket's replicas."""
        partition_ids = self.firsts[buckets]
        skewed = np.flatnonzero(self.copies[buckets] > 1)
        partition_ids[skewed] += (
            mix_hash(requester_ids[skewed]).view(np.int64)
            % self.copies[buckets[skewed]]
        )
        return partition_ids

    def meet(self, table: DataFrame, requests: DataFrame) -> DataFrame:
        """Co-partition the table and the requests, sorting each partition's bucket ahead of its requests."""
        layout = pa.table(
            {
                "part": np.arange(len(self.copies)),
                "first": self.firsts[:-1],
                "copies": self.copies,
            }
        )
        replicas_df = table.join(
            table.sparkSession.createDataFrame(layout), "part", "left"
        ).select(
            F.explode(
                F.sequence("first", F.col("first") + F.col("copies") - 1).cast(
                    "array<int>"
                )
            ).alias("part"),
            "payload",
            F.lit(False).alias("is_request"),
        )
        combined_df = replicas_df.unionByName(
            requests.withColumn("is_request", F.lit(True))
        )
        return shuffle_messages(combined_df, self.count).sortWithinPartitions(
            "part", "is_request"
        )


def _batch_messages(messages: Iterable[Arrays]) -> Iterator[Arrays]:
    """Concatenate message columns into batches of about ``BUCKET_ENTRIES`` entries."""

    def flush() -> Arrays:
        columns = [np.concatenate(column) for column in zip(*buffer)]
        buffer.clear()
        return columns

    buffer, num_entries = [], 0
    for message in messages:
        buffer.append(message)
        num_entries += len(message[0])
        if num_entries > BUCKET_ENTRIES:
            num_entries = 0
            yield flush()
    if buffer:
        yield flush()
