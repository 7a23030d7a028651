"""Line-level deduplication by aligning overlapping documents with patience diff."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from launchcurve.llm.arrays import (
    sizes_to_offsets,
    chain,
    flatten_list_array,
    mix_hash,
    group_indices,
    to_list_array,
)
from launchcurve.llm.frames import (
    document_key,
    with_document_key,
    scratch_tables,
    checkpoint_result,
)
from launchcurve.llm.patience import LineIndex, common_blocks
from launchcurve.operators.grouped import join_group_summary

# A document's shorter candidates are aligned with it in slices of about this many lines. Does not affect results.
SLICE_LINES = 8192

_WHITESPACE = " \t\x0b\x0c\r"
_REMOVED_LINES_SCHEMA = pa.schema(
    {
        "key": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "lost": pa.list_(pa.int32()),
    }
)


def compute_line_edits(docs: DataFrame, min_block_chars: int = 20) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, the zero-based ``removed_lines`` and the remaining ``text`` for each input row.

    Texts are split on line feeds, and lines are trimmed and compared by 64-bit hash. A line of at least
    ``min_block_chars`` characters is unlikely to match by chance and serves as a blocking key. Shorter lines
    contribute only through the shortest surrounding spans that reach that length. For each blocking key, a
    document is paired with the lowest ``doc_id`` that has the key. The number of candidate pairs is therefore
    linear in the number of lines, however many documents share a line.

    Only the alignment determines which lines are removed. Each pair is aligned in full with patience diff,
    and aligned blocks of at least ``min_block_chars`` characters are removed from the later document. At
    least one occurrence of every line remains in the corpus.

    Null texts stay null and have no lines; empty texts stay empty. Very long texts are not truncated: the
    cost of a pair depends mainly on its shorter document. Blank lines are removed only inside or after a
    removed block. Rows with a null id are unchanged. Rows with the same id are never deduplicated against each
    other, and duplicate rows get the same result. Other columns may have any name. Empty input returns no rows.
    """
    annotated = _with_removed_lines(docs.select("doc_id", "text"), min_block_chars)
    return annotated.select(
        "document.doc_id",
        F.coalesce(F.array_size(F.split("document.text", "\n")), F.lit(0)).alias(
            "n_lines"
        ),
        F.coalesce("removed", F.array()).alias("removed_lines"),
        _remaining_text().alias("text"),
    )


def drop_repeated_lines(docs: DataFrame, min_block_chars: int = 20) -> DataFrame:
    """Remove duplicate lines as in ``compute_line_edits`` and drop documents that become blank as a result."""
    edited = _with_removed_lines(docs, min_block_chars).select(
        "removed",
        F.col("document").withField("text", _remaining_text()).alias("document"),
    )
    return edited.where(
        F.col("removed").isNull() | F.col("document.text").rlike(r"\S")
    ).select("document.*")


def find_originals(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` of the corpus rows that match an edited document's id and have all its lines."""
    hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    edited = docs.select(
        F.col("doc_id").alias("cut_id"), hashes.alias("cut_lines")
    ).hint("shuffle_hash")
    is_original = (F.col("doc_id") == F.col("cut_id")) & (
        F.array_size(F.array_except("cut_lines", hashes)) == 0
    )
    return corpus.select("doc_id", "text").join(edited, is_original, "left_semi")


def _blocking_hashes(
    lines: pa.Array, lengths: pa.Array, min_block_chars: int
) -> pa.Array:
    """Return each document's blocking keys.

    The keys are hashes of lines with at least ``min_block_chars`` characters, and of the shortest spans that
    reach that length and start or end at a shorter line. Every line of a long enough block is covered by
    such a span within the block.
    """
    (hashes, counts), (sizes, _) = flatten_list_array(lines), flatten_list_array(
        lengths
    )
    (doc_idx, _), offsets, nonblank = (
        group_indices(counts),
        sizes_to_offsets(sizes),
        np.flatnonzero(sizes),
    )
    starts = np.concatenate(
        [
            nonblank,
            np.searchsorted(offsets, offsets[nonblank + 1] - min_block_chars, "right")
            - 1,
        ]
    )
    ends = np.concatenate(
        [np.searchsorted(offsets, offsets[nonblank] + min_block_chars) - 1, nonblank]
    )
    valid = (
        (starts >= 0)
        & (ends < len(sizes))
        & (doc_idx.take(starts, mode="clip") == doc_idx.take(ends, mode="clip"))
    )
    packed_spans = np.unique(starts[valid] << 32 | ends[valid])
    starts = packed_spans >> 32
    ends = packed_spans & 0xFFFFFFFF
    span_hashes = mix_hash(hashes[starts])
    active = np.arange(len(starts))
    for step in range(1, (ends - starts).max(initial=0) + 1):
        active = active[starts[active] + step <= ends[active]]
        span_hashes[active] = chain(
            span_hashes[active], hashes[starts[active] + step].view(np.uint64)
        )
    return to_list_array(
        span_hashes.view(np.int64), np.bincount(doc_idx[starts], minlength=len(counts))
    )


def _with_removed_lines(docs: DataFrame, min_block_chars: int) -> DataFrame:
    """Return each row as a ``document`` struct, with the line numbers to remove in ``removed`` (null if none)."""
    if min_block_chars < 1:
        raise ValueError("a block has at least one character")
    with scratch_tables(docs.sparkSession, "line-dedup") as store:
        hashed = store(_hash_lines(docs))
        candidates = _group_candidates(
            store(_candidate_pairs(hashed, min_block_chars)), hashed
        )
        removals = candidates.mapInArrow(
            partial(_align, min_block_chars=min_block_chars),
            from_arrow_schema(_REMOVED_LINES_SCHEMA),
        )
        exploded = removals.select("key", F.explode("lost").alias("place"))
        removed = checkpoint_result(
            exploded.groupBy("key").agg(
                F.sort_array(F.collect_set("place")).alias("removed")
            )
        )
    return with_document_key(docs).join(removed.hint("shuffle_hash"), "key", "left")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Compute the hash and length of each trimmed line in each distinct document."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    return (
        docs.select("doc_id", "text")
        .dropna()
        .select(document_key(), trimmed.alias("trimmed"))
        .select(
            "key",
            F.transform("trimmed", lambda line: F.xxhash64(line)).alias("lines"),
            F.transform("trimmed", lambda line: F.length(line)).alias("lengths"),
        )
        .dropDuplicates(["key"])
    )


def _candidate_pairs(hashed: DataFrame, min_block_chars: int) -> DataFrame:
    """Return the document pairs to align, with the longer document as ``host`` and the other as ``guest``."""

    @F.arrow_udf("array<long>")
    def blocking_keys(lines: pa.Array, lengths: pa.Array) -> pa.Array:
        return _blocking_hashes(lines, lengths, min_block_chars)

    blocking_key = F.explode_outer(
        F.array_distinct(blocking_keys("lines", "lengths"))
    ).alias("rare")
    keyed = hashed.select(
        F.expr("struct(key, size(lines) AS size) AS own"), blocking_key
    ).dropna()
    earliest = (
        keyed.groupBy("rare")
        .agg(F.min("own").alias("first"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    pairs = join_group_summary(keyed, earliest, ["rare"]).where(
        "first.key.doc_id < own.key.doc_id"
    )
    pair_exprs = (
        "IF(own.size > first.size, own, first).key AS host",
        "IF(own.size > first.size, first, own) AS guest",
    )
    return pairs.selectExpr(*pair_exprs).distinct()


def _group_candidates(pairs: DataFrame, hashed: DataFrame) -> DataFrame:
    """Group pairs into one row per ``host`` and slice of ``guests`` to avoid copying a long document for every pair."""
    slice_counts = pairs.groupBy("host").agg(
        F.ceil(F.sum("guest.size") / SLICE_LINES).alias("slices")
    )
    sliced = join_group_summary(pairs, slice_counts, ["host"]).selectExpr(
        "host", "guest.key", "pmod(hash(guest), slices) AS slice"
    )
    guests = (
        sliced.join(hashed, "key")
        .groupBy("host", "slice")
        .agg(F.collect_list(F.struct(*hashed.columns)))
    )
    hosts = hashed.select(F.col("key").alias("host"), F.struct("*").alias("whole"))
    return join_group_summary(
        guests.toDF("host", "slice", "guests"), hosts, ["host"]
    ).selectExpr("whole AS host", "guests")


def _align(
    batches: Iterable[pa.RecordBatch], min_block_chars: int
) -> Iterator[pa.RecordBatch]:
    def build_index(document: pa.StructScalar) -> tuple[dict, LineIndex]:
        hashes, lengths = (
            document[name].values.to_numpy().tolist() for name in ("lines", "lengths")
        )
        return document["key"].as_py(), LineIndex(hashes, lengths)

    for batch in batches:
        removals = []
        for host, guests in zip(map(build_index, batch["host"]), batch["guests"]):
            for guest in map(build_index, guests):
                (_, earlier), (key, later) = sorted(
                    [host, guest], key=lambda document: document[0]["doc_id"]
                )
                removals.append(
                    {
                        "key": key,
                        "lost": list(common_blocks(earlier, later, min_block_chars)),
                    }
                )
        yield pa.RecordBatch.from_pylist(removals, _REMOVED_LINES_SCHEMA)


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Wrap the split in a single-element array so it is evaluated once rather than once per remaining line.
    edited = F.transform(F.array(F.split("document.text", "\n")), join_remaining_lines)[
        0
    ]
    return F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(edited)
