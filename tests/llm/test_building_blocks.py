"""Tests for tokenization, array packing, running totals and connected components."""

from __future__ import annotations

import itertools
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from launchcurve.errors import JobError
from launchcurve.llm import components, exchange, frames, text
from tests.llm import corpus

REFERENCE_TOKEN_PATTERNS = {
    text.NON_WHITESPACE: r"[^\x20\x09-\x0D]+",
    text.ALPHANUMERIC: r"[0-9A-Za-z\x80-\U0010FFFF]+",
    text.WITH_PUNCTUATION: r"[0-9A-Za-z\x80-\U0010FFFF]+|[^0-9A-Za-z\x80-\U0010FFFF\x20\x09-\x0D]+",
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aaaaaaaabZ0 \n\x00\x1c.é🎬", max_size=40)),
    st.sampled_from(list(REFERENCE_TOKEN_PATTERNS)),
)
def test_tokenization_matches_regex_without_hash_collisions(texts, rule):
    words = text.Words(pa.array(["skipped", *texts])[1:], rule)
    expected = [re.findall(REFERENCE_TOKEN_PATTERNS[rule], doc) for doc in texts]
    all_tokens = list(itertools.chain(*expected))
    assert words.counts.tolist() == [len(doc_tokens) for doc_tokens in expected]
    assert words.strings().to_pylist() == all_tokens
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(all_tokens)) == len(set(zip(all_tokens, hashes)))


def test_chunks_are_size_bounded_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(text, "CHUNK_BYTES", 5)
    chunks = text.chunks(
        [pa.record_batch({"text": ["ab", "cd", "", "efghijklm", "n", "opqrs"]})]
    )
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        ["ab", "cd", ""],
        ["efghijklm"],
        ["n"],
        ["opqrs"],
    ]


def test_invalid_utf8_is_replaced_before_reaching_python(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupted_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        corrupted_df.select(text.sanitized_text()).first().text
        == "a\N{REPLACEMENT CHARACTER}b"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_pack_unpack_round_trip(arrays):
    arrays += [sorted(array) for array in arrays]
    assert [
        array.tolist() for array in exchange.unpack(exchange.pack(arrays))
    ] == arrays


def test_skewed_bucket_is_split_across_partitions(spark):
    loads_df = spark.createDataFrame(
        [(0, 10), (1, 8 * exchange.BUCKET_ENTRIES), (2, 0)], "part int, load long"
    )
    partition_ids = exchange.BucketRouter(loads_df, 3).parts(
        np.repeat([0, 1, 2], 1000), np.arange(3000)
    )
    assert set(partition_ids[:1000]) == {0} and set(partition_ids[2000:]) == {6}
    assert np.bincount(partition_ids)[1:6].max() < 260


def test_running_totals_span_partitions_and_reset_per_group(spark, settings):
    df = spark.range(300).selectExpr("id", "IF(id % 3 = 0, NULL, 'hot') AS source")
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with frames.scratch_tables(spark, "totals") as store:
            actual = frames.with_running_total(
                df, "total", F.col("id"), ["id"], store, ["source"]
            ).collect()
    assert len(actual) == 300
    assert all(
        row.total
        == sum(n for n in range(row.id + 1) if bool(n % 3) == bool(row.source))
        for row in actual
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("totals-*"))


def test_labelled_sample_has_requested_size(spark):
    docs_df = corpus.make_documents_df(
        spark, [(doc_id, "text") for doc_id in range(500)]
    )
    labels_df = spark.range(500).selectExpr(
        "id AS doc_id", "nullif(id % 3, 2) AS label"
    )
    sample = frames.sample_labelled(docs_df, labels_df, 50).collect()
    assert len(sample) == 50 and {row.label for row in sample} == {0, 1}


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 100)
    with pytest.raises(JobError, match="too large"):
        frames.share(spark, np.zeros(100))


@pytest.mark.parametrize("partitions", [1, 40])
def test_connected_components_of_chain_star_and_pair(spark, partitions):
    chain = random.Random(1).sample(range(12), 12)
    edges = [
        *itertools.pairwise(chain),
        *[(120, leaf) for leaf in range(100, 120)],
        (200, 201),
        (200, 201),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], components.EDGE_SCHEMA
    )
    with frames.scratch_tables(spark, "components") as store:
        actual = sorted(
            map(
                tuple,
                components.connected_components(
                    edges_df.repartition(partitions), store
                ).collect(),
            )
        )
    assert actual == [
        (node, node // 100 * 100) for node in [*range(1, 12), *range(101, 121), 201]
    ]
