"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from launchcurve.llm import exchange, near_dedup, queries, text, weighted_minhash
from launchcurve.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tests.compare import assert_same_rows
from tests.llm import corpus


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    def count_shingles(doc_text: str) -> Counter:
        words = corpus.alphanumeric_tokens(doc_text.lower())
        return Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )

    counts = {doc_text or "": count_shingles(doc_text or "") for _, doc_text in rows}
    doc_freqs = Counter(itertools.chain(*counts.values()))
    num_texts = len(counts)
    idf = {
        shingle: 1 + math.log(1.1 * num_texts / (doc_freq + 0.1 * num_texts))
        for shingle, doc_freq in doc_freqs.items()
    }
    total_weights = {
        doc_text: sum(n * idf[shingle] for shingle, n in shingle_counts.items())
        for doc_text, shingle_counts in counts.items()
    }
    clusters = {doc_text: {doc_text} for doc_text in counts}
    for a, b in itertools.combinations(counts, 2):
        intersection = sum(
            min(counts[a][s], counts[b][s]) * idf[s]
            for s in counts[a].keys() & counts[b].keys()
        )
        if (
            intersection
            and intersection / (total_weights[a] + total_weights[b] - intersection)
            >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    member_ids = [
        [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[doc_text or ""]
        ]
        for _, doc_text in rows
    ]
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for (doc_id, _), ids in zip(rows, member_ids)
    ]


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    sampler = weighted_minhash.WeightedMinHashSampler(1000, seed=0)
    left = rng.uniform(0.2, 9, 700)
    right = left * rng.uniform(0.3, 1.7, 700)
    matches = sampler.signature(np.arange(700), left) == sampler.signature(
        np.arange(700)[::-1], right[::-1]
    )
    assert matches.mean() == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.045
    )


def test_clusters_match_brute_force_with_hot_shingles_and_split_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "SLICE_TEXTS", 8)
    monkeypatch.setattr(weighted_minhash, "COMPARED_TOGETHER", 50)
    monkeypatch.setattr(text, "CHUNK_BYTES", 5000)
    monkeypatch.setattr(exchange, "FEWEST_BUCKETS", 3)
    monkeypatch.setattr(exchange, "FAN_OUT", 2)
    monkeypatch.setattr(exchange, "BUCKET_ENTRIES", 20_000)
    base_text = corpus.random_text(0, 150)
    main_cluster = [
        corpus.apply_random_edits(base_text, seed, seed % 3) for seed in range(60)
    ]
    # Outliers share LSH buckets with the main cluster but are too dissimilar to join it; each has its own near-duplicate.
    outliers = [
        corpus.apply_random_edits(base_text, seed, 5) for seed in range(100, 120)
    ]
    outlier_duplicates = [
        corpus.apply_random_edits(outlier, seed, 1)
        for seed, outlier in enumerate(outliers, 200)
    ]
    edit_chain = itertools.accumulate(
        range(300, 312),
        lambda previous, seed: corpus.apply_random_edits(previous, seed, 2),
        initial=base_text[::-1],
    )
    boilerplate_texts = [
        f"one banner that every page of the site has {corpus.random_text(seed, 30)}"
        for seed in range(400, 440)
    ]
    edge_case_texts = [
        "Hello, World",
        "hello world!",
        "hello there",
        "",
        None,
        "??",
        "!!",
        "la " * 100,
        "la " * 90,
        "la " * 30,
    ]
    rows = list(
        enumerate(
            [
                *main_cluster,
                *outliers,
                *outlier_duplicates,
                *edit_chain,
                *boilerplate_texts,
                *edge_case_texts,
            ]
        )
    )

    expected = brute_force_clusters(rows)
    assert sum(size == 2 for _, _, size, _ in expected[60:100]) > 20
    assert_same_rows(
        near_duplicate_classes(corpus.make_documents_df(spark, rows)).drop("key"),
        expected,
    )


def test_keeps_one_row_per_cluster_regardless_of_id(spark):
    shared_prefix_text = corpus.EDGE_CASE_ROWS[-1][1][:100_000] + corpus.random_text(
        5, 12_000
    )
    extra_rows = [
        (2**62 + 1, corpus.apply_random_edits(corpus.EDGE_CASE_ROWS[-1][1], 0, 50)),
        (None, "?! ... 42"),
        (1, shared_prefix_text),
    ]
    expected = [
        row for row in dict.fromkeys(corpus.EDGE_CASE_ROWS) if row[0] != 9002
    ] + extra_rows[2:]
    assert_same_rows(
        drop_near_duplicates(
            corpus.make_documents_df(spark, corpus.EDGE_CASE_ROWS + extra_rows)
        ),
        corpus.make_documents_df(spark, expected),
    )


def test_query_matches_brute_force(spark, tiny_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    ]
    assert_same_rows(
        queries.near_duplicates(spark, tiny_dir), brute_force_clusters(rows)
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(corpus.make_documents_df(spark, [])).isEmpty()
