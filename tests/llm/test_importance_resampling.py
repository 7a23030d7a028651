"""Tests for importance resampling: hand-computed weights, sampling distribution and held-out accuracy."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from launchcurve.llm import queries
from launchcurve.llm.frames import uniform
from launchcurve.llm.importance_resampling import (
    fit_importance,
    resample,
    filter_selected,
)
from tests.compare import assert_same_rows
from tests.llm import corpus


def test_resampling_matches_target_distribution(spark):
    raw_df = corpus.make_documents_df(
        spark, [(n, "tails" if n % 10 else "Heads") for n in range(20_000)]
    )
    target_df = corpus.make_documents_df(
        spark, [(n, "tails" if n % 2 else "heads") for n in range(2000)]
    )
    result_pdf = resample(
        raw_df,
        fit_importance(raw_df, target_df, bucket_bits=6, prior=0.01),
        keep_share=0.02,
    ).toPandas()
    is_heads = result_pdf.doc_id % 10 == 0
    assert result_pdf.log_weight[is_heads].unique() == pytest.approx(
        [math.log(0.5 / 0.1)], abs=0.01
    )
    assert result_pdf.log_weight[~is_heads].unique() == pytest.approx(
        [math.log(0.5 / 0.9)], abs=0.01
    )
    assert sorted(result_pdf["rank"]) == list(range(1, 20_001))
    assert list(result_pdf.selected) == list(result_pdf["rank"] <= 400)
    assert is_heads[result_pdf.selected].mean() == pytest.approx(0.49, abs=0.07)


def test_edge_case_rows_are_weighted_without_truncation_and_empty_rows_are_never_selected(
    spark,
):
    docs_df = corpus.make_documents_df(spark, corpus.EDGE_CASE_ROWS)
    result_df = resample(docs_df, np.full(16, 0.01), keep_share=1.0)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert (rows_by_id[9004].n_features, rows_by_id[9004].log_weight) == (
        5,
        pytest.approx(0.05),
    )
    assert (rows_by_id[2**62].n_features, rows_by_id[2**62].log_weight) == (
        59_999,
        pytest.approx(599.99),
    )
    assert [(rows_by_id[n].rank, rows_by_id[n].score) for n in (9001, 9002, 9003)] == [
        (9, 0),
        (10, 0),
        (11, 0),
    ]
    assert_same_rows(
        filter_selected(docs_df, result_df),
        corpus.make_documents_df(spark, corpus.EDGE_CASE_ROWS[3:]),
    )
    assert_same_rows(
        resample(docs_df.repartition(3), np.full(16, 0.01), keep_share=1.0), result_df
    )


def test_weights_and_sample_match_reference_ngram_models(spark):
    def extract_ngrams(text: str) -> list:
        return [*text.split(), *itertools.pairwise(text.split())]

    texts = [corpus.random_text(n, 1 + 9 * n, 4 + n % 3) for n in range(60)]
    num_buckets = 1 << 16
    raw_counts, target_counts = (
        Counter(ngram for text in subset for ngram in extract_ngrams(text))
        for subset in (texts, texts[::3])
    )

    def log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        prior = 0.01 * num_buckets
        return math.log(
            (target_counts[ngram] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    docs_df = corpus.make_documents_df(spark, enumerate(texts))
    result_df = resample(
        docs_df,
        fit_importance(docs_df, docs_df.where("doc_id % 3 = 0"), prior=0.01),
        keep_share=0.25,
    )
    log_weights = [sum(map(log_ratio, extract_ngrams(text))) for text in texts]
    noise = dict(result_df.select("doc_id", uniform(F.col("key"), F.lit(0))).collect())
    ranked_ids = sorted(
        noise, key=lambda n: math.log(-math.log(noise[n])) - log_weights[n]
    )
    expected = [
        (n, log_weights[n], rank, rank <= 15) for rank, n in enumerate(ranked_ids, 1)
    ]
    assert_same_rows(
        result_df.select("doc_id", "log_weight", "rank", "selected"), expected
    )


def test_empty_tables(spark):
    empty_df = corpus.make_documents_df(spark, [])
    log_ratios = fit_importance(
        corpus.make_documents_df(spark, corpus.EDGE_CASE_ROWS), empty_df
    )
    assert np.abs(log_ratios).max() < 1e-12
    assert resample(empty_df, log_ratios).isEmpty()


def test_query_weights_high_quality_held_out_documents_higher(spark, small_dir):
    result_pdf = queries.quality_sample(spark, small_dir).toPandas()
    held_out_pdf = result_pdf[result_pdf.held_out].merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    positive_weights, negative_weights = (
        held_out_pdf.log_weight[held_out_pdf.quality == label].to_numpy()
        for label in (1, 0)
    )
    assert result_pdf.selected.sum() == len(result_pdf) // 2
    assert (positive_weights[:, None] > negative_weights).mean() > 0.9
