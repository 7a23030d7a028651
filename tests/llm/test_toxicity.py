"""Tests for toxicity scoring: maximal segment search against a brute-force reference, and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from launchcurve.llm import queries
from launchcurve.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from tests.compare import assert_same_rows
from tests.llm import corpus

# Synthetic insults used as toxic terms in these tests.
INSULTS = ("grobnik", "snärf", "blorp", "zindle")
LABEL_SCHEMA = "doc_id long, label int"


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = corpus.random_text(seed, 60, 300).split()
    for _ in range(3):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        *map(insulting, range(60)),
        *[f"harmless bystanders {insulting(0)} watch quietly"] * 40,
    ]
    texts = [
        *toxic_texts,
        *[corpus.random_text(seed, 60, 300) for seed in range(100, 500)],
    ]
    labels = [
        *[(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        (9001, 0),
        (9002, None),
        (None, 1),
        (7777, 1),
    ]
    docs_df = corpus.make_documents_df(
        spark, [*enumerate(texts), *corpus.EDGE_CASE_ROWS]
    )
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def reference_max_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the shortest maximum-sum segment, then recurse on the ranges to its left and right."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_max_segments(scores, start, a),
        (a, b - 1, total),
        *reference_max_segments(scores, b, end),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, -2, 1, 2, 3, 7]), max_size=40))
def test_maximal_segments_match_reference(scores):
    positions = np.flatnonzero(np.array(scores) > 0)
    assert maximal_segments(
        positions, np.array(scores)[positions], -2
    ) == reference_max_segments(scores, 0, len(scores))


def test_passages_match_reference_lexicon_and_brute_force_search(spark):
    toxic_docs = [insulting(seed).split() for seed in range(60)]
    clean_docs = [corpus.random_text(seed, 60, 300).split() for seed in range(400)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 60)) for doc_id in range(460)], LABEL_SCHEMA
    )
    fitted_model = fit_toxicity(
        corpus.make_documents_df(
            spark, enumerate(map(" ".join, toxic_docs + clean_docs))
        ),
        labels_df,
    )

    # No two of these words share a stem, so stem features only double the totals.
    toxic_counts = Counter(
        trigram[1]
        for trigram in {
            trigram
            for text in toxic_docs
            for trigram in zip([None, *text], text, [*text[1:], None])
        }
    )
    clean_counts = Counter(word for text in clean_docs for word in text)
    toxic_rate = (2 * toxic_counts.total() + 1) / (
        2 * toxic_counts.total() + 2 * clean_counts.total() + 2
    )
    log_odds = {
        word: math.log(
            (n / toxic_rate + 2) / (clean_counts[word] / (1 - toxic_rate) + 2)
        )
        for word, n in toxic_counts.items()
    }
    lexicon = {word: score for word, score in log_odds.items() if score >= 2}
    default_score = math.log(
        1 - 2 * sum(map(toxic_counts.get, lexicon)) / (2 * toxic_counts.total() + 1)
    )

    texts = [
        f"{insulting(seed)} {corpus.random_text(seed, seed % 5 * 30, 300)} {insulting(-seed)}".split()
        for seed in range(700, 710)
    ]
    for row in score_toxicity(
        corpus.make_documents_df(spark, enumerate(map(" ".join, texts))), fitted_model
    ).collect():
        scores = [lexicon.get(word, default_score) for word in texts[row.doc_id]]
        segment_scores = [
            total for _, _, total in reference_max_segments(scores, 0, len(scores))
        ]
        e_values = [
            fitted_model.chance.segments_per_word * len(scores) / math.exp(total - 2)
            for total in segment_scores
        ]
        significant_scores = [
            total
            for total, e_value in zip(segment_scores, e_values)
            if 1 - math.exp(-e_value) <= 0.05
        ]
        assert [passage.log_odds for passage in row.passages] == pytest.approx(
            significant_scores
        )
        evidence = math.log(1 + sum(max(-math.log(e_value), 0) for e_value in e_values))
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-fitted_model.intercept - fitted_model.slope * evidence))
        )


def test_classifies_unseen_texts_without_bias_from_duplicate_training_texts(
    spark, model
):
    clean_rows = [
        (doc_id, corpus.random_text(doc_id, 60, 300)) for doc_id in range(1000, 1050)
    ] + [(1, "harmless bystanders watch quietly")]
    docs_df = corpus.make_documents_df(
        spark,
        [
            *clean_rows,
            *[(doc_id, insulting(doc_id)) for doc_id in range(2000, 2050)],
            *corpus.EDGE_CASE_ROWS,
        ],
    )
    assert_same_rows(
        drop_toxic(docs_df, model),
        corpus.make_documents_df(spark, [*clean_rows, *corpus.EDGE_CASE_ROWS]),
    )


def test_returns_offsets_of_every_toxic_passage_in_long_text(spark, model):
    first = "GROBNIK, w1 snärf blorp"
    second = "zindle SNÄRF w2 blorp"
    filler = f" é {corpus.random_text(3, 20_000, 300)} "
    text = filler + first + filler + second
    (result,) = score_toxicity(
        corpus.make_documents_df(spark, [(1, text)]), model
    ).collect()
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        first,
        second,
    ]
    assert result.score > 0.5


def test_edge_case_rows_and_empty_inputs(spark, model):
    docs_df = corpus.make_documents_df(spark, corpus.EDGE_CASE_ROWS)
    min_score = score_toxicity(docs_df, model).first().score
    assert 0 < min_score < 0.05
    assert_same_rows(
        score_toxicity(docs_df, model),
        [(doc_id, min_score, []) for doc_id, _ in corpus.EDGE_CASE_ROWS],
    )
    assert score_toxicity(corpus.make_documents_df(spark, []), model).isEmpty()
    untrained_model = fit_toxicity(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert {
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    } == {0.0}


def test_query_is_accurate_on_held_out_labels(spark, small_dir):
    result_pdf = (
        queries.toxicity_scores(spark, small_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{small_dir}/labels.parquet"))
    )
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert result_pdf.score.between(0, 1).all()
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.6
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.03


def test_matches_unseen_inflections_of_insults_by_stem(spark, model):
    inflected_text = f"{corpus.random_text(4, 30, 300)} grobniks w1 zindled grobnikish {corpus.random_text(5, 30, 300)}"
    (result,) = score_toxicity(
        corpus.make_documents_df(spark, [(1, inflected_text)]), model
    ).collect()
    assert [
        inflected_text[passage.start : passage.end] for passage in result.passages
    ] == ["grobniks w1 zindled grobnikish"]
    assert result.score > 0.5
