"""Tests for language identification: parity with a reference Kneser-Ney model, accuracy, and rejection."""

from __future__ import annotations

import math
import random
import sys
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest

from launchcurve.errors import JobError
from launchcurve.llm import language_id, queries
from launchcurve.llm.language_id import fit_languages, identify_languages
from tests.compare import assert_same_rows
from tests.llm import corpus

# Syllables for each synthetic test language.
SYLLABLES = {
    "ka": "ka ki ta to na mi",
    "lö": "lö rü sch en ta",
    "жи": "жи ша ро да не",
    "unknown": "qu ix pf yz ka",
}


def random_language_text(lang: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


TRAINING_ROWS = [
    (seed, random_language_text(lang, seed), lang)
    for lang in ("ka", "lö", "жи")
    for seed in range(250)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_languages(
        corpus.make_documents_df(
            spark,
            [
                *TRAINING_ROWS,
                *corpus.EDGE_CASE_ROWS,
                (1, "123", "digits"),
                (2, None, "ka"),
            ],
        )
    )


def grams_of(text: str) -> list[str]:
    padded = f"   {text} "
    return [padded[end - 4 : end] for end in range(4, len(padded) + 1)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    count_of_counts = Counter(counts.values())
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_cross_entropies_match_reference_kneser_ney_across_windows(
    identifier, monkeypatch
):
    monkeypatch.setattr(language_id, "WINDOW_CHARS", 7)
    texts = {"kata lörü": " KATA, 12 LÖrü!", "жиша q": "жиша\nq", "to": "to"}
    entropies, _ = identifier.languages.cross_entropies(pa.array(texts.values()))
    assert list(identifier.languages.models) == ["ka", "lö", "жи"]
    for column, lang in enumerate(identifier.languages.models):
        counts = Counter(
            ngram
            for _, text, row_lang in TRAINING_ROWS
            if row_lang == lang
            for ngram in grams_of(text)
        )
        bits = [
            [
                -math.log2(reference_probability(counts, ngram))
                for ngram in grams_of(text)
            ]
            for text in texts
        ]
        assert entropies[:, column] == pytest.approx(
            [sum(text_bits) / len(text_bits) for text_bits in bits]
        )


def test_predictions_match_unpruned_reference_models(spark, identifier):
    langs = ["ka", "lö", "жи"]
    counts = {
        lang: Counter(
            ngram
            for row in TRAINING_ROWS
            if row[2] == lang
            for ngram in grams_of(row[1])
        )
        for lang in langs
    }
    assert all(
        len(identifier.languages.models[lang].levels[-1][0]) == len(counts[lang])
        for lang in langs
    )
    texts = [
        f"{random_language_text(lang_a, 1, 2)} {random_language_text(lang_b, 2, 2)}"
        for lang_a in SYLLABLES
        for lang_b in SYLLABLES
    ]
    expected = []
    for doc_id, ngrams in enumerate(map(grams_of, texts)):
        bits = {
            lang: -sum(
                math.log2(reference_probability(counts[lang], ngram))
                for ngram in ngrams
            )
            for lang in langs
        }
        expected.append(
            (doc_id, min(bits, key=bits.get), min(bits.values()) / len(ngrams))
        )
    result_df = identify_languages(
        corpus.make_documents_df(spark, enumerate(texts)), identifier
    )
    assert_same_rows(result_df.select("doc_id", "language", "cross_entropy"), expected)


def test_models_over_broadcast_limit_raise_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(language_id, "BROADCAST_BYTES", 100)
    with pytest.raises(JobError, match="too large"):
        fit_languages(corpus.make_documents_df(spark, TRAINING_ROWS[:5]))


def test_identifies_known_languages_and_rejects_unknown_language(spark, identifier):
    langs = [lang for lang in SYLLABLES for _ in range(50)]
    docs_df = corpus.make_documents_df(
        spark,
        [
            (doc_id, random_language_text(lang, 1000 + doc_id, 5 + doc_id % 50))
            for doc_id, lang in enumerate(langs)
        ],
    )
    result_pdf = identify_languages(docs_df, identifier).orderBy("doc_id").toPandas()
    assert list(result_pdf.language[:150]) == langs[:150]
    assert result_pdf.confidence[:150].mean() > 0.9
    assert result_pdf.rejected[:150].mean() < 0.06 and result_pdf.rejected[150:].all()


def test_scores_full_text_and_marks_texts_without_letters_undetermined(
    spark, identifier
):
    mixed_language_text = (
        random_language_text("ka", 0, 3000) + " " + random_language_text("жи", 0, 9000)
    )
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (1, mixed_language_text),
        (2, "\N{COMBINING ACUTE ACCENT}"),
    ]
    predictions = identify_languages(
        corpus.make_documents_df(spark, rows), identifier
    ).collect()
    assert_same_rows([(row.doc_id,) for row in predictions], [row[:1] for row in rows])
    assert {
        row.doc_id
        for row in predictions
        if (row.language, row.confidence) == ("und", 0)
    } == {2, 9001, 9002, 9003, 9004}
    assert [row.language for row in predictions if row.doc_id == 1] == ["жи"]
    assert all(0 <= row.confidence <= 1 for row in predictions)


def test_empty_training_set_and_tied_languages(spark):
    empty_df = corpus.make_documents_df(spark, [])
    single_doc_df = corpus.make_documents_df(spark, [(1, "kata")])
    untrained_identifier = fit_languages(empty_df)
    assert_same_rows(
        identify_languages(single_doc_df, untrained_identifier),
        [(1, "und", 0.0, None, True)],
    )
    assert identify_languages(empty_df, untrained_identifier).isEmpty()
    tied_identifier = fit_languages(
        corpus.make_documents_df(spark, [(1, "kata", "b"), (2, "kata", "a")])
    )
    assert_same_rows(
        identify_languages(single_doc_df, tied_identifier).drop("cross_entropy"),
        [(1, "a", 0.5, True)],
    )


def test_query_is_accurate_on_held_out_documents(spark, small_dir):
    result_pdf = queries.document_languages(spark, small_dir).toPandas()
    held_out_pdf = result_pdf[result_pdf.held_out].merge(
        pd.read_parquet(f"{small_dir}/documents.parquet")
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98


def test_fits_language_with_only_duplicate_texts(spark):
    rows = [(doc_id, "abc cab bca", "copied") for doc_id in range(3000)] + [
        (3000, "xyz zyx yzx", "single")
    ]
    identifier = fit_languages(
        corpus.make_documents_df(spark, rows), examples_per_language=2
    )
    assert list(identifier.languages.models) == ["copied", "single"]


def test_identifies_low_resource_language_despite_class_imbalance(spark):
    rows = [
        (1, "the quick brown fox jumps over lazy dogs " * 50, "wordy"),
        (2, "가나다 가나다", "terse"),
    ]
    docs_df = corpus.make_documents_df(spark, rows)
    result_df = identify_languages(docs_df, fit_languages(docs_df))
    assert dict(result_df.select("doc_id", "language").collect()) == {
        1: "wordy",
        2: "terse",
    }
