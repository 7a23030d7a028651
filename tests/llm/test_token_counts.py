"""Tests for token counting: parity with the tokenizer libraries on full texts, and cache contents."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from launchcurve.errors import JobError
from launchcurve.llm import frames, queries, token_counts
from launchcurve.llm.token_counts import count_tokens, load_tokenizer
from tests.compare import assert_same_rows
from tests.llm import corpus

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0aΣé1.'s\N{COMBINING ACUTE ACCENT}가",
    "<|endoftext|>",
    "<|EndOfText|>",
    "the",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counter(name: str):
    if name.endswith(".model"):
        sp_processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        )
        return lambda text: len(sp_processor.encode(text or ""))
    hf_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(hf_tokenizer.encode(text or "", add_special_tokens=False))


def test_per_word_counting_matches_full_text_count():
    reference_count = reference_token_counter("word_bpe_49k.json")
    encoder = load_tokenizer(tokenizer_path("word_bpe_49k.json")).encoder()

    @settings(deadline=None, database=None, max_examples=200)
    @given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
    def assert_counts_match(texts):
        assert token_counts._count_by_word(pa.array(texts), encoder, {}).tolist() == [
            reference_count(text) for text in texts
        ]

    assert_counts_match()


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"):
        tokenizer, reference_count = load_tokenizer(
            tokenizer_path(name), name.startswith("word")
        ), reference_token_counter(name)
        expected = [
            (doc_id, len((text or "").encode()), reference_count(text), False)
            for doc_id, text in corpus.EDGE_CASE_ROWS
        ]
        assert_same_rows(
            count_tokens(
                corpus.make_documents_df(spark, corpus.EDGE_CASE_ROWS),
                tokenizer,
                str(tmp_path),
            ),
            expected,
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    tokenizer = load_tokenizer(
        tokenizer_path("word_bpe_49k.json"), ignores_spacing=True
    )
    cache_path = str(tmp_path / "cache")
    assert count_tokens(
        corpus.make_documents_df(spark, []), tokenizer, cache_path
    ).isEmpty()
    count_tokens(
        corpus.make_documents_df(
            spark, [(1, "one two"), (2, " one\n two"), (3, "three")]
        ),
        tokenizer,
        cache_path,
    )
    assert spark.read.parquet(cache_path).count() == 2
    result_df = count_tokens(
        corpus.make_documents_df(spark, [(4, "one\ttwo"), (5, "a new text")]),
        tokenizer,
        cache_path,
    )
    assert_same_rows(result_df, [(4, 7, 2, True), (5, 10, 3, False)])
    assert spark.read.parquet(cache_path).count() == 3


def test_ignores_spacing_raises_for_whitespace_sensitive_tokenizer():
    with pytest.raises(JobError, match="depend on spacing"):
        load_tokenizer(tokenizer_path("byte_bpe_50k.json"), ignores_spacing=True)


def test_query_matches_reference_tokenizer(spark, tiny_dir):
    reference_count = reference_token_counter("word_bpe_49k.json")
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), reference_count(doc["text"]))
        for doc in docs
    ]
    assert_same_rows(
        queries.document_tokens(spark, tiny_dir),
        [(*row, row[2] > 2048) for row in expected],
    )
