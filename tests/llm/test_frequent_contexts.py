"""Tests for tokenization and broadcast context trie lookups against a list-based reference implementation."""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from launchcurve.llm import frequent_contexts
from launchcurve.llm.arrays import chain
from launchcurve.llm.frequent_contexts import ContextTrie, Tokens, map_token_chunks
from tests.llm import corpus

BOUNDARY_TOKEN = " "


def reference_tokens(texts: list[str]) -> list[str]:
    return [
        token
        for text in texts
        for token in [*corpus.whitespace_tokens(text), BOUNDARY_TOKEN]
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aAÿ\x00\x08\x0e\x1c\x85 \t\n\r", max_size=30), min_size=1, max_size=6
    )
)
def test_token_hashes_match_only_for_equal_tokens(texts):
    tokens = Tokens(pa.array(texts))
    expected = reference_tokens(texts)
    assert tokens.counts.tolist() == [len(reference_tokens([text])) for text in texts]
    assert tokens.is_border.tolist() == [token == BOUNDARY_TOKEN for token in expected]
    assert (
        len(set(zip(tokens.hashes, expected, strict=True)))
        == len(set(tokens.hashes))
        == len(set(expected))
    )


@pytest.mark.parametrize("piece_bytes", [1, 500, 10**9])
def test_trie_walk_finds_longest_context_regardless_of_chunk_size(
    monkeypatch, piece_bytes
):
    monkeypatch.setattr(frequent_contexts, "PIECE_BYTES", piece_bytes)
    texts = [
        "",
        *[
            corpus.random_text(seed % 150, seed % 50, vocabulary=900)
            for seed in range(200)
        ],
        "",
    ]
    words = reference_tokens(texts)
    hashes = dict(zip(words, Tokens(pa.array(texts)).hashes[:, None]))
    # The contexts preceding each token, with the nearest word first.
    contexts_per_token = [
        [
            tuple(reversed(doc_tokens[position - depth : position]))
            for depth in range(1, min(position, 3) + 1)
        ]
        for doc_tokens in (
            [BOUNDARY_TOKEN, *reference_tokens([text])] for text in texts
        )
        for position in range(1, len(doc_tokens))
    ]
    counts = Counter(context for contexts in contexts_per_token for context in contexts)
    frequent = sorted((context for context in counts if counts[context] > 1), key=len)
    node_ids = {context: node_id for node_id, context in enumerate(frequent, 1)}

    def hash_context(context: tuple) -> int:
        return (
            reduce(chain, map(hashes.get, context)).view(np.int64)[0] if context else 0
        )

    trie_rows = [
        (hash_context(context), hash_context(context[:-1]), len(context), -node_id)
        for context, node_id in node_ids.items()
    ]
    trie = ContextTrie(
        pa.table(list(zip(*trie_rows)), ["context", "parent", "depth", "count"])
    )
    symbols, matched_nodes, doc_indices = map_token_chunks(
        pa.array(texts), lambda tokens, indices: (*trie.walk(tokens), indices)
    )
    assert np.maximum(symbols, 0).tolist() == [
        node_ids.get((word,), 0) for word in words
    ]
    assert matched_nodes.tolist() == [
        max(node_ids.get(context, 0) for context in contexts)
        for contexts in contexts_per_token
    ]
    assert doc_indices.tolist() == [
        doc_index
        for doc_index, text in enumerate(texts)
        for _ in reference_tokens([text])
    ]
