"""Tests for the suffix tree against a reference implementation that stores all counts in a dictionary."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from launchcurve.llm import exchange, frequent_contexts, queries, rare_contexts, text
from launchcurve.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.compare import assert_same_rows
from tests.llm import corpus

BOUNDARY_TOKEN = " "


def context_token_pairs(
    doc_text: str | None, depth: int
) -> list[tuple[list[tuple], str]]:
    """Return a (contexts, token) pair for each token, with contexts ordered from shortest to longest."""
    tokens = [BOUNDARY_TOKEN, *corpus.whitespace_tokens(doc_text), BOUNDARY_TOKEN]
    return [
        (
            [
                tuple(tokens[pos - length : pos])
                for length in range(min(depth, pos) + 1)
            ],
            tokens[pos],
        )
        for pos in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts: list[str | None], depth: int, min_share: float = 0):
        self.depth = depth
        self.after = defaultdict(Counter)
        self.retained = {}
        for doc_text in texts:
            for contexts, token in context_token_pairs(doc_text, depth):
                for context in contexts:
                    self.after[context][token] += 1
        self.totals = defaultdict(
            int,
            {
                context: token_counts.total()
                for context, token_counts in self.after.items()
            },
        )
        for context, token_counts in self.after.items():
            total, parent = self.totals[context], context[1:]
            if context and total >= max(8, min_share * self.totals[()]):
                share = total / self.totals[parent]
                gain = sum(
                    n * math.log(n / self.after[parent][token] / share)
                    for token, n in token_counts.items()
                )
                if gain > 0.5 * len(token_counts) * math.log(total):
                    self.retained |= {
                        context[start:]: self.discount(context[start:])
                        for start in range(len(context))
                    }

    def discount(self, context: tuple) -> float:
        count_of_counts = Counter(self.after[context].values())
        return (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )

    def probability(self, contexts: list[tuple], token: str) -> float:
        prob = (self.after[()][token] + 0.1) / (
            self.totals[()] + 0.1 * (len(self.after[()]) + 1)
        )
        for context in filter(self.retained.get, contexts):
            token_counts = self.after[context]
            discount = self.retained[context]
            prob = (
                max(token_counts[token] - discount, 0)
                + discount * len(token_counts) * prob
            ) / self.totals[context]
        return prob

    def scores(self, doc_text: str | None) -> tuple:
        pairs = context_token_pairs(doc_text, self.depth)
        log_probs = [
            [
                math.log10(self.probability(active_contexts, token))
                for active_contexts in ([], contexts)
            ]
            for contexts, token in pairs
        ]
        return (
            len(pairs),
            sum(token in self.after[()] for _, token in pairs),
            *map(math.fsum, zip(*log_probs)),
        )


def patterned(seed: int) -> str:
    """Generate text in which most words are determined by the previous two, with occasional rare words."""
    rng, numbers = random.Random(seed), [0, 1]
    for _ in range(rng.randrange(120)):
        numbers.append(
            (numbers[-1] + numbers[-2]) % 7
            if rng.random() < 0.8
            else int(rng.paretovariate(0.5))
        )
    return " ".join(f"N{number}" for number in numbers)


def test_scores_match_reference_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(text, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(frequent_contexts, "PIECE_BYTES", 700)
    monkeypatch.setattr(exchange, "BUCKET_ENTRIES", 4000)
    monkeypatch.setattr(exchange, "FEWEST_BUCKETS", 1)
    monkeypatch.setattr(exchange, "FAN_OUT", 2)
    train_rows = [
        *[(doc_id, patterned(doc_id)) for doc_id in range(200)],
        *[(doc_id, "same " * 100) for doc_id in range(200, 300)],
    ]
    train_rows += corpus.EDGE_CASE_ROWS[:-1]
    eval_rows = [
        *train_rows[150:],
        *[(doc_id, patterned(doc_id)) for doc_id in range(300, 500)],
        corpus.EDGE_CASE_ROWS[-1],
    ]
    model = fit_suffix_tree(
        corpus.make_documents_df(spark, train_rows), max_depth=3, min_share=0.002
    )
    reference, frequent_only = (
        ReferenceSuffixTree([row[1] for row in train_rows], 3, share)
        for share in (0, 0.002)
    )

    assert len(frequent_only.retained) < model.tree.contexts.size / 2
    assert frequent_only.retained.keys() < reference.retained.keys()
    assert len(set(model.tree.states)) - 1 + sum(
        rare.size for rare in model.rare
    ) == len(reference.retained)
    assert {len(context) for context in reference.retained} >= {1, 2}
    assert exchange.BucketRouter(model.followers, model.buckets).copies.max() > 1
    assert_same_rows(
        score_texts(corpus.make_documents_df(spark, eval_rows), model),
        [(doc_id, *reference.scores(doc_text)) for doc_id, doc_text in eval_rows],
    )
    contexts = context_token_pairs("N0 N1 N1", 3)[-1][0]
    assert sum(
        reference.probability(contexts, token)
        for token in [*reference.after[()], "unseen"]
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("min_share", "mark_bytes", "buckets"),
    [(0.02, 4096, 7), (0.2, 0, 1), (2.0, 4096, 1)],
)
def test_contexts_below_broadcast_threshold_match_reference(
    spark, monkeypatch, min_share, mark_bytes, buckets
):
    monkeypatch.setattr(rare_contexts, "MARK_BYTES", mark_bytes)
    monkeypatch.setattr(exchange, "bucket_count", lambda entries: buckets)
    monkeypatch.setattr(exchange, "FAN_OUT", 2)
    passages = [
        *["one over the hill north", "two over the hill south"] * 8,
        *["seldom seen"] * 7,
    ]
    train_rows = list(enumerate([*passages, *map(patterned, range(100))]))
    eval_rows = [
        *train_rows,
        (500, "one over the hill south"),
        (501, "two over the moon"),
        (None, passages[0]),
    ]
    reference = ReferenceSuffixTree([row[1] for row in train_rows], 4)
    assert ("one", "over", "the", "hill") in reference.retained and (
        "seldom",
    ) not in reference.retained

    model = fit_suffix_tree(
        corpus.make_documents_df(spark, train_rows), min_share=min_share
    )
    assert_same_rows(
        score_texts(corpus.make_documents_df(spark, eval_rows), model),
        [(doc_id, *reference.scores(doc_text)) for doc_id, doc_text in eval_rows],
    )
    assert len(set(model.tree.states)) - 1 + sum(
        rare.size for rare in model.rare
    ) == len(reference.retained)


def test_untrained_model_treats_every_token_as_unknown(spark):
    model = fit_suffix_tree(corpus.make_documents_df(spark, []))
    assert_same_rows(
        score_texts(corpus.make_documents_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert score_texts(corpus.make_documents_df(spark, []), model).isEmpty()


def test_query_has_exact_unigram_baseline_and_outperforms_it_on_held_out_texts(
    spark, tiny_dir
):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    is_held_out = {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0 for doc in docs
    }
    reference = ReferenceSuffixTree(
        [doc["text"] for doc in docs if not is_held_out[doc["doc_id"]]], 0, 1
    )
    result_pdf = queries.text_likelihoods(spark, tiny_dir).toPandas()
    expected = [
        (doc["doc_id"], is_held_out[doc["doc_id"]], *reference.scores(doc["text"])[:3])
        for doc in docs
    ]
    assert_same_rows(
        result_pdf[
            ["doc_id", "held_out", "n_tokens", "n_known", "base_score"]
        ].values.tolist(),
        expected,
    )
    assert set(result_pdf.train_tokens) == {reference.totals[()]}
    assert (
        result_pdf.score[result_pdf.held_out].sum()
        > result_pdf.base_score[result_pdf.held_out].sum()
    )
