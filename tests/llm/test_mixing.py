"""Tests for source mixing: hand-computed targets, source proportions in every prefix, and edge cases."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from launchcurve.llm import queries
from launchcurve.llm.mixing import cyclic_weights, apply_mix_plan, plan_mix
from tests.compare import assert_same_rows
from tests.llm import corpus


def test_weights_cycle_over_sources_in_code_point_order(spark):
    docs_df = corpus.make_documents_df(
        spark,
        [(1, "", None, source) for source in ("é", None, "a", "Z", "a10", "a2", "a")],
    )
    expected = [
        ("Z", 5.0),
        ("a", 2.0),
        ("a10", 1.0),
        ("a2", 5.0),
        ("é", 2.0),
        (None, 1.0),
    ]
    assert_same_rows(cyclic_weights(docs_df, (5, 2, 1)), expected)


def test_small_sources_are_capped_at_three_epochs_and_every_prefix_is_proportional(
    spark, settings
):
    doc_counts = {"a": 10, "b": 20, "c": 150, None: 120}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs_df = corpus.make_documents_df(
        spark,
        [
            (doc_id, corpus.random_text(doc_id, 5 + doc_id % 2 * 10), None, source)
            for doc_id, source in enumerate(sources)
        ],
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan_df = plan_mix(docs_df, cyclic_weights(docs_df, (5, 2, 1)))
    # Of the 3,000-word budget, a is capped at 300 and then b at 600; c and the null source split the rest 1:5.
    targets = {"a": 300.0, "b": 600.0, "c": 350.0, None: 1750.0}
    assert_same_rows(plan_df.select("source", "target").distinct(), targets.items())

    mix_rows = apply_mix_plan(docs_df, plan_df).collect()
    words_by_source = Counter()
    for row in mix_rows:
        assert row.mix_position == words_by_source.total()
        words_by_source[row.source] += len(row.text.split())
        assert all(
            abs(words_by_source[source] - words_by_source.total() * target / 3000) <= 30
            for source, target in targets.items()
        )
    assert 3000 - 15 < words_by_source.total() <= 3000
    occurrences = Counter(row.doc_id for row in mix_rows)
    assert all(
        row.taken == occurrences[row.doc_id] * row.size <= 3 * row.size
        for row in plan_df.collect()
    )
    assert_same_rows(
        plan_mix(docs_df.repartition(3), cyclic_weights(docs_df, (5, 2, 1))), plan_df
    )


def test_counts_each_edge_case_row_and_excludes_unweighted_sources(spark):
    rows = [(*row, None, "odd") for row in corpus.EDGE_CASE_ROWS]
    rows += [(1, "one two", None, "unweighted"), (2, "", None, "void")]
    docs_df = corpus.make_documents_df(spark, rows)
    weights_df = spark.createDataFrame(
        [("odd", 1), ("void", 9), ("absent", 4)], "source string, weight int"
    )
    plan_df = plan_mix(docs_df, weights_df, budget_share=5, max_epochs=2)
    sizes = [
        (doc_id, len(corpus.whitespace_tokens(text)), source)
        for doc_id, text, _, source in rows
    ]
    expected = [
        (doc_id, size, 2 * size * (source == "odd")) for doc_id, size, source in sizes
    ]
    assert_same_rows(plan_df.select("doc_id", "size", "taken"), expected)
    mix_df = apply_mix_plan(docs_df, plan_df)
    assert mix_df.columns == [*docs_df.columns, "mix_position"]
    assert_same_rows(
        mix_df.select("doc_id"),
        2 * [(doc_id,) for doc_id, _, sampled_words in expected if sampled_words],
    )


def test_mix_matches_reference_weighted_fair_queue_with_ties_broken_by_source(spark):
    sizes = {doc_id: 4 if doc_id % 3 else 1 + doc_id % 7 for doc_id in range(90)}
    docs_df = corpus.make_documents_df(
        spark,
        [
            (doc_id, corpus.random_text(doc_id, size), None, "cab"[doc_id % 3])
            for doc_id, size in sizes.items()
        ],
    )
    docs_df = docs_df.withColumn("mix_position", F.lit("extra"))
    budget = sum(sizes.values())
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df, (1, 1, 2)))
    shuffled_ids, finish_times = [
        row.doc_id for row in plan_df.orderBy(F.xxhash64("key", F.lit(0))).collect()
    ], []
    for source, weight in {"a": 1, "b": 1, "c": 2}.items():
        queue = 3 * [doc_id for doc_id in shuffled_ids if "cab"[doc_id % 3] == source]
        finish_times += [
            (end / weight, source, doc_id)
            for end, doc_id in zip(itertools.accumulate(map(sizes.get, queue)), queue)
        ]
    ordered_ids = [doc_id for _, _, doc_id in sorted(finish_times)]
    end_offsets = zip(ordered_ids, itertools.accumulate(map(sizes.get, ordered_ids)))
    mix_df = apply_mix_plan(docs_df, plan_df)
    assert mix_df.columns == docs_df.columns
    assert mix_df.select("doc_id", "mix_position").collect() == [
        (doc_id, end - sizes[doc_id]) for doc_id, end in end_offsets if end <= budget
    ]


def test_empty_input_returns_empty_mix(spark):
    empty_df = corpus.make_documents_df(spark, [])
    assert apply_mix_plan(
        empty_df, plan_mix(empty_df, cyclic_weights(empty_df, (1,)))
    ).isEmpty()


def test_query_samples_each_source_within_one_document_of_its_target(spark, small_dir):
    plan_pdf = queries.source_mix(spark, small_dir).toPandas()
    source_stats = plan_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(plan_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"]
    ).all()
