"""Tests for quality rule metrics, policies and ablations against pure-Python reference implementations."""

from __future__ import annotations

import dataclasses
import random
from collections import Counter

import pandas as pd
import pytest

from launchcurve.llm import quality_rules, queries
from launchcurve.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    quality_ledger,
    with_verdicts,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm import corpus

GOOD_TEXT = " ".join(
    f"word{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
)
GOOD_WORDS = GOOD_TEXT.split()


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len(b"".join(words).decode()),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_passes_policy(failed_rules: set[str], policy: Policy) -> bool:
    return (
        not failed_rules & set(policy.fatal)
        and len(failed_rules & set(policy.minor)) <= policy.tolerated
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "b",
        "é🎬",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\x85",
        "\xa0",
    ]
    rows = [
        *corpus.EDGE_CASE_ROWS,
        *[
            (doc_id, "".join(rng.choices(fragments, k=rng.randrange(200))))
            for doc_id in range(300)
        ],
    ]
    ledger_df = quality_ledger(corpus.make_documents_df(spark, rows))
    metrics_df = ledger_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        metrics_df, [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )


def test_each_rule_sets_its_own_bit_and_minor_rules_reject_only_in_combination(spark):
    # Each case is (text, expected failed rules, whether the current policy keeps it).
    cases = [
        (GOOD_TEXT, [], True),
        (" ".join(GOOD_WORDS[:50]), [], True),
        (" ".join(GOOD_WORDS[:49]), ["too_few_words"], False),
        (None, ["too_few_words"], False),
        (" ".join(GOOD_WORDS[:60] + GOOD_WORDS[:20]), [], True),
        (" ".join(GOOD_WORDS[:60] + GOOD_WORDS[:21]), ["repeated_phrases"], False),
        (" ".join(f"longer{i}" for i in range(100_001)), ["too_many_words"], True),
        (GOOD_TEXT.replace("word", ""), ["short_words"], True),
        (GOOD_TEXT.replace("word", "uncommonlylong"), ["long_words"], True),
        (GOOD_TEXT.replace("worda", "#worda"), ["symbols"], False),
        (GOOD_TEXT + "\nmenu" * 3, ["repeated_lines"], True),
        (GOOD_TEXT.replace("word", "123"), ["few_letters"], False),
        (GOOD_TEXT.upper(), ["shouting"], True),
        ("\n".join(f"- {word}" for word in GOOD_WORDS), ["bullet_lines"], True),
        (GOOD_TEXT + "...", ["trailing_ellipses"], True),
        (GOOD_TEXT.upper() + "…", ["shouting", "trailing_ellipses"], False),
    ]
    docs_df = corpus.make_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    ledger_df = quality_ledger(docs_df).cache()
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert_same_rows(
        with_verdicts(ledger_df).select("doc_id", "failed_rules", "kept"), expected
    )
    expected_kept_df = corpus.make_documents_df(
        spark,
        [(doc_id, text) for doc_id, (text, _, is_kept) in enumerate(cases) if is_kept],
    )
    assert_same_rows(
        quality_rules.filter_by_policy(docs_df, ledger_df), expected_kept_df
    )
    lenient_df = quality_rules.with_failures(
        ledger_df, {"too_few_words": "n_words < 10"}
    )
    assert_same_rows(
        with_verdicts(lenient_df, BASE_POLICY).where("NOT kept").select("doc_id"),
        [(3,), (5,)],
    )


def test_ablations_and_policy_comparison_match_per_document_evaluation(spark):
    rng = random.Random(1)
    failures = [{rule for rule in RULES if rng.random() < 0.12} for _ in range(400)]
    failures = [
        failed_rules | {"symbols"} if "few_letters" in failed_rules else failed_rules
        for failed_rules in failures
    ]
    ledger_df = spark.createDataFrame(
        list(enumerate(map(quality_rules.mask_of, failures))),
        "n_words long, failures long",
    )
    expected = []
    for rule in RULES:
        failing = [i for i, failed_rules in enumerate(failures) if rule in failed_rules]
        rejected = [
            i
            for i in failing
            if not reference_passes_policy(failures[i], CURRENT_POLICY)
        ]
        kept_without_rule = [
            i
            for i in rejected
            if reference_passes_policy(failures[i] - {rule}, CURRENT_POLICY)
        ]
        overlapping_rules = [
            [
                other
                for other in RULES
                if other != rule and quantifier(other in failures[i] for i in failing)
            ]
            for quantifier in (all, any)
        ]
        expected.append(
            (
                rule,
                len(failing),
                sum(failing),
                len(kept_without_rule),
                sum(kept_without_rule),
                *overlapping_rules,
            )
        )
    assert_same_rows(quality_rules.rule_ablations(ledger_df), expected)
    transition_counts = Counter(
        (
            reference_passes_policy(failed_rules, BASE_POLICY),
            reference_passes_policy(failed_rules, CURRENT_POLICY),
        )
        for failed_rules in failures
    )
    comparison_df = quality_rules.compare_policies(
        ledger_df, BASE_POLICY, CURRENT_POLICY
    ).drop("words")
    assert_same_rows(
        comparison_df,
        [(*transition, num_docs) for transition, num_docs in transition_counts.items()],
    )


def test_empty_input_and_unknown_rules(spark):
    empty_df = corpus.make_documents_df(spark, [])
    assert quality_rules.rule_ablations(quality_ledger(empty_df)).isEmpty()
    assert quality_rules.filter_by_policy(empty_df, quality_ledger(empty_df)).isEmpty()
    with pytest.raises(ValueError, match="no such rules: rudeness"):
        dataclasses.replace(BASE_POLICY, minor=("rudeness",))


def test_metrics_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    plan = (
        quality_ledger(queries.read_table(spark, small_dir, "documents"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        operator in plan.toString() for operator in ("Exchange", "Python", "Arrow")
    )


def test_query_matches_reference_sql_and_keeps_high_quality_documents(spark, small_dir):
    result_df = queries.quality_verdicts(spark, small_dir)
    columns, rows = run_sql(queries.read_sql("quality_verdicts"), small_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)
    labelled_pdf = (
        result_df.where("NOT base_failed")
        .toPandas()
        .merge(pd.read_parquet(f"{small_dir}/labels.parquet"))
    )
    assert labelled_pdf.kept[labelled_pdf.quality == 1].mean() > 0.97
