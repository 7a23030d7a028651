"""Heuristic quality rules, stored as a ledger of per-document failure bitmasks. Uses only DataFrame functions.

The corpus is scanned once to compute the metrics and evaluate every rule. Policies, policy comparisons and
rule ablations read only the ledger, so evaluating another policy never rescans the corpus.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchcurve.llm.frames import (
    broadcast_if_small,
    document_key,
    with_document_key,
    checkpoint_result,
)
from launchcurve.llm.text import sanitized_text
from launchcurve.operators.grouped import evaluate_once

# Rule name -> failure condition. A rule's index is its bit position in stored ledgers, so only append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "few_letters": "2 * n_non_letters > word_chars",
    "shouting": "2 * n_capitals > word_chars - n_non_letters",
    "bullet_lines": "10 * n_bullet_lines > 9 * n_lines",
    "trailing_ellipses": "10 * n_ellipsis_lines > 3 * n_lines",
}

_POSITION_MASK = (1 << 31) - 1


def mask_of(rules: Iterable[str]) -> int:
    return sum({1 << list(RULES).index(rule) for rule in rules})


@dataclass(frozen=True)
class Policy:
    """Rejects a text that fails any ``fatal`` rule, or more than ``tolerated`` of the ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def __post_init__(self) -> None:
        if unknown := sorted({*self.fatal, *self.minor} - RULES.keys()):
            raise ValueError(f"there are no such rules: {', '.join(unknown)}")

    def keeps(self, failures: Column) -> Column:
        fatal_bits, minor_bits = (
            failures.bitwiseAND(mask_of(rules)) for rules in (self.fatal, self.minor)
        )
        return (fatal_bits == 0) & (F.bit_count(minor_bits) <= self.tolerated)


# Published policies are immutable, so a given version always selects the same corpus.
BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbols", "few_letters"),
    minor=(
        "too_many_words",
        "short_words",
        "long_words",
        "repeated_lines",
        "shouting",
        "bullet_lines",
        "trailing_ellipses",
    ),
    tolerated=1,
)
POLICIES = {policy.version: policy for policy in (BASE_POLICY, CURRENT_POLICY)}


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Return one row per input row: ``key``, ``doc_id``, the metrics, and a ``failures`` bitmask over ``RULES``.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. Characters are
    counted as code points. ``n_dup_lines`` counts exact duplicates of an earlier line, and ``n_repeat_words``
    counts the words covered by any word trigram that occurs more than once. No shuffle is required.

    Null and empty texts get 0 for every metric and fail only ``too_few_words``. Long texts are not truncated;
    their cost is that of sorting their words. A text exactly at a threshold passes. IDs may be null,
    duplicate rows are preserved, other columns are not read, and empty input yields no rows.
    """
    texts = evaluate_once(docs.select(document_key(), "text"), whole=sanitized_text())
    tokenized = evaluate_once(
        texts,
        words=F.array_remove(
            F.split(reduce(_replace_with_space, "\t\n\x0b\x0c\r", F.col("whole")), " "),
            "",
        ),
        # Most characters are lowercase letters or whitespace. Strip them so the character-class regexes scan less.
        rest=F.regexp_replace("whole", r"[a-z \t-\r]++", ""),
        lines=F.filter(F.split("whole", "\n"), lambda line: line.rlike(r"\S")),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("rest", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_non_letters": F.regexp_count("rest", F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count("rest", F.lit(r"\p{Lu}")),
        "n_bullet_lines": _count_matching_lines(r"\A\s*+[-*•]\s"),
        "n_ellipsis_lines": _count_matching_lines(r"(?:\.\.\.|…)\s*+\z"),
    }
    counts = {name: metric.cast("long") for name, metric in metrics.items()}
    return with_failures(
        evaluate_once(tokenized, **counts).select("key", "key.doc_id", *metrics)
    )


def with_failures(
    ledger: DataFrame, conditions: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute ``failures`` from the metrics. Pass ``conditions`` to override rules and re-evaluate a ledger."""
    bits = [
        F.when(F.expr(expr), mask_of([rule])).otherwise(0)
        for rule, expr in (RULES | (conditions or {})).items()
    ]
    return ledger.withColumn("failures", reduce(operator.add, bits).cast("long"))


def with_verdicts(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``failed_rules`` names, the ``policy_version`` and the ``kept`` flag to each ledger row."""
    failures = F.col("failures")
    return ledger.withColumns(
        {
            "failed_rules": _failed_rule_names(failures),
            "policy_version": F.lit(policy.version),
            "kept": policy.keeps(failures),
        }
    )


def filter_by_policy(
    docs: DataFrame, ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Documents missing from the ledger are dropped."""
    passing_keys = checkpoint_result(
        ledger.filter(policy.keeps(F.col("failures"))).select("key")
    )
    return (
        with_document_key(docs)
        .join(broadcast_if_small(passing_keys), "key", "left_semi")
        .select("document.*")
    )


def rule_ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """For each ``rule`` with failures, count the documents and words that fail it and that removing it would recover.

    ``always_with`` lists the other rules that all of those documents also fail, which reveals redundant rules.
    ``sometimes_with`` lists the other rules that at least one of them fails.
    """
    failures_by_rule = (
        _count_by_failures(ledger)
        .select("*", F.posexplode(F.lit(list(RULES))).alias("bit", "rule"))
        .filter(F.getbit("failures", "bit") == 1)
        .withColumn("others", F.expr("failures ^ shiftleft(1L, bit)"))
    )
    is_recovered = policy.keeps(F.col("others")) & ~policy.keeps(F.col("failures"))
    return failures_by_rule.groupBy("rule").agg(
        *[F.sum(unit).alias(f"failing_{unit}") for unit in ("docs", "words")],
        *[
            F.sum(F.when(is_recovered, F.col(unit)).otherwise(0)).alias(
                f"rescued_{unit}"
            )
            for unit in ("docs", "words")
        ],
        _failed_rule_names(F.bit_and("others")).alias("always_with"),
        _failed_rule_names(F.bit_or("others")).alias("sometimes_with"),
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words, grouped by whether they pass the ``old`` and the ``new`` policy."""
    outcomes = [
        old.keeps(F.col("failures")).alias("kept_before"),
        new.keeps(F.col("failures")).alias("kept_now"),
    ]
    return (
        _count_by_failures(ledger)
        .groupBy(*outcomes)
        .agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))
    )


def _count_by_failures(ledger: DataFrame) -> DataFrame:
    """Count documents and words per failure bitmask. The number of rules bounds the size of the result."""
    return ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _failed_rule_names(failures: Column) -> Column:
    return F.array_compact(
        F.array(
            *[F.when(failures.bitwiseAND(mask_of([rule])) != 0, rule) for rule in RULES]
        )
    )


def _count_matching_lines(pattern: str) -> Column:
    return F.size(F.filter("lines", lambda line: line.rlike(pattern)))


def _replace_with_space(text: Column, character: str) -> Column:
    return F.replace(text, F.lit(character), F.lit(" "))


def _repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorts packed (hash, position) longs first, then only the candidates as text."""

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def unpack_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("text"), pos.alias("place")
        )

    positions = F.sequence(F.lit(0), F.size(words) - 3)
    packed_keys = F.transform(
        positions,
        lambda pos: F.xxhash64(*trigram_at(pos)).bitwiseAND(~_POSITION_MASK) + pos,
    )
    candidates = _duplicates_by_key(
        packed_keys, lambda key: key.bitwiseAND(~_POSITION_MASK)
    )
    starts = _duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )["place"]
    covered = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key is not unique. Sorting the elements must also order them by key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                [key(F.get(sorted_values, i + step)) for step in (-1, 1)]
            ),
        )

    # Wrap the values in a single-element array so that the sort is evaluated once, not once per element.
    return F.transform(F.array(F.sort_array(values)), filter_adjacent_duplicates)[0]
