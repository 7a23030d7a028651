"""Group spelling variants under canonical forms by composing a vocabulary acceptor with a one-edit transducer."""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from launchcurve.llm.automata import Acceptor, accepted_pairs
from launchcurve.llm.frames import Store, scratch_tables, checkpoint_result
from launchcurve.llm.text import CHUNK_ROWS, sanitized_text
from launchcurve.operators.grouped import join_group_summary

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

_PAIR_SCHEMA = pa.schema(
    {"word": pa.string(), "n": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
)


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin-1 letters.

    Only A-Z are lowercased. Null and empty texts yield no rows, long texts are not truncated, and duplicate
    rows are each processed. IDs may be null. Other columns are not read.
    """
    matches = F.explode(
        F.regexp_extract_all(
            sanitized_text(), F.lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0
        )
    )
    # lower() is several times faster than translate() and gives the same result for ASCII.
    ascii_lowered = F.when(F.length("run") == F.octet_length("run"), F.lower("run"))
    word = ascii_lowered.otherwise(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    )
    return docs.select("doc_id", matches.alias("run")).select(
        "doc_id", word.alias("word")
    )


def vocabulary(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each ``word`` that meets the length and count thresholds, with its count ``n``. Nulls are ignored."""
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return word_counts.where(
        (F.length("word") >= min_length) & (F.col("n") >= min_count)
    )


def group_variants(
    words: DataFrame, dominance: float = 5, partition_words: int = 20_000
) -> DataFrame:
    """Return each vocabulary ``word`` with its ``form``, ``root``, and the counts ``n``, ``n_near`` and ``form_n``.

    Two words are neighbours if their Levenshtein distance over code points is 1. A word's form is its most
    frequent neighbour, provided that neighbour is at least ``dominance`` times as frequent, and null otherwise.
    Following forms transitively gives the root, which identifies the word's group.

    Neighbours are the pairs accepted by the composition of the vocabulary's minimal acceptor, a one-edit
    transducer and the acceptor again. No task holds the whole acceptor. Each partition is the sub-automaton
    between the state reached by a prefix and the state where a suffix begins, and finds the edits between
    the two. Partitions with more than ``partition_words`` words are split in two, which does not affect results.

    Ties between equally frequent forms are broken by code point order. Counts of duplicate words are
    summed. Rows with a null word or without a positive count are ignored. Words may be of any length.
    Other columns are not read, and empty input yields no rows.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    with scratch_tables(words.sparkSession, "spelling") as store:
        valid_counts = words.select("word", F.col("n").cast("long")).where(
            "word IS NOT NULL AND n > 0"
        )
        words = store(valid_counts.groupBy("word").agg(F.sum("n").alias("n")))
        directed_pairs = find_one_edit_pairs(words, partition_words, store).selectExpr(
            "stack(2, word, near, near_n, near, word, n) AS (word, near, near_n)"
        )
        neighbours = directed_pairs.groupBy("word").agg(
            F.expr("count(*) AS n_near"),
            F.expr("min(struct(-near_n, near, near_n)) AS best"),
        )
        is_dominant = F.col("best.near_n") >= dominance * F.col("n")
        forms = words.join(neighbours, "word", "left").select(
            "word",
            F.when(is_dominant, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_dominant, F.col("best.near_n")).alias("form_n"),
        )
        forms = store(forms)
        with_roots = forms.join(_resolve_roots(forms, store), "word", "left")
        return checkpoint_result(
            with_roots.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )


def find_one_edit_pairs(
    words: DataFrame, partition_words: int, store: Store
) -> DataFrame:
    """Return each pair of distinct input words at edit distance 1, once: ``word``, ``near``, ``n`` and ``near_n``.

    A partition covers the pairs whose shorter word has a given ``length`` and whose first difference is at a
    position from ``low`` up to ``high``. Both words of such a pair share the prefix before that range and the
    suffix after it, so bisecting the range also splits the words without losing any pair. A single-position
    partition cannot be split, but its size is bounded by the square of the alphabet size.
    """
    lengths = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS length"
    )
    oversized = lengths.where("length >= 0").selectExpr(
        "*", "0 AS low", "length AS high"
    )
    finalized = []
    while not finalized or not oversized.isEmpty():
        halves = _split_partitions(oversized)
        # Grouping by hash is sufficient: at worst, a collision causes an unnecessary split.
        hashed = halves.withColumn("hash", F.xxhash64(_partition_key()))
        sizes = hashed.groupBy("hash").agg(F.count("*").alias("size")).where("size > 1")
        members = store(join_group_summary(hashed, sizes, ["hash"], "inner"))
        is_oversized = F.expr(f"size > {partition_words} AND high - low > 1")
        oversized = members.where(is_oversized).select(*halves.columns)
        finalized.append(members.where(~is_oversized))
    members = reduce(DataFrame.union, finalized).select(
        _partition_key().alias("partition"), "word", "n"
    )
    ordered = members.repartition("partition").sortWithinPartitions("partition")
    return ordered.select("partition.*", "word", "n").mapInArrow(
        _find_pairs_in_batches, from_arrow_schema(_PAIR_SCHEMA)
    )


def _partition_key() -> Column:
    return F.expr(
        "struct(length, left(word, low) AS prefix, right(word, length - high) AS suffix)"
    )


def _split_partitions(members: DataFrame) -> DataFrame:
    midpoint = "int((low + high) DIV 2)"
    halves = f"array(struct(low, {midpoint} AS high), struct({midpoint} AS low, high))"
    return members.selectExpr(
        "word",
        "n",
        "length",
        f"inline(IF(high - low > 1, {halves}, array(struct(low, high))))",
    )


def _find_pairs_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*[column.to_pylist() for column in batch.columns])
    )
    partitions = itertools.groupby(rows, itemgetter(0, 1, 2))
    pairs = (
        pair
        for key, group in partitions
        for pair in _find_pairs_in_partition(*key, [row[3:] for row in group])
    )
    while chunk := list(itertools.islice(pairs, CHUNK_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), _PAIR_SCHEMA)


def _find_pairs_in_partition(
    length: int, prefix: str, suffix: str, members: list[tuple[str, int]]
) -> Iterator[tuple]:
    infixes, word_counts = zip(
        *sorted(
            (word[len(prefix) : len(word) - len(suffix)], (word, n))
            for word, n in members
        )
    )
    for word_idx, other_idx, edit_pos in accepted_pairs(Acceptor(infixes)):
        # Another partition handles pairs of two longer words, and pairs that first differ within the suffix.
        if len(word_counts[word_idx][0]) == length and not (
            suffix and edit_pos == len(infixes[word_idx])
        ):
            yield *word_counts[word_idx], *word_counts[other_idx]


def _resolve_roots(forms: DataFrame, store: Store) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping, which doubles the hops each iteration."""
    pointers = forms.where("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS has_moved"
    )
    while not pointers.where("has_moved").isEmpty():
        joined = join_group_summary(
            pointers, pointers.selectExpr("word AS root", "root AS further"), ["root"]
        )
        updated = joined.selectExpr(
            "word",
            "coalesce(further, root) AS root",
            "further IS NOT NULL AS has_moved",
        )
        pointers = store(updated)
    return pointers.drop("has_moved")
