"""Jobs that run each corpus operator on Parquet inputs and write a new Parquet table. No job overwrites data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcurve.errors import JobError
from launchcurve.llm import quality_rules
from launchcurve.llm.decontamination import drop_contaminated
from launchcurve.llm.frames import write_new
from launchcurve.llm.hard_negatives import mine_hard_negatives
from launchcurve.llm.importance_resampling import (
    fit_importance,
    resample,
    filter_selected,
)
from launchcurve.llm.language_id import fit_languages, identify_languages
from launchcurve.llm.line_dedup import drop_repeated_lines
from launchcurve.llm.mixing import apply_mix_plan, plan_mix
from launchcurve.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from launchcurve.llm.spelling import group_variants, extract_words, vocabulary
from launchcurve.llm.suffix_tree import fit_suffix_tree, score_texts
from launchcurve.llm.token_counts import count_tokens, load_tokenizer
from launchcurve.llm.top_k import top_k
from launchcurve.llm.toxicity import drop_toxic, fit_toxicity
from launchcurve.llm.vectors import quantize
from launchcurve.schemas import require_columns
from launchcurve.sources import files

_DOCUMENT_COLUMNS = ("doc_id", "text")
_LEDGER_COLUMNS = ("key", "n_words", "failures")
_CURRENT_POLICY_VERSION = quality_rules.CURRENT_POLICY.version


def remove_toxic(
    spark: SparkSession,
    documents: str,
    examples: str,
    output: str,
    max_score: float = 0.5,
) -> DataFrame:
    """Filter out toxic documents using a classifier trained on examples where a ``label`` of 1 means toxic."""
    docs = _check_output_and_read(spark, documents, output)
    labelled = _read(spark, examples, *_DOCUMENT_COLUMNS, "label")
    return write_new(
        drop_toxic(docs, fit_toxicity(labelled, labelled), max_score), output
    )


def remove_repeated_lines(
    spark: SparkSession, documents: str, output: str, min_block_chars: int = 20
) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and drop any documents left blank as a result."""
    return write_new(
        drop_repeated_lines(
            _check_output_and_read(spark, documents, output),
            min_block_chars=min_block_chars,
        ),
        output,
    )


def remove_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return write_new(
        drop_near_duplicates(
            _check_output_and_read(spark, documents, output), similarity
        ),
        output,
    )


def remove_contaminated(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    window: int = 13,
    words_per_hit: int = 20,
) -> DataFrame:
    """Keep the documents that have little or no text overlap with a benchmark."""
    docs = _check_output_and_read(spark, documents, output)
    items = _read(spark, benchmark, "item_id", "text")
    return write_new(
        drop_contaminated(docs, items, window=window, words_per_hit=words_per_hit),
        output,
    )


def select_like(
    spark: SparkSession,
    documents: str,
    examples: str,
    output: str,
    keep_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Select a fraction of the documents by importance resampling, using the examples as the target distribution."""
    docs = _check_output_and_read(spark, documents, output)
    selection = resample(
        docs,
        fit_importance(docs, _read(spark, examples, *_DOCUMENT_COLUMNS)),
        keep_share,
        seed=seed,
    )
    return write_new(filter_selected(docs, selection), output)


def mix_sources(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Write the documents in training order, upsampling or downsampling each ``source`` to match its weight."""
    docs = _check_output_and_read(spark, documents, output, "source")
    plan = plan_mix(
        docs, _read(spark, weights, "source", "weight"), budget_share, max_epochs, seed
    )
    return write_new(apply_mix_plan(docs, plan), output)


def score_likelihood(
    spark: SparkSession, documents: str, examples: str, output: str
) -> DataFrame:
    """Write each document's log10 probability under a word-level language model trained on the examples."""
    docs = _check_output_and_read(spark, documents, output)
    return write_new(
        score_texts(docs, fit_suffix_tree(_read(spark, examples, *_DOCUMENT_COLUMNS))),
        output,
    )


def label_languages(
    spark: SparkSession, documents: str, examples: str, output: str
) -> DataFrame:
    """Write each document's predicted language, using a model trained on examples labelled by ``lang``."""
    docs = _check_output_and_read(spark, documents, output)
    return write_new(
        identify_languages(
            docs, fit_languages(_read(spark, examples, *_DOCUMENT_COLUMNS, "lang"))
        ),
        output,
    )


def measure_tokens(
    spark: SparkSession, documents: str, tokenizer: str, cache: str, output: str
) -> DataFrame:
    """Write each document's token count, tokenizing only the texts that are not already cached."""
    return write_new(
        count_tokens(
            _check_output_and_read(spark, documents, output),
            load_tokenizer(tokenizer),
            cache,
        ),
        output,
    )


def search_vectors(
    spark: SparkSession,
    queries: str,
    vectors: str,
    output: str,
    neighbours: int = 5,
    scale: int = 256,
) -> DataFrame:
    """Write each query's top-k vectors by inner product. Self-matches are excluded if both tables are the same."""
    files.require_absent(spark, output)
    query_df, candidate_df = (
        _read_vectors(spark, path, scale) for path in (queries, vectors)
    )
    is_self_join = files.qualify_path(spark, queries) == files.qualify_path(
        spark, vectors
    )
    return write_new(
        top_k(query_df, candidate_df, neighbours, skip_own_id=is_self_join), output
    )


def mine_negatives(
    spark: SparkSession,
    anchors: str,
    vectors: str,
    output: str,
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Write triplets of an anchor, a positive with its ``label``, and a negative scoring just below the positive."""
    files.require_absent(spark, output)
    anchor_df, candidate_df = (
        _read_vectors(spark, path, scale, "label") for path in (anchors, vectors)
    )
    return write_new(
        mine_hard_negatives(
            anchor_df, candidate_df, positives, negatives, lowest_percent
        ),
        output,
    )


def group_spellings(
    spark: SparkSession,
    documents: str,
    output: str,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
) -> DataFrame:
    """Write the corpus vocabulary, mapping each spelling variant to its canonical form."""
    words = extract_words(_check_output_and_read(spark, documents, output), min_length)
    return write_new(
        group_variants(vocabulary(words, min_length, min_count), dominance), output
    )


def measure_quality(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Write the quality ledger: each document's metrics and the quality rules it fails."""
    return write_new(
        quality_rules.quality_ledger(_check_output_and_read(spark, documents, output)),
        output,
    )


def apply_policy(
    spark: SparkSession,
    documents: str,
    ledger: str,
    output: str,
    policy: int = _CURRENT_POLICY_VERSION,
) -> DataFrame:
    """Keep the documents whose ledger entries pass the given quality policy version."""
    docs = _check_output_and_read(spark, documents, output)
    ledger_df = _read(spark, ledger, *_LEDGER_COLUMNS)
    return write_new(
        quality_rules.filter_by_policy(docs, ledger_df, _get_policy(policy)), output
    )


def ablate_policy(
    spark: SparkSession, ledger: str, output: str, policy: int = _CURRENT_POLICY_VERSION
) -> DataFrame:
    """Write a per-rule ablation report for the given quality policy version, reading only the ledger."""
    files.require_absent(spark, output)
    return write_new(
        quality_rules.rule_ablations(
            _read(spark, ledger, *_LEDGER_COLUMNS), _get_policy(policy)
        ),
        output,
    )


def _get_policy(version: int) -> quality_rules.Policy:
    if version not in quality_rules.POLICIES:
        raise JobError(
            f"there is no quality policy {version}; choose from {sorted(quality_rules.POLICIES)}"
        )
    return quality_rules.POLICIES[version]


def _read_vectors(
    spark: SparkSession, path: str, scale: int, *extra_columns: str
) -> DataFrame:
    df = _read(spark, path, "vec_id", "embedding", *extra_columns)
    return df.select(
        "vec_id", quantize(F.col("embedding"), scale).alias("vector"), *extra_columns
    )


def _check_output_and_read(
    spark: SparkSession, documents: str, output: str, *extra_columns: str
) -> DataFrame:
    """Read the job's input documents, failing fast if the output path already exists."""
    files.require_absent(spark, output)
    return _read(spark, documents, *_DOCUMENT_COLUMNS, *extra_columns)


def _read(spark: SparkSession, path: str, *required_columns: str) -> DataFrame:
    files.require_exists(spark, path)
    df = spark.read.parquet(path)
    require_columns(df.columns, required_columns, path)
    return df
