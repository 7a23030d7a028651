"""Each corpus operator as a function of ``(spark, data_dir)``, over a directory of ``NAME.parquet`` tables.

The tables are ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Operators that train a model
hold out one fold of the documents, so that they can be evaluated on unseen rows.
Where a result can be specified exactly, a ``.sql`` file next to this module gives the equivalent DuckDB query.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcurve.llm.decontamination import find_contamination
from launchcurve.llm.frames import sample_labelled, write_new
from launchcurve.llm.importance_resampling import fit_importance, resample
from launchcurve.llm.language_id import fit_languages, identify_languages
from launchcurve.llm.line_dedup import compute_line_edits
from launchcurve.llm.mixing import cyclic_weights, plan_mix
from launchcurve.llm.near_dedup import near_duplicate_classes
from launchcurve.llm.quality_rules import BASE_POLICY, quality_ledger, with_verdicts
from launchcurve.llm.suffix_tree import fit_suffix_tree, score_texts
from launchcurve.llm.token_counts import count_tokens, load_tokenizer
from launchcurve.llm.top_k import top_k
from launchcurve.llm.toxicity import fit_toxicity, score_toxicity
from launchcurve.llm.vectors import quantize
from launchcurve.sources import files
from launchcurve.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 2048
LABEL_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return one column of ``labels`` as ``label``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(LABEL_FOLDS))
    return labels.select("doc_id", F.col(name).cast("int").alias("label"))


def read_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th embedding, after flooring to multiples of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability under a suffix tree fit on 90% of the corpus, and under its root only."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(10)
    model = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled amount and first position in a corpus-sized mix. Source weights cycle 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    first_position = F.get("positions", 0).alias("first_position")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the count and total length of its toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    ).select(
        "doc_id",
        _is_held_out(LABEL_FOLDS),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
        F.expr(
            "aggregate(passages, 0L, (chars, passage) -> chars + passage.end - passage.start)"
        ).alias("toxic_chars"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing blocks of lines that appear in earlier documents."""
    edits = compute_line_edits(read_table(spark, data_dir, "documents"))
    return edits.select(
        "doc_id", "n_lines", F.size("removed_lines").alias("n_removed"), "text"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, and a digest of the matched benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop("key")


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag those over the context length. ``cache`` defaults to a new, empty cache."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    docs = read_table(spark, data_dir, "documents")
    tokenizer = load_tokenizer(path, ignores_spacing=True)
    counts = count_tokens(
        docs, tokenizer, cache or new_scratch_path(spark, "token-cache")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, fold=2)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out,
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "cross_entropy",
        "rejected",
    )


def quality_sample(
    spark: SparkSession, data_dir: str, max_examples: int = 200_000
) -> DataFrame:
    """Weight documents by similarity to at most ``max_examples`` high-quality examples and resample half the corpus."""
    docs = read_table(spark, data_dir, "documents")
    positives = sample_labelled(
        docs,
        training_labels(spark, data_dir, "quality").filter("label = 1"),
        max_examples,
    )
    resampled = resample(docs, fit_importance(docs, positives))
    return resampled.select(
        "doc_id",
        _is_held_out(LABEL_FOLDS),
        "n_features",
        "log_weight",
        "score",
        "rank",
        "selected",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, with the base and current policies applied to its stored bitmask."""
    ledger = write_new(
        quality_ledger(read_table(spark, data_dir, "documents")),
        new_scratch_path(spark, "quality-ledger"),
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (~BASE_POLICY.keeps(F.col("failures"))).alias("base_failed")
    return with_verdicts(ledger).select(
        "doc_id", *metric_cols, base_failed, "kept", "failures", "policy_version"
    )


def _is_held_out(num_folds: int, fold: int = 0) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )
