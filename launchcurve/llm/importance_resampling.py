"""Select documents similar to a target corpus by importance resampling on hashed n-grams (Xie et al., 2023)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.llm.arrays import chain
from launchcurve.llm.frames import (
    broadcast_if_small,
    document_key,
    with_document_key,
    scratch_tables,
    checkpoint_result,
    share,
    uniform,
    with_running_total,
)
from launchcurve.llm.text import WITH_PUNCTUATION, Words, chunks, sanitized_text

_WEIGHT_SCHEMA = (
    "key struct<doc_id long, text_hash long>, n_features long, log_weight double"
)


def fit_importance(
    raw: DataFrame, target: DataFrame, bucket_bits: int = 16, prior: float = 10.0
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each of ``2 ** bucket_bits`` hash buckets.

    Both models are bags of hashed unigrams and bigrams over lowercased words and punctuation runs,
    counted over the full text of every document. The target model is smoothed toward the raw distribution
    with an average of ``prior`` pseudocounts per bucket, so an empty target gives ratios of 1.
    """
    raw_counts = _bucket_counts(raw, 1 << bucket_bits)
    target_counts = _bucket_counts(target, 1 << bucket_bits)
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_target_counts = target_counts + prior * len(raw_probs) * raw_probs
    return np.log(smoothed_target_counts / smoothed_target_counts.sum() / raw_probs)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, keep_share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample a ``keep_share`` fraction of the rows without replacement, in proportion to their importance weights.

    A text's weight is the ratio of its probabilities under the target and raw models. The log weight sums
    its features' log ratios without length normalization, so long texts fall at both extremes of the ranking.
    Sampling adds Gumbel noise and takes the exact top k; the noise is hash-based, so reruns are deterministic.

    Returns one row per input row with ``key``, ``doc_id``, ``n_features``, ``log_weight``, its sigmoid ``score``,
    the 1-based sampling ``rank``, and ``selected``. Null and empty texts have no features, a null weight and
    a score of 0; they rank last and are never selected. Ties are broken by the smaller id, nulls first.
    Duplicate rows get consecutive ranks. Other input columns may have any name. Empty input gives an empty result.
    """
    load_ratios = share(docs.sparkSession, log_ratios)

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = load_ratios()
        for chunk in chunks(batches):
            features, doc_indices = _hash_features(chunk["text"], len(ratios))
            counts = np.bincount(doc_indices, minlength=len(chunk))
            weights = pa.array(
                np.bincount(doc_indices, ratios[features], len(chunk)),
                pa.float64(),
                mask=counts == 0,
            )
            yield pa.record_batch(
                {"key": chunk["key"], "n_features": counts, "log_weight": weights}
            )

    with scratch_tables(docs.sparkSession, "resampling") as store:
        weighted = store(
            docs.select(document_key(), sanitized_text()).mapInArrow(
                compute_weights, _WEIGHT_SCHEMA
            )
        )
        gumbel_noise = -F.log(-F.log(uniform(F.col("key"), F.lit(seed))))
        perturbed = weighted.withColumn("priority", F.col("log_weight") + gumbel_noise)
        ranked = with_running_total(
            perturbed, "rank", F.lit(1), [F.desc_nulls_last("priority"), "key"], store
        )
        score = F.coalesce((1 + F.tanh(F.col("log_weight") / 2)) / 2, F.lit(0.0)).alias(
            "score"
        )
        is_selected = (F.col("rank") <= round(keep_share * weighted.count())) & (
            F.col("n_features") > 0
        )
        return checkpoint_result(
            ranked.select(
                "key",
                "key.doc_id",
                "n_features",
                "log_weight",
                score,
                "rank",
                is_selected.alias("selected"),
            )
        )


def filter_selected(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the rows selected by ``resample``, unchanged. Duplicate rows are kept or dropped together."""
    selected_keys = checkpoint_result(selection.filter("selected").select("key"))
    return (
        with_document_key(docs)
        .join(broadcast_if_small(selected_keys), "key", "left_semi")
        .select("document.*")
    )


def _hash_features(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source document index of every unigram and bigram."""
    words = Words(pc.utf8_lower(texts), WITH_PUNCTUATION)
    hashes = words.hashes()
    doc_indices = words.owners()
    is_same_doc = doc_indices[1:] == doc_indices[:-1]
    features = np.concatenate([hashes, chain(hashes[:-1], hashes[1:])[is_same_doc]])
    return features.view(np.int64) & (num_buckets - 1), np.concatenate(
        [doc_indices, doc_indices[1:][is_same_doc]]
    )


def _bucket_counts(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for chunk in chunks(batches):
            counts += np.bincount(
                _hash_features(chunk["text"], num_buckets)[0], minlength=num_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_features, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), num_buckets
    )
