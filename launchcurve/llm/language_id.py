"""Language identification with one interpolated Kneser-Ney character model per language (Chen and Goodman, 1998)."""

from __future__ import annotations

import math
import pickle
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcurve.errors import JobError
from launchcurve.llm.arrays import (
    sizes_to_offsets,
    find,
    flatten_list_array,
    mix_hash,
    to_list_array,
)
from launchcurve.llm.frames import BROADCAST_BYTES, scratch_tables, share, uniform
from launchcurve.llm.text import chunks, to_utf8_buffer, sanitized_text

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Fraction of the examples held out to calibrate the confidence and the rejection threshold.
CALIBRATION_SHARE = 0.2
# Above roughly this length, cross-entropy varies with the topic rather than with sampling noise.
STABLE_LENGTH_CHARS = 1000
# Number of characters whose n-grams are held in memory at once.
WINDOW_CHARS = 1 << 21

_MODEL_SCHEMA = "lang string, total binary, fitted binary"
_PREDICTION_SCHEMA = "doc_id long, language string, confidence double, cross_entropy double, rejected boolean"


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model for one language.

    Each level holds one order's sorted n-gram hashes, discounted probabilities, context hashes and backoff weights.
    """

    levels: list[tuple[np.ndarray, ...]]

    @classmethod
    def of_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        levels = []
        while ngrams.size:
            hashes = _hash_ngrams(ngrams)
            contexts, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            n1, n2 = (counts == 1).sum(), (counts == 2).sum()
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            totals = np.bincount(context_ids, counts)
            order = np.argsort(hashes)
            discounted = ((counts - discount) / totals[context_ids])[order]
            levels.insert(
                0,
                (
                    hashes[order],
                    discounted,
                    contexts,
                    discount * np.bincount(context_ids) / totals,
                ),
            )
            # Lower orders use continuation counts: the number of distinct preceding characters.
            _, first_indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(levels)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each row of code points, the probability of the last character given the preceding ones."""
        probs = np.full(len(ngrams), 1 / (sys.maxunicode + 1))
        for length, (hashes, discounted, contexts, backoff) in enumerate(
            self.levels, 1
        ):
            level_probs = find(hashes, discounted, _hash_ngrams(ngrams[:, -length:]))
            probs = (
                level_probs
                + find(
                    contexts, backoff, _hash_ngrams(ngrams[:, -length:-1]), default=1.0
                )
                * probs
            )
        return probs


class NormalisedTexts:
    """Texts normalised to lowercase letters and marks, with each run of other characters collapsed to one space."""

    def __init__(self, texts: pa.Array, order: int):
        prefix, suffix, separator = (
            pa.scalar(" " * count, texts.type) for count in (order - 1, 1, 0)
        )
        padded = pc.binary_join_element_wise(
            prefix, pc.utf8_lower(texts), suffix, separator
        )
        code_points = np.frombuffer(
            to_utf8_buffer(padded)[0].decode().encode("utf-32-le"), "<u4"
        )
        starts = sizes_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
        categories = np.zeros(code_points.max() + 1, np.uint8)
        for code_point in [
            *range(min(len(categories), 128)),
            *pd.unique(code_points[code_points > 127]).tolist(),
        ]:
            categories[code_point] = {"L": 2, "M": 1}.get(
                unicodedata.category(chr(code_point))[0], 0
            )
        categories = categories[code_points]
        keep_mask = categories > 0
        code_points = np.maximum(code_points * keep_mask, ord(" "))
        keep_mask[1:] |= categories[:-1] > 0
        keep_mask[(starts[:, None] + np.arange(order - 1)).ravel()] = True
        self.order = order
        self.points = code_points[keep_mask]
        self.has_letter = np.maximum.reduceat(categories, starts) == 2
        self.lengths = np.add.reduceat(keep_mask, starts, dtype=np.int32).astype(
            np.int64
        ) - (order - 1)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each window's distinct n-grams, and the n-gram id and text id at each position.

        N-grams that end in a text's leading padding belong to no text and get a sentinel id one past the last text.
        """
        num_texts = len(self.lengths)
        segment_ids = (
            np.column_stack([np.full(num_texts, num_texts), np.arange(num_texts)])
            .ravel()
            .astype(np.int32)
        )
        segment_sizes = np.column_stack(
            [np.full(num_texts, self.order - 1), self.lengths]
        ).ravel()
        text_ids = np.repeat(segment_ids, segment_sizes)[self.order - 1 :]
        for start in range(0, len(text_ids), WINDOW_CHARS):
            ngrams = sliding_window_view(self.points, self.order)[
                start : start + WINDOW_CHARS
            ]
            ngram_ids, unique_hashes = pd.factorize(
                _hash_ngrams(ngrams), size_hint=1 << 16
            )
            unique_indices = np.empty(len(unique_hashes), np.int64)
            unique_indices[ngram_ids] = np.arange(len(ngram_ids))
            yield ngrams[unique_indices], ngram_ids, text_ids[
                start : start + WINDOW_CHARS
            ].astype(np.int64)


@dataclass(frozen=True)
class LanguageModels:
    order: int
    models: dict[str, CharacterModel]

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each model, and its length (0 if it has no letters)."""
        normalised = NormalisedTexts(texts, self.order)
        bits = np.zeros((len(texts) + 1, len(self.models)))
        for ngrams, ngram_ids, text_ids in normalised.grams():
            for column, model in enumerate(self.models.values()):
                bits[:, column] -= np.bincount(
                    text_ids, np.log2(model.probabilities(ngrams))[ngram_ids], len(bits)
                )
        return (
            bits[:-1] / np.maximum(normalised.lengths, 1)[:, None],
            normalised.lengths * normalised.has_letter,
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language models with a calibrated inverse temperature, baseline cross-entropies and outlier threshold."""

    languages: LanguageModels
    sharpness: float
    usual_bits: np.ndarray
    limit: float

    def predict(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        entropies, lengths = self.languages.cross_entropies(chunk["text"])
        labels = [*self.languages.models, UNDETERMINED]
        best = np.full(len(chunk), len(labels) - 1)
        confidence = np.zeros(len(chunk))
        bits = np.full(len(chunk), np.nan)
        rejected = np.ones(len(chunk), bool)
        if self.languages.models:
            has_letter = lengths > 0
            entropies = entropies[has_letter]
            lengths = lengths[has_letter]
            best[has_letter], bits[has_letter] = entropies.argmin(
                axis=1
            ), entropies.min(axis=1)
            confidence[has_letter] = np.exp(
                _log_posteriors(entropies, lengths, self.sharpness).max(axis=1)
            )
            is_outlier = (
                _outlier_scores(
                    bits[has_letter] - self.usual_bits[best[has_letter]], lengths
                )
                > self.limit
            )
            rejected[has_letter] = is_outlier | (confidence[has_letter] <= 0.5)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "language": pa.array(labels).take(best),
                "confidence": confidence,
                "cross_entropy": pa.array(bits, from_pandas=True),
                "rejected": rejected,
            }
        )


def fit_languages(
    docs: DataFrame,
    order: int = 4,
    examples_per_language: int = 5_000,
    reject_rate: float = 0.01,
) -> LanguageIdentifier:
    """Train a model for each language in ``lang`` on the ``text`` of a bounded sample of documents.

    Texts are deduplicated and sampled by hash, giving ``examples_per_language`` per language on average, or
    all of a language's texts if it has no more than that. Each model is built in a single task and holds
    every n-gram in its sample; the job fails if the models are too large to broadcast. Confidence and rejection
    are calibrated on a 20% holdout using models trained on the rest, so that about ``reject_rate`` of texts in
    known languages are rejected as outliers. Rows with a null ``lang`` or no letters are ignored.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitized_text()).where(
        F.col("lang").isNotNull()
    )
    sizes = (
        labelled.groupBy("lang")
        .agg(F.count_distinct(F.xxhash64("text")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(sizes) > MAX_LANGUAGES:
        raise JobError(f"lang has more than {MAX_LANGUAGES} values")
    rates = F.create_map(
        *[
            F.lit(item)
            for lang, size in sizes
            for item in (lang, examples_per_language / size)
        ]
    )
    sampled = (
        labelled.where(uniform(F.col("text")) < rates[F.col("lang")])
        if sizes
        else labelled
    )
    is_holdout = uniform(F.col("text"), F.lit("calibration")) < CALIBRATION_SHARE
    with scratch_tables(docs.sparkSession, "language-id") as store:
        examples = store(sampled.distinct().withColumn("calibrates", is_holdout))
        models_df = store(
            _count_ngrams(examples, order)
            .groupBy("lang")
            .applyInArrow(_build_models, _MODEL_SCHEMA)
        )
        languages = _collect_models(models_df, "total", order)
        trial = _collect_models(models_df, "fitted", order)
        return _calibrate(languages, trial, examples.where("calibrates"), reject_rate)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``language``, ``confidence``, ``cross_entropy`` and ``rejected`` for each input row.

    ``language`` is the language with the lowest cross-entropy over the whole text, with ties broken
    by name. ``confidence`` is its calibrated probability among the trained languages. ``rejected`` is
    true if the confidence is at most 0.5, or if the text is an outlier even for the best model, as is
    typical of mixed-language text and unknown languages.

    Null texts and texts without letters are labelled ``und`` and rejected with confidence 0, as are all
    texts if no model was trained. Ids may be null or duplicated. Other columns are not read and may have
    any name. Empty input returns no rows.
    """
    load_identifier = share(docs.sparkSession, identifier)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(load_identifier().predict, chunks(batches))

    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        predict, _PREDICTION_SCHEMA
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points, multiplier in zip(
        ngrams.T, mix_hash(np.arange(1, ngrams.shape[1] + 1)) | 1
    ):
        hashes += np.multiply(code_points, multiplier, dtype=np.uint64)
    return hashes


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language over all examples (``total``) and excluding the holdout (``fitted``)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            groups = (
                chunk.select(["lang", "calibrates"])
                .to_pandas()
                .groupby(["lang", "calibrates"])
            )
            for (lang, is_holdout), row_indices in groups.indices.items():
                texts = NormalisedTexts(chunk["text"].take(row_indices), order)
                for ngrams, ngram_ids, text_ids in texts.grams():
                    counts = np.bincount(
                        ngram_ids[np.append(texts.has_letter, False)[text_ids]],
                        minlength=len(ngrams),
                    )
                    ngrams = ngrams[counts > 0].astype(np.int32)
                    counts = counts[counts > 0]
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": to_list_array(
                                ngrams.ravel(), np.full(len(counts), order)
                            ),
                            "total": counts,
                            "fitted": counts * (not is_holdout),
                        }
                    )

    partial_counts = examples.mapInArrow(
        count_partition, "lang string, gram array<int>, total long, fitted long"
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("total").alias("total"), F.sum("fitted").alias("fitted")
    )


def _build_models(counts: pa.Table) -> pa.Table:
    """Build one language's final and trial models from its n-gram counts and serialise their levels."""
    ngrams = (
        flatten_list_array(counts["gram"])[0].astype(np.uint32).reshape(len(counts), -1)
    )
    serialised = {}
    for column in ("total", "fitted"):
        freqs = counts[column].to_numpy()
        serialised[column] = [
            pickle.dumps(
                CharacterModel.of_counts(ngrams[freqs > 0], freqs[freqs > 0]).levels
            )
        ]
    return pa.table({"lang": counts["lang"][:1], **serialised})


def _collect_models(models_df: DataFrame, column: str, order: int) -> LanguageModels:
    if (
        size := models_df.agg(F.sum(F.length(column))).first()[0] or 0
    ) > BROADCAST_BYTES:
        raise JobError(
            f"language models of {size:,} bytes are too large to broadcast; learn from fewer examples"
        )
    levels = {
        lang: pickle.loads(serialised)
        for lang, serialised in models_df.select("lang", column).collect()
    }
    return LanguageModels(
        order,
        {lang: CharacterModel(levels[lang]) for lang in sorted(levels) if levels[lang]},
    )


def _calibrate(
    languages: LanguageModels,
    trial: LanguageModels,
    holdout: DataFrame,
    reject_rate: float,
) -> LanguageIdentifier:
    """Calibrate on examples held out from the trial models. If there are none, outlier rejection is disabled."""
    load_models = share(holdout.sparkSession, trial)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = load_models()
        for chunk in chunks(batches):
            entropies, lengths = models.cross_entropies(chunk["text"])
            bits = to_list_array(
                entropies.ravel(), np.full(len(chunk), entropies.shape[1])
            )
            yield pa.record_batch(
                {"lang": chunk["lang"], "length": lengths, "bits": bits}
            )

    scored = holdout.mapInArrow(
        score_partition, "lang string, length long, bits array<double>"
    )
    scored = scored.where(
        F.col("lang").isin(list(trial.models)) & (F.col("length") > 0)
    ).toArrow()
    if not len(scored):
        return LanguageIdentifier(
            languages, 1.0, np.zeros(len(languages.models)), math.inf
        )
    langs = scored["lang"].to_numpy()
    lengths = scored["length"].to_numpy()
    entropies = flatten_list_array(scored["bits"])[0].reshape(len(scored), -1)
    is_true_lang = langs[:, None] == np.array(list(trial.models), object)

    def loss(sharpness: float) -> float:
        # Label smoothing keeps the sharpness finite when every example is classified correctly.
        targets = is_true_lang + 1 / (len(scored) + 1) / len(trial.models)
        return -(targets * _log_posteriors(entropies, lengths, sharpness)).sum()

    bits = pd.Series(entropies[is_true_lang])
    baseline = (
        bits.groupby(langs)
        .median()
        .reindex(list(languages.models))
        .fillna(bits.median())
    )
    scores = np.sort(
        _outlier_scores(bits.to_numpy() - baseline[langs].to_numpy(), lengths)
    )
    # With too few examples to estimate the quantile, set the threshold well above the highest outlier score.
    rank = math.ceil((1 - reject_rate) * (len(scores) + 1))
    limit = (
        scores[rank - 1]
        if rank <= len(scores)
        else scores[-1] + max(np.ptp(scores), 10)
    )
    return LanguageIdentifier(
        languages,
        min(np.geomspace(0.01, 10, 61), key=loss),
        baseline.to_numpy(),
        float(limit),
    )


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    logits = -sharpness * _outlier_scores(
        entropies - entropies.min(axis=1, keepdims=True), lengths[:, None]
    )
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _outlier_scores(excess_bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Divide excess cross-entropy by its typical spread, which is larger for short texts."""
    return excess_bits / np.sqrt(1 / lengths + 1 / STABLE_LENGTH_CHARS)
