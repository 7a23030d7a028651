"""Toxicity scoring using maximal-scoring segments of word log-odds (Ruzzo and Tompa, 1999; Karlin and Altschul, 1993)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchcurve.llm.arrays import chain, flatten_list_array, find_runs, to_list_array
from launchcurve.llm.frames import sample_labelled, scratch_tables, share
from launchcurve.llm.text import ALPHANUMERIC, Words, chunks, sanitized_text

# Dirichlet prior pseudo-counts per word. They are split in proportion to class size,
# so a word with no observations has a neutral score.
PRIOR = 2.0
# A word is scored individually if its log-odds and log-likelihood ratio reach these thresholds (the latter
# is the G-test critical value at the 0.1% level). All other words share one pooled score.
MIN_LOG_ODDS = 2.0
MIN_LOG_LIKELIHOOD = 5.41
# Length of the prefix used as a word's stem. Stems are counted and tested like words, and the higher of the two
# scores applies, so inflections of a toxic word share evidence, including those unseen in training.
STEM_BYTES = 6
# A segment is reported as a passage if its p-value, relative to clean text of the same length, is at most this.
SIGNIFICANCE = 0.05

_PREDICTION_TYPE = "score double, passages array<struct<start long, end long, log_odds double, p_value double>>"


@dataclass(frozen=True)
class Segments:
    """Word spans as parallel arrays: text index, first and last word index, and summed log-odds."""

    texts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Per-class counts of the words and stems associated with toxicity, plus class totals over all terms."""

    words: pd.Index
    toxic: np.ndarray
    clean: np.ndarray
    all_toxic: int
    all_clean: int

    def log_odds(
        self, toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> np.ndarray:
        """Return the smoothed log-odds for the given counts, or 0 for words that use the pooled score."""
        toxic_rate = (self.all_toxic + 1) / (self.all_toxic + self.all_clean + 2)
        scores = np.log(toxic_counts / toxic_rate + PRIOR) - np.log(
            clean_counts / (1 - toxic_rate) + PRIOR
        )
        totals = np.maximum(toxic_counts + clean_counts, 1)
        llr = sum(
            n * np.log(np.maximum(n, 1) / (totals * p))
            for n, p in ((toxic_counts, toxic_rate), (clean_counts, 1 - toxic_rate))
        )
        return np.where(
            (scores >= MIN_LOG_ODDS) & (llr >= MIN_LOG_LIKELIHOOD), scores, 0.0
        )

    def pooled_log_odds(self) -> float:
        """Return the score shared by all other words. It is negative, so segments end where toxic words are sparse."""
        has_score = self.log_odds(self.toxic, self.clean) > 0
        toxic_mass = self.toxic[has_score].sum() / (self.all_toxic + 1)
        clean_mass = self.clean[has_score].sum() / (self.all_clean + 1)
        return math.log1p(-toxic_mass) - math.log1p(-clean_mass)

    def segments(self, words: Words, labels: np.ndarray | None = None) -> Segments:
        """Find all maximal segments. With ``labels``, the texts are training examples and are scored leave-one-out."""
        scores = np.maximum(
            *[self._scores(terms, words.bounds, labels) for terms in _terms(words)]
        )
        positions = np.flatnonzero(scores)
        pooled_score = self.pooled_log_odds()
        text_indices, scores = (
            np.searchsorted(words.bounds, positions, "right") - 1,
            scores[positions],
        )
        rows = [
            (text_indices[start], *segment)
            for start, size in zip(*find_runs(text_indices))
            for segment in maximal_segments(
                positions[start : start + size],
                scores[start : start + size],
                pooled_score,
            )
        ]
        table = np.array(rows, float).reshape(-1, 4)
        return Segments(*table[:, :3].T.astype(np.int64), table[:, 3].copy())

    def _scores(
        self, terms: np.ndarray, bounds: np.ndarray, labels: np.ndarray | None
    ) -> np.ndarray:
        term_indices = self.words.get_indexer(terms.view(np.int64))
        positions = np.flatnonzero(term_indices >= 0)
        term_indices = term_indices[positions]
        text_indices = np.searchsorted(bounds, positions, "right") - 1
        toxic = self.toxic[term_indices]
        clean = self.clean[term_indices]
        if labels is not None:
            pair_ids, _ = pd.factorize(text_indices * len(self.words) + term_indices)
            term_freq = np.bincount(pair_ids)[pair_ids]
            toxic = np.maximum(toxic - term_freq * labels[text_indices], 0)
            clean = np.maximum(clean - term_freq * ~labels[text_indices], 0)
        scores = np.zeros(len(terms))
        scores[positions] = self.log_odds(toxic, clean)
        return scores


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of segment scores in clean text. The maximum over ``n`` words follows a Gumbel distribution."""

    segments_per_word: float
    decay: float

    def log_expected(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log E-value: the log expected number of segments scoring this high in clean text of that length."""
        return np.log(self.segments_per_word * lengths) - self.decay * (
            scores - MIN_LOG_ODDS
        )

    def evidence(
        self, text_indices: np.ndarray, scores: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Sum the negative log E-values of each text's segments with an E-value below 1, and apply ``log1p``."""
        surprisal = np.maximum(-self.log_expected(scores, lengths[text_indices]), 0)
        return np.log1p(np.bincount(text_indices, surprisal, len(lengths)))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        segments = self.lexicon.segments(words)
        evidence = self.chance.evidence(segments.texts, segments.scores, words.counts)
        p_values = -np.expm1(
            -np.exp(
                self.chance.log_expected(segments.scores, words.counts[segments.texts])
            )
        )
        significant = p_values <= SIGNIFICANCE
        text_indices = segments.texts[significant]
        offsets = np.stack(
            [
                words.starts[segments.firsts[significant]],
                words.ends[segments.lasts[significant]],
            ]
        )
        passages = pa.StructArray.from_arrays(
            [
                *words.characters_before(text_indices, offsets),
                segments.scores[significant],
                p_values[significant],
            ],
            ["start", "end", "log_odds", "p_value"],
        )
        scores = _sigmoid(self.intercept + self.slope * evidence)
        passages = to_list_array(
            passages, np.bincount(text_indices, minlength=len(texts))
        )
        return pa.StructArray.from_arrays([scores, passages], ["score", "passages"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> ToxicityModel:
    """Fit word scores and their calibration on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``, which is positive for toxic documents. Null labels and
    labels with no matching document are ignored. If only one class is present, no word is scored and
    every text gets the smoothed fraction of toxic examples. With no examples, every text scores 0.
    """
    with scratch_tables(docs.sparkSession, "toxicity") as materialize:
        examples = sample_labelled(docs, labels, max_examples).select(
            sanitized_text(), (F.col("label") > 0).alias("toxic")
        )
        lexicon = _build_lexicon(materialize(_word_counts(examples)))
    load_lexicon = share(docs.sparkSession, lexicon)

    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_lexicon = load_lexicon()
        for chunk in chunks(batches):
            words = _tokenize(chunk["text"])
            segments = local_lexicon.segments(
                words, chunk["toxic"].to_numpy(zero_copy_only=False)
            )
            scores = to_list_array(
                segments.scores, np.bincount(segments.texts, minlength=len(chunk))
            )
            yield pa.record_batch(
                {"toxic": chunk["toxic"], "length": words.counts, "scores": scores}
            )

    # Duplicate examples produce identical rows, so aggregate them before collecting to the driver.
    scored = examples.mapInArrow(
        score_leave_one_out, "toxic boolean, length long, scores array<double>"
    )
    scored = scored.groupBy(*scored.columns).count().toArrow()
    is_toxic, lengths, counts = (
        scored[name].to_numpy() for name in ("toxic", "length", "count")
    )
    scores, sizes = flatten_list_array(scored["scores"])
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    # Peaks-over-threshold model: clean segments occur at a constant rate, with exponentially distributed
    # excesses. One pseudo-observation shrinks the decay towards 1, its value for exact log-odds.
    excess = np.append(scores[~is_toxic[text_indices]] - MIN_LOG_ODDS, 1.0)
    null_dist = NullDistribution(
        len(excess) / ((lengths * counts)[~is_toxic].sum() + 1), 1 / excess.mean()
    )
    return ToxicityModel(
        lexicon,
        null_dist,
        *_platt_scaling(
            null_dist.evidence(text_indices, scores, lengths), is_toxic, counts
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the significant ``passages`` for each input row.

    Each text is scanned once, in full, for all maximal segments. Their surprisal under the extreme-value
    distribution of clean text is summed and mapped to the probability of a toxic label. A passage has ``start``
    and ``end`` (zero-based character offsets, end exclusive), ``log_odds`` and ``p_value``.

    Null and empty texts have no passages and get the lowest score. IDs are passed through, so they
    may be null or duplicated. Segments are merged only if that increases the sum, so ties stay separate.
    Other input columns may have any names. Empty input returns no rows.
    """
    return docs.select(
        "doc_id", _predict_toxicity(docs, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Requires no shuffle."""
    return docs.where(_predict_toxicity(docs, model)["score"] < threshold)


def maximal_segments(
    positions: np.ndarray, scores: np.ndarray, gap_score: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and sum of every maximal-scoring segment, in linear time.

    The sequence has the positive ``scores`` at the ascending ``positions``, and ``gap_score`` everywhere else.
    """
    # Each entry holds the first and last position, the cumulative score before and after the segment,
    # and the index of the nearest earlier entry with a lower starting score.
    stack: list[tuple[int, int, float, float, int]] = []
    positive_sum = 0.0
    for i, (last, score) in enumerate(zip(positions.tolist(), scores.tolist())):
        low = positive_sum + gap_score * (last - int(positions[0]) - i)
        first, high, prev_index = last, low + score, len(stack) - 1
        positive_sum += score
        while prev_index >= 0:
            prev_first, _, prev_low, prev_high, prev_link = stack[prev_index]
            if prev_low < low:
                if prev_high >= high:
                    break
                first, low = prev_first, prev_low
                del stack[prev_index:]
            prev_index = prev_link
        stack.append((first, last, low, high, prev_index))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    load_model = share(docs.sparkSession, model)

    @F.arrow_udf(_PREDICTION_TYPE)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = load_model()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    local_model.judge(chunk["text"])
                    for chunk in chunks([pa.record_batch({"text": texts})])
                ]
            )

    return predict(sanitized_text())


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), ALPHANUMERIC)


def _terms(words: Words) -> np.ndarray:
    """Return the two lexicon keys of each word: the word hash and the stem."""
    return np.stack([words.hashes(), words.stems(STEM_BYTES)])


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count each word's and stem's occurrences in clean examples and its distinct neighbour pairs in toxic ones.

    Counting distinct contexts keeps the benign words of a heavily duplicated toxic text from appearing toxic.
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = _tokenize(chunk["text"].filter(chunk["toxic"]))
            toxic_terms = _terms(words)
            non_empty = words.counts > 0
            prev_words = np.roll(toxic_terms[0], 1)
            next_words = np.roll(toxic_terms[0], -1)
            prev_words[words.bounds[:-1][non_empty]] = next_words[
                words.bounds[1:][non_empty] - 1
            ] = 0
            clean_terms = _terms(
                _tokenize(chunk["text"].filter(pc.invert(chunk["toxic"])))
            )
            clean_terms, counts = np.unique(clean_terms, return_counts=True)
            context_hashes = np.tile(
                chain(prev_words, next_words).view(np.int64), len(toxic_terms)
            )
            for word, neighbours, clean_count in (
                (
                    toxic_terms.ravel(),
                    context_hashes,
                    np.zeros(toxic_terms.size, np.int64),
                ),
                (clean_terms, pa.nulls(len(clean_terms), pa.int64()), counts),
            ):
                yield pa.record_batch(
                    {
                        "word": word.view(np.int64),
                        "neighbours": neighbours,
                        "clean": clean_count,
                    }
                )

    return (
        examples.mapInArrow(count_terms, "word long, neighbours long, clean long")
        .groupBy("word")
        .agg(
            F.count_distinct("neighbours").alias("toxic"), F.sum("clean").alias("clean")
        )
    )


def _build_lexicon(counts: DataFrame) -> Lexicon:
    toxic_total, clean_total = (
        total or 0 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    # Looser than the scoring threshold, because a word may only reach that under leave-one-out scoring.
    is_candidate = F.col("toxic") / (toxic_total + 1) > math.exp(
        MIN_LOG_ODDS - 1
    ) * F.col("clean") / (clean_total + 1)
    table = counts.where(is_candidate & (F.col("toxic") > 1)).toArrow()
    words, toxic_counts, clean_counts = (
        table[name].to_numpy() for name in ("word", "toxic", "clean")
    )
    return Lexicon(
        pd.Index(words), toxic_counts, clean_counts, toxic_total, clean_total
    )


def _platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope of a logistic curve. Smoothed targets keep them finite when the classes are separable."""
    if not len(evidence):
        return -math.inf, 0.0
    positives = counts[is_toxic].sum()
    negatives = counts[~is_toxic].sum()
    targets = np.where(is_toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(inputs @ weights)
        hessian = (
            inputs.T * counts * predicted * (1 - predicted)
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (counts * (targets - predicted)))
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
