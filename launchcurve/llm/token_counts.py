"""Token counting with a cache keyed by content digest, so each distinct text is encoded once per tokenizer version."""

from __future__ import annotations

import hashlib
import importlib.metadata
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchcurve.errors import JobError
from launchcurve.llm.arrays import sizes_to_offsets
from launchcurve.llm.frames import (
    Store,
    broadcast_if_small,
    document_key,
    scratch_tables,
    checkpoint_result,
    share,
)
from launchcurve.llm.text import NON_WHITESPACE, Words, chunks, sanitized_text
from launchcurve.operators.grouped import join_group_summary
from launchcurve.sources import files

# Size limit of the per-task word cache, and number of strings passed to the tokenizer library per call.
WORD_CACHE_SIZE = 400_000
ENCODE_BATCH_SIZE = 256

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "content_digest binary, n_tokens long"
# Synthetic text covering whitespace and adjacent characters that tokenizers treat specially.
_PROBE_TEXT = " It's  a\ttest,\r\n\n12 34 e \N{COMBINING ACUTE ACCENT} ΟΔΟΣ 'll\x0b-\x0c- the the "

Encoder = Callable[[list[str]], list[int]]


@dataclass(frozen=True)
class Tokenizer:
    """A serialised tokenizer, and whether it treats ASCII whitespace purely as a word delimiter."""

    library: str
    definition: bytes
    ignores_spacing: bool

    def version(self) -> str:
        """Return a digest of the library, settings and definition that determine token counts."""
        settings = f"{self.library} {importlib.metadata.version(self.library)} {self.ignores_spacing} "
        return hashlib.sha256(settings.encode() + self.definition).hexdigest()

    def encoder(self) -> Encoder:
        """Return a function that counts tokens without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            )
            return lambda texts: [
                len(ids) for ids in processor.encode(texts, num_threads=1)
            ]
        import tokenizers

        # Default to single-threaded encoding, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.definition)
        model.no_truncation()
        model.no_padding()
        return lambda texts: [
            len(encoding)
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ]


def load_tokenizer(path: str, ignores_spacing: bool = False) -> Tokenizer:
    """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` from the submitting machine.

    Set ``ignores_spacing`` for a tokenizer that splits on whitespace and discards it. Texts that differ
    only in whitespace then share a cache entry, and each task encodes each distinct word once. The setting
    is checked against a probe text and rejected if the tokenizer is clearly whitespace-sensitive.
    """
    file = Path(path)
    if file.suffix not in _LIBRARY_BY_EXTENSION:
        raise JobError(f"{path} is neither of {', '.join(_LIBRARY_BY_EXTENSION)}")
    tokenizer = Tokenizer(
        _LIBRARY_BY_EXTENSION[file.suffix], file.read_bytes(), ignores_spacing
    )
    if ignores_spacing:
        full_text_count, *per_word_counts = tokenizer.encoder()(
            [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        if full_text_count != sum(per_word_counts):
            raise JobError(f"the tokens of {path} depend on spacing")
    return tokenizer


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``was_cached`` for each input row.

    ``cache_path`` is a Parquet table of token counts keyed by the SHA-256 of the normalised text and
    partitioned by tokenizer version; it need not exist yet. Only distinct texts that miss the cache are
    encoded, and their counts are appended to it. If there are no misses, only digests are shuffled. The cache
    supports one writer at a time. An interrupted run is safe to retry because duplicate entries are harmless.

    Null texts are treated as empty. Long texts are not truncated. IDs may be null or duplicated. Other columns
    are ignored, regardless of name. Empty input produces an empty result and leaves the cache unchanged.
    """
    spark = docs.sparkSession
    partition_path = files.join(cache_path, f"tokenizer={tokenizer.version()}")
    get_tokenizer = share(spark, tokenizer)

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_tokenizer = get_tokenizer()
        encoder = None
        word_cache = {}
        for chunk in chunks(batches):
            encoder = encoder or task_tokenizer.encoder()
            if task_tokenizer.ignores_spacing:
                counts = _count_by_word(chunk["text"], encoder, word_cache)
            else:
                counts = _count_by_text(chunk["text"].to_pylist(), encoder)
            yield pa.record_batch(
                {"content_digest": chunk["content_digest"], "n_tokens": counts}
            )

    with scratch_tables(spark, "token-counts") as materialize:
        digest = F.unhex(F.sha2(_normalise_text(tokenizer), 256)).alias(
            "content_digest"
        )
        n_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
        )
        digests = materialize(docs.select(document_key(), n_bytes, digest))
        cache_hits = _lookup_cache(digests, partition_path, materialize)
        unique_digests = digests.groupBy("content_digest").agg(
            F.min("key").alias("key")
        )
        cache_misses = materialize(
            unique_digests.join(cache_hits, "content_digest", "left_anti")
        )
        counts = cache_hits.withColumn("was_cached", F.lit(True))
        if not cache_misses.isEmpty():
            uncached_texts = docs.select(document_key(), sanitized_text()).join(
                broadcast_if_small(cache_misses), "key"
            )
            new_counts = materialize(
                uncached_texts.drop("key")
                .mapInArrow(count_partition_tokens, _CACHE_SCHEMA)
                .distinct()
            )
            new_counts.write.parquet(partition_path, mode="append")
            counts = counts.union(new_counts.withColumn("was_cached", F.lit(False)))
        doc_counts = join_group_summary(digests, counts, ["content_digest"])
        return checkpoint_result(
            doc_counts.select("key.doc_id", "n_bytes", "n_tokens", "was_cached")
        )


def _normalise_text(tokenizer: Tokenizer) -> Column:
    """Normalise the text for hashing without changing its token count."""
    if not tokenizer.ignores_spacing:
        return sanitized_text()
    return F.trim(F.regexp_replace(sanitized_text(), r"\s{2,}|[\x09-\x0D]", " "))


def _lookup_cache(
    digests: DataFrame, partition_path: str, materialize: Store
) -> DataFrame:
    """Return deduplicated cache entries for ``digests``. Small batches are broadcast to avoid shuffling the cache."""
    spark = digests.sparkSession
    if not files.glob(spark, partition_path, "*.parquet"):
        return spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    cache_df = spark.read.schema(_CACHE_SCHEMA).parquet(
        files.glob_escape(partition_path)
    )
    lookup_keys = broadcast_if_small(
        materialize(digests.select("content_digest").distinct())
    )
    return materialize(
        cache_df.join(lookup_keys, "content_digest", "left_semi").distinct()
    )


def _count_by_text(texts: list[str], encoder: Encoder) -> list[int]:
    batches = (
        texts[start : start + ENCODE_BATCH_SIZE]
        for start in range(0, len(texts), ENCODE_BATCH_SIZE)
    )
    return [count for batch in batches for count in encoder(batch)]


def _count_by_word(
    texts: pa.Array, encoder: Encoder, word_cache: dict[str, int]
) -> np.ndarray:
    if len(word_cache) > WORD_CACHE_SIZE:
        word_cache.clear()
    words = Words(texts, NON_WHITESPACE)
    dict_encoded = words.strings().dictionary_encode()
    unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    uncached_words = [word for word in unique_words if word not in word_cache]
    word_cache.update(zip(uncached_words, _count_by_text(uncached_words, encoder)))
    counts = np.fromiter(map(word_cache.get, unique_words), np.int64, len(unique_words))
    return np.diff(
        sizes_to_offsets(counts[dict_encoded.indices.to_numpy()])[words.bounds]
    )
