"""Builders for small test corpora. All texts, insults and corrupted bytes here are synthetic test data."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "score",
    "size",
    "label",
    "node",
    "digest",
    "removed",
    "row",
    "_group",
    "verdict",
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a two-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def whitespace_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def alphanumeric_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "?! ... 42"),
    (
        9005,
        "ÉCOLE École\N{NO-BREAK SPACE}école 가나다 🎬 e\N{COMBINING ACUTE ACCENT} \x00 İ <|endoftext|> <|ENDOFTEXT|>",
    ),
    (9006, "a repeated row with enough words in it"),
    (9006, "a repeated row with enough words in it"),
    (9006, "the same id over another text altogether"),
    (None, "a row that has no id at all"),
    (-(2**62), "y" * 3000),
    (2**62, random_text(99, 30_000)),
]
