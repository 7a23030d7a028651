"""Command-line interface for the corpus jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from launchcurve.cli import build_parser, run_job
from launchcurve.llm import jobs

JOBS = (
    jobs.remove_toxic,
    jobs.remove_repeated_lines,
    jobs.remove_near_duplicates,
    jobs.remove_contaminated,
    jobs.select_like,
    jobs.mix_sources,
    jobs.score_likelihood,
    jobs.label_languages,
    jobs.measure_tokens,
    jobs.search_vectors,
    jobs.mine_negatives,
    jobs.group_spellings,
    jobs.measure_quality,
    jobs.apply_policy,
    jobs.ablate_policy,
)

HELP = {
    "anchors": "table of vec_id, embedding and label to mine for",
    "band_samples": "samples in each band of a signature",
    "bands": "bands of a signature; texts that agree in one are compared",
    "benchmark": "table of item_id and text",
    "budget_share": "size of the mix, as a multiple of all words",
    "cache": "table of known token counts, which the job extends; it need not exist yet",
    "documents": "table with an integer doc_id and a text",
    "dominance": "how many times as frequent as a variant its form must be",
    "examples": "table of documents to learn from",
    "idf_smoothing": "share of the corpus that is added to every document frequency",
    "keep_share": "share of the documents to draw",
    "ledger": "table that measure-quality wrote",
    "lowest_percent": "least score of a negative, in percent of its positive's",
    "max_epochs": "most times that a document appears",
    "max_score": "probability of being toxic from which a document goes",
    "min_block_chars": "characters from which a repeated block of lines goes",
    "min_count": "occurrences from which a word is listed",
    "min_length": "letters from which a word is listed",
    "negatives": "negatives to find for each positive",
    "neighbours": "vectors to find for each query",
    "output": "location of the result; it must not exist yet",
    "policy": "version of the quality policy",
    "positives": "positives to find for each anchor",
    "queries": "table of vec_id and embedding to search for",
    "scale": "components are multiplied by this and rounded down",
    "seed": "seed of the job's draws",
    "shingle_words": "words in a shingle",
    "threshold": "weighted Jaccard similarity from which two texts are near duplicates",
    "tokenizer": ".json file of the tokenizers library, or SentencePiece .model",
    "vectors": "table of vec_id and embedding to search in",
    "weights": "table of source and weight",
    "window": "consecutive benchmark words that count as a quotation",
    "words_per_hit": "a document goes if one in this many of its words is quoted",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code."""
    parser = build_parser(
        "launchcurve.llm",
        "Prepare a text corpus for training language models.",
        JOBS,
        HELP,
    )
    return run_job(parser, argv, spark)
