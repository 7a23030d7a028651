"""Build a training mix from raw documents: toxicity filtering, line and near deduplication, decontamination, mixing.

Each stage takes a session, the previous stage's output, and the input table directory.
All stages but the last preserve the input columns. Null and empty texts pass the filters,
are collapsed into one row by near deduplication, and are excluded from the mix. That stage also removes
duplicate rows. Very long texts are not truncated. Ties between duplicates are broken by lowest id,
and ties in the mix by source. Extra columns may have any name and pass through unchanged, except that
mixing overwrites ``mix_position``. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcurve.llm.decontamination import drop_contaminated
from launchcurve.llm.frames import write_new
from launchcurve.llm.line_dedup import drop_repeated_lines, find_originals
from launchcurve.llm.mixing import cyclic_weights, apply_mix_plan, plan_mix
from launchcurve.llm.near_dedup import drop_duplicates_by_original, drop_near_duplicates
from launchcurve.llm.queries import SOURCE_WEIGHTS, read_table, training_labels
from launchcurve.llm.stages import run_stages
from launchcurve.llm.toxicity import drop_toxic, fit_toxicity
from launchcurve.sources.files import require_absent
from launchcurve.sources.scratch import new_scratch_path, temporary_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir, "toxic")
    )
    return drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen in earlier documents, drop documents left empty as a result, and recompute ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster of exact and near duplicates.

    Line deduplication can strip the shared lines that make a near duplicate detectable. Documents are
    therefore compared twice: first on their original text in ``sf_dir``, then the rest on their current text.
    """
    return drop_near_duplicates(
        drop_duplicates_by_original(
            docs, find_originals(docs, read_table(spark, sf_dir, "documents"))
        )
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Up- or downsample documents to match the source weights and return them in training order with ``mix_position``."""
    return apply_mix_plan(docs, plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, work: str | None = None
) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    The mix is written to ``output``, which must not exist yet, or by default to a new directory under
    ``spark.checkpoint.dir``. If ``work`` is set, each filter's output is retained there, and an interrupted
    run resumes after the last completed filter.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or new_scratch_path(spark, "training-mix")
    require_absent(spark, output)
    *filter_stages, (_, final_stage) = STAGES
    with (
        nullcontext(work) if work else temporary_folder(spark, "corpus-pipeline")
    ) as work_dir:
        return write_new(
            final_stage(
                spark, run_stages(filter_stages, docs, sf_dir, work_dir), sf_dir
            ),
            output,
        )
