"""End-to-end pipeline tests on a corpus with injected test cases for each stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from launchcurve.errors import JobError
from launchcurve.llm.frames import scratch_tables
from launchcurve.llm.queries import read_table
from tests.llm import corpus
from tests.llm.test_toxicity import insulting

CLEAN_DOCS = [
    (doc_id, corpus.random_text(doc_id, 100, 300), "en", "ab"[doc_id % 2])
    for doc_id in range(200)
]
TOXIC_DOCS = [(doc_id, insulting(doc_id), "en", "a") for doc_id in range(200, 250)]
BENCHMARK_QUESTION = corpus.random_text(1000, 20)
ARTICLE_PARAGRAPHS = [corpus.random_text(2000 + i, 40, 300) for i in range(4)]
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, f"{CLEAN_DOCS[1][1]}\n{CLEAN_DOCS[5][1]}\nonly this line is its own"),
    (302, corpus.apply_random_edits(CLEAN_DOCS[2][1], 0, 1)),
    (303, f"{corpus.random_text(1001, 50)} {BENCHMARK_QUESTION}"),
    (304, "\n".join(ARTICLE_PARAGRAPHS)),
    (
        305,
        "\n".join(
            [
                *ARTICLE_PARAGRAPHS[:3],
                corpus.apply_random_edits(ARTICLE_PARAGRAPHS[3], 0, 2),
            ]
        ),
    ),
    (
        306,
        "\n".join(
            [*ARTICLE_PARAGRAPHS[:2], corpus.apply_random_edits(CLEAN_DOCS[3][1], 0, 1)]
        ),
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs_df = corpus.make_documents_df(
        spark, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + corpus.EDGE_CASE_ROWS
    )
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{path}/documents.parquet"
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id >= 200)) for doc_id in range(240)],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs_df, sf_dir):
            assert docs_df.dtypes == read_table(spark, folder, "documents").dtypes
            stage_inputs.append(docs_df.collect())
            return stage(spark, docs_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mix_rows = corpus_pipeline.run(spark, folder).orderBy("mix_position").collect()

    ids_by_stage = [{row.doc_id for row in rows} for rows in stage_inputs]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(200, 250)), {300}, {302, 305, 306, 9002}, {303}]
    assert [
        (row.text, row.n_chars) for row in stage_inputs[-1] if row.doc_id == 301
    ] == [("only this line is its own", 25)]
    assert (
        {row[:4] for row in stage_inputs[-1]}
        >= {row[:4] for row in mix_rows}
        >= set(CLEAN_DOCS)
    )
    for row, next_row in zip(mix_rows, mix_rows[1:]):
        assert next_row.mix_position == row.mix_position + len(
            corpus.whitespace_tokens(row.text)
        )


def test_empty_input_returns_no_rows_at_every_stage(spark, folder):
    with scratch_tables(spark, "empty") as materialize:
        docs_df = materialize(read_table(spark, folder, "documents").limit(0))
        for _, stage in corpus_pipeline.STAGES:
            docs_df = materialize(stage(spark, docs_df, folder))
            assert docs_df.isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    calls, work_dir = [], f"{tmp_path}/work"

    def make_filter_stage(factor: int):
        def stage(spark, docs_df, sf_dir):
            calls.append(factor)
            return docs_df.filter(
                F.raise_error("stopped").isNull()
                if calls == [2, 3]
                else F.col("doc_id") % factor != 0
            )

        return f"without multiples of {factor}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(factor) for factor in (2, 3, 5)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, folder, f"{tmp_path}/mix", work_dir)
    result_df = corpus_pipeline.run(spark, folder, f"{tmp_path}/mix", work_dir)
    assert calls == [2, 3, 3, 5]
    assert sorted(row.doc_id for row in result_df.filter("doc_id < 20").collect()) == [
        1,
        7,
        11,
        13,
        17,
        19,
    ]

    with pytest.raises(JobError, match="already stored"):
        corpus_pipeline.run(spark, folder, f"{tmp_path}/mix", work_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(factor) for factor in (2, 7, 5)]
    )
    with pytest.raises(JobError, match="other documents or stages"):
        corpus_pipeline.run(spark, folder, work=work_dir)
