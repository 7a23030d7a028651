"""End-to-end CLI tests for every corpus job."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from launchcurve.llm import cli
from tests.llm import corpus
from tests.llm.test_toxicity import insulting

CLEAN = set(range(200))
TOXIC = set(range(200, 240))
COPY = 240
ALL_DOC_IDS = CLEAN | TOXIC | {COPY}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("jobs")
    texts = [
        insulting(n) if n in TOXIC else corpus.random_text(n % COPY, 100, 300)
        for n in sorted(ALL_DOC_IDS)
    ]
    docs_pdf = pd.DataFrame(
        {"doc_id": sorted(ALL_DOC_IDS), "text": texts, "lang": "en"}
    )
    label = docs_pdf.doc_id.isin(TOXIC).astype(int)
    docs_pdf.assign(label=label, source=label.map({0: "books", 1: "forum"})).to_parquet(
        path / "docs"
    )
    pd.DataFrame({"item_id": [1], "text": [texts[7]]}).to_parquet(path / "benchmark")
    pd.DataFrame({"source": ["books"], "weight": [1.0]}).to_parquet(path / "weights")
    pd.DataFrame(
        {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [0.5, 0.25], [0.0, 1.0]]}
    ).to_parquet(path / "vectors")
    return str(path)


@pytest.mark.parametrize(
    ("command", "ids"),
    [
        ("remove-toxic --examples {folder}/docs", ALL_DOC_IDS - TOXIC),
        ("remove-repeated-lines", ALL_DOC_IDS - {COPY}),
        ("remove-near-duplicates --threshold 0.9", ALL_DOC_IDS - {COPY}),
        ("remove-contaminated --benchmark {folder}/benchmark", ALL_DOC_IDS - {7}),
        ("select-like --examples {folder}/docs --keep-share 1", ALL_DOC_IDS),
        ("mix-sources --weights {folder}/weights", ALL_DOC_IDS - TOXIC),
        ("score-likelihood --examples {folder}/docs", ALL_DOC_IDS),
        ("label-languages --examples {folder}/docs", ALL_DOC_IDS),
        (
            "measure-tokens --tokenizer {tokenizers}/word_bpe_49k.json --cache {folder}/cache",
            ALL_DOC_IDS,
        ),
    ],
)
def test_job_writes_expected_documents(spark, folder, tmp_path, command, ids):
    args = command.format(folder=folder, tokenizers=os.environ["TOKENIZER_DIR"]).split()
    assert (
        cli.main(
            [*args, "--documents", f"{folder}/docs", "--output", f"{tmp_path}/out"],
            spark,
        )
        == 0
    )
    assert set(pd.read_parquet(tmp_path / "out").doc_id) == ids


def test_vector_search_excludes_self_matches(spark, folder, tmp_path):
    path_args = [
        "--queries",
        f"{folder}/vectors",
        "--vectors",
        f"{folder}/vectors",
        "--output",
        f"{tmp_path}/out",
    ]
    assert cli.main(["search-vectors", "--neighbours", "1", *path_args], spark) == 0
    result_pdf = pd.read_parquet(tmp_path / "out")
    assert dict(zip(result_pdf.query_id, result_pdf.vec_id)) == {1: 2, 2: 1, 3: 2}


def test_quality_ledger_is_reused_across_policies_and_ablations(
    spark, folder, tmp_path
):
    document_args = ["--documents", f"{folder}/docs"]
    ledger_args = ["--ledger", f"{tmp_path}/ledger"]
    assert (
        cli.main(["measure-quality", *document_args, "--output", ledger_args[1]], spark)
        == 0
    )
    for version, exit_code in {"1": 0, "2": 0, "3": 1}.items():
        args = [
            "apply-policy",
            *document_args,
            *ledger_args,
            "--policy",
            version,
            "--output",
            f"{tmp_path}/{version}",
        ]
        assert cli.main(args, spark) == exit_code
    assert [len(pd.read_parquet(tmp_path / version)) for version in "12"] == [
        len(ALL_DOC_IDS),
        0,
    ]
    assert (
        cli.main(["ablate-policy", *ledger_args, "--output", f"{tmp_path}/out"], spark)
        == 0
    )
    assert pd.read_parquet(tmp_path / "out")[
        ["rule", "rescued_docs"]
    ].values.tolist() == [["few_letters", len(ALL_DOC_IDS)]]


def test_mine_negatives_and_group_spellings_write_expected_output(spark, tmp_path):
    data = {
        "vec_id": [1, 2, 3],
        "label": [0, 0, 1],
        "embedding": [[1.0], [2.0], [1.75]],
    }
    pd.DataFrame(
        data | {"doc_id": 1, "text": ["colour " * 5, "Color", None]}
    ).to_parquet(tmp_path / "in")
    path_args = [
        "--anchors",
        f"{tmp_path}/in",
        "--vectors",
        f"{tmp_path}/in",
        "--output",
        f"{tmp_path}/triples",
    ]
    assert cli.main(["mine-negatives", "--scale", "4", *path_args], spark) == 0
    assert pd.read_parquet(tmp_path / "triples").values.tolist() == [
        [1, 2, 1, 3, 32, 28]
    ]
    path_args = ["--documents", f"{tmp_path}/in", "--output", f"{tmp_path}/words"]
    assert (
        cli.main(
            ["group-spellings", "--min-length", "5", "--min-count", "1", *path_args],
            spark,
        )
        == 0
    )
    assert list(pd.read_parquet(tmp_path / "words").root) == ["colour"] * 2


@pytest.mark.parametrize(
    ("documents", "output"),
    [("nowhere", "new"), ("weights", "new"), ("docs", "benchmark")],
)
def test_rejects_missing_input_missing_column_or_existing_output(
    spark, folder, documents, output
):
    path_args = [
        "--documents",
        f"{folder}/{documents}",
        "--output",
        f"{folder}/{output}",
    ]
    assert cli.main(["remove-repeated-lines", *path_args], spark) == 1
    assert len(pd.read_parquet(f"{folder}/benchmark")) == 1
