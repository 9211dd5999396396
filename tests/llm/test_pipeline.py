"""Tests for the corpus pipeline stages using synthetic documents."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logweir.llm.corpus import DOCUMENTS, stage
from logweir.session import get_shared_folder
from logweir.sources.files import Folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    generate_text,
    table,
)
from tests.llm.test_packing import read_tokenizer_definition
from tests.support.rows import values

QUESTION = generate_text(20, seed=999)
EMAIL_ADDRESS = "jo.doe@mail.test"


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    clean = {n: generate_text(80, n) for n in range(100, 200)}
    toxic = {n: f"{generate_text(80, n)} grubwit snarf" for n in range(200, 230)}
    special_cases = {
        300: clean[100],
        301: f"{clean[101]} extra",
        302: f"{generate_text(80, 302)} {QUESTION}",
        303: f"{generate_text(80, 303)} {EMAIL_ADDRESS}",
        # Retained because its toxic near-duplicate is filtered out before deduplication.
        304: generate_text(80, 200),
    }
    return clean | toxic | special_cases


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts) -> str:
    path = tmp_path_factory.mktemp("corpus")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in DOCUMENTS.fields.items()
    )
    tables = {
        "documents": table(
            spark, schema, [(n, t, "en", "web", len(t)) for n, t in texts.items()]
        ),
        "labels": table(
            spark,
            "doc_id bigint, toxic int",
            [(n, int(n >= 200)) for n in range(101, 230, 2)],
        ),
        "benchmark": table(spark, "item_id bigint, text string", [(1, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_packed_sequences_contain_exactly_the_clean_documents(spark, folder, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    decoded_texts = {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in values(corpus_pipeline.run(spark, folder), "doc_id", "ids")
    }
    masked = decoded_texts.pop(303)
    assert (
        masked.startswith(generate_text(80, 303))
        and "@" in masked
        and EMAIL_ADDRESS not in masked
    )
    assert decoded_texts == {
        doc_id: texts[doc_id] for doc_id in [*range(100, 200), 304]
    }


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    attempted = []
    conditions = ["doc_id >= 300", "raise_error('power cut') IS NULL", "doc_id < 302"]

    def apply_next_filter(spark, docs, sf_dir):
        attempted.append(conditions[len(attempted)])
        return stage(docs).where(attempted[-1])

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", apply_next_filter), ("second", apply_next_filter)],
    )
    shared_folder = Folder(spark, get_shared_folder(spark))
    initial_entries = set(shared_folder.names("*"))
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    for _ in range(2):
        assert values(corpus_pipeline.run(spark, folder, str(tmp_path)), "doc_id") == [
            300,
            301,
        ]
    assert attempted == conditions and set(shared_folder.names("*")) == initial_entries


@pytest.mark.parametrize("keep", [True, False])
def test_every_stage_handles_edge_cases_and_empty_input(spark, folder, keep):
    docs = create_edge_case_documents(spark).where(str(keep))
    *filters, (_, pack) = corpus_pipeline.STAGES
    expected_counts = {
        "toxicity": 12,
        "near_duplicates": 7,
        "decontamination": 8,
        "personal_data": 12,
    }
    for name, apply_filter in filters:
        filtered_df = stage(apply_filter(spark, docs, folder))
        assert dict(filtered_df.dtypes) == DOCUMENTS.fields
        assert filtered_df.count() == keep * expected_counts[name]
    first_chunks_df = pack(spark, docs, folder).where("piece = 0")
    assert values(first_chunks_df, "doc_id") == keep * sorted(EDGE_CASE_TEXTS)
