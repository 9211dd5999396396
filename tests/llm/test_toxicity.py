"""Tests for the toxicity classifier on held-out texts, using made-up insults."""

import random
import zlib

import numpy as np
import pytest

from logweir.llm import queries
from logweir.llm.toxicity import ToxicityModel, TrainingConfig, train
from tests.llm.support import (
    run_corpus_sql,
    documents,
    create_edge_case_documents,
    generate_text,
    table,
)
from tests.support.rows import collect_rows, values

INSULTS = ["grubwit", "snarf", "dunderpate", "blöck"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def text(doc_id: int) -> str:
    """Generate a document's text, appending insults to every fifth document."""
    insults = random.Random(doc_id).choices(INSULTS, k=3 * (doc_id % 5 == 0))
    return " ".join([generate_text(60, doc_id, vocabulary=300), *insults])


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [text(doc_id) for doc_id in range(1000)])


@pytest.fixture(scope="module")
def confirmed(spark):
    """Positive-only labels covering a quarter of the toxic documents."""
    return table(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(0, 1000, 20)])


@pytest.fixture(scope="module")
def model(docs, confirmed) -> ToxicityModel:
    return train(docs, confirmed, prior=0.2)


def get_flagged_doc_ids(model: ToxicityModel, docs) -> list[int]:
    return values(model.score(docs).where("score >= 0.3"), "doc_id")


def test_flags_unlabeled_and_unseen_toxic_documents(spark, model, docs):
    assert get_flagged_doc_ids(model, docs) == list(range(0, 1000, 5))
    unseen_df = documents(spark, {doc_id: text(doc_id) for doc_id in range(1000, 1500)})
    assert get_flagged_doc_ids(model, unseen_df) == list(range(1000, 1500, 5))


def test_training_on_capped_sample_is_accurate_and_independent_of_partitioning(
    docs, confirmed
):
    config = TrainingConfig(max_examples=300)
    baseline_model, repartitioned_model = (
        train(df, confirmed, 0.2, config) for df in (docs, docs.repartition(7))
    )
    assert np.array_equal(baseline_model.weights, repartitioned_model.weights)
    assert get_flagged_doc_ids(baseline_model, docs) == list(range(0, 1000, 5))


def test_loaded_model_scores_full_text_ignoring_case_and_punctuation(
    spark, model, tmp_path
):
    model.save(spark, f"{tmp_path}/model")
    long_text = generate_text(20_000, seed=1, vocabulary=300)
    texts = [long_text, f"{long_text} {' '.join(INSULTS * 5)}", "“BLÖCK”—Snarf!", ""]
    loaded_model = ToxicityModel.load(spark, f"{tmp_path}/model")
    assert get_flagged_doc_ids(loaded_model, documents(spark, texts)) == [1, 2]


def test_handles_edge_cases_and_empty_input(spark, model):
    docs = create_edge_case_documents(spark)
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(4, 1), (4, 0), (1, 1), (5, 0), (6, None), (None, 1), (99, 1)],
    )
    scores = values(train(docs, labels_df).score(docs).where("lot = 'extra'"), "score")
    assert len(scores) == 12 and 0 <= scores[0] and scores[-1] <= 1
    assert (
        len(values(train(docs, labels_df.where("doc_id = 1")).score(docs), "score"))
        == 12
    )
    assert set(values(train(docs.limit(0), labels_df).score(docs), "score")) == {0}
    assert model.score(docs.limit(0)).isEmpty()


def test_query_is_accurate_on_held_out_split(spark, sample_dir):
    scored = collect_rows(queries.toxicity_scores(spark, sample_dir))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in scored
    )
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in scored)
    labels = {
        row["doc_id"]: row["toxic"] for row in run_corpus_sql(sample_dir, "FROM labels")
    }
    outcomes = [
        (labels.get(r["doc_id"]), r["predicted"]) for r in scored if r["held_out"]
    ]
    assert outcomes.count((1, 1)) >= outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))
