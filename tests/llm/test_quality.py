"""Tests for quality signals against reference SQL and cutoffs against the false rejection bound."""

import math
import random
from pathlib import Path

import pytest

from logweir.llm import quality, queries
from logweir.llm.quality import (
    Rule,
    binomial_cdf,
    calibrate,
    judge_quality,
    text_signals,
)
from tests.llm.support import (
    run_corpus_sql,
    documents,
    create_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, collect_rows, values

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
NOISE_RULES = (Rule("noise", "noise", 1),)


def calibrated(spark, rows: list[tuple]) -> dict:
    """Calibrate (stratum, noise, label) rows per stratum, treating equal noise as duplicate text."""
    schema = "doc_id bigint, stratum string, noise double, quality int"
    signals_df = table(
        spark, schema, [(n, *row) for n, row in enumerate(rows)]
    ).selectExpr("*", "xxhash64(noise) AS text_hash", "false AS base_failed")
    calibration_df = calibrate(
        signals_df.drop("quality"),
        signals_df.select("doc_id", "quality"),
        rules=NOISE_RULES,
    )
    return {row["stratum"]: row for row in collect_rows(calibration_df)}


def test_computes_signal_counts_for_short_texts(spark):
    eight_words = "a b c d e f g h"
    texts = [
        "é 🚢 <b>#1",
        "x\n \n \nx\nx \nx",
        f"{eight_words} - {eight_words} i",
        "z " * 9,
        "z " * 8,
    ]
    signals_df = text_signals(documents(spark, texts), stratum="doc_id")
    assert values(signals_df, "doc_id", *COUNT_COLUMNS) == [
        (0, 2, 8, 3, 0, 0),
        (1, 4, 4, 0, 2, 0),
        (2, 18, 18, 0, 0, 16),
        (3, 9, 9, 0, 0, 9),
        (4, 8, 8, 0, 0, 0),
    ]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 59), (3, 100), (900, 20_000)]
    actual = values(
        table(spark, "k bigint, n bigint", cases), "k", binomial_cdf("k", "n", 0.05)
    )
    for (k, n), (_, probability) in zip(cases, actual):
        expected = sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
        assert probability == pytest.approx(expected, rel=1e-9)


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    # Noise in good documents is exponential with a per-stratum scale. Bad documents overlap it so
    # heavily that minimizing total error would reject over a third of the good documents.
    rng = random.Random(3)
    scales = {f"s{n}": 0.5 + n / 4 for n in range(11)} | {None: 1.0}
    rows = [
        (
            stratum,
            scale * (rng.expovariate(1) if is_good else rng.uniform(1, 6)),
            is_good,
        )
        for stratum, scale in scales.items()
        for is_good in [1] * 400 + [0] * 1000
    ]
    calibration = calibrated(spark, rows)
    assert calibration.keys() == scales.keys()
    for stratum, row in calibration.items():
        assert 0.001 < math.exp(-row["cutoffs"]["noise"] / scales[stratum]) <= 0.05
        assert row["p_value"] <= 0.05 / len(scales)


def test_more_strata_require_more_labels_and_duplicates_count_once(spark):
    # 0.95^59 is just below 0.05.
    minimal_sample = [("a", n / 1000, 1) for n in range(59)]
    assert list(calibrated(spark, minimal_sample)) == ["a"]
    assert not calibrated(spark, minimal_sample + [("b", 0.5, 1)] * 500)


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    labels_df = with_conflicting_columns(
        table(spark, LABELS_SCHEMA, [(4, 1), (4, 0), (1, None), (None, 1)])
    )
    verdicts_df = judge_quality(docs, labels_df)
    assert values(verdicts_df, "n_words", "kept") == [
        *[(0, False)] * 4,
        *[(1, False)] * 2,
        (4, False),
        *[(40, True)] * 4,
        (60_040, True),
    ]
    assert judge_quality(docs.limit(0), labels_df.limit(0)).isEmpty()


def test_query_matches_reference_sql_and_retains_good_documents(spark, sample_dir):
    verdicts = collect_rows(queries.quality_verdicts(spark, sample_dir))
    reference_sql = Path(quality.__file__).with_name("text_signals.sql").read_text()
    assert_same_rows(run_corpus_sql(sample_dir, reference_sql), verdicts)
    assert not any(row["kept"] and row["base_failed"] for row in verdicts)
    labels = {
        row["doc_id"]: row["quality"]
        for row in run_corpus_sql(sample_dir, "FROM labels")
    }
    outcomes = [
        (labels.get(r["doc_id"]), r["kept"]) for r in verdicts if not r["base_failed"]
    ]
    assert outcomes.count((1, False)) <= 0.01 * outcomes.count((1, True))
    assert outcomes.count((0, False)) > 0 or len(labels) < 200
