"""Tests for the utilities shared by the corpus operators."""

from pathlib import Path

import pyarrow as pa

from logweir.llm import corpus
from logweir.llm.corpus import scratch, stage, text_blocks
from logweir.llm.ranks import add_group_rank
from tests.support.rows import values


def get_input_files(df) -> list[Path]:
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_scratch_deletes_intermediate_files_and_keeps_result(spark):
    with scratch(spark) as retain:
        with scratch(spark) as retain_inner:
            intermediate_df = retain_inner(stage(spark.range(3)))
        intermediate_files = get_input_files(intermediate_df)
        result_df = retain(intermediate_df)
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert values(result_df, "id") == [0, 1, 2]


def test_text_blocks_splits_by_text_size_and_preserves_all_rows(monkeypatch):
    monkeypatch.setattr(corpus, "BLOCK_BYTES", 10)
    texts = ["abcdef", None, "ghij", "x" * 35, "", "k"]
    batch = pa.record_batch({"text": texts})
    blocks = [block["text"].to_pylist() for block in text_blocks([batch[:0], batch])]
    assert blocks == [texts[:3], texts[3:4], texts[4:]]


def test_group_ranks_are_consecutive_across_blocks(spark):
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 3)) AS key"
    )
    ranked_df = add_group_rank(df, ["key"], "id DIV 70", ["id"])
    assert values(ranked_df, "id", "rank", "total") == [
        (n, n // 3, 300) for n in range(900)
    ]
