"""Tests for shard sizes, source stratification and output files."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from logweir.llm import queries
from logweir.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    load_sample_texts,
    table,
)
from tests.support.rows import get_physical_plan, values

GROUP_SIZES = {"hot": 2000, "usual": 700, "small": 83, None: 217, "rare": 3}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, f"text {n}", source)
        for n, source in enumerate(Counter(GROUP_SIZES).elements())
    ]
    return table(spark, "doc_id bigint, text string, source string", rows)


def collect_by_shard(sharded_df, column: str) -> dict[int, list]:
    shards = defaultdict(list)
    for shard, slot, value in values(sharded_df, "shard", "slot", column):
        assert slot == len(shards[shard])
        shards[shard].append(value)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    return shards


def test_shards_and_slot_ranges_preserve_source_distribution(docs):
    shards = collect_by_shard(assign_shards(docs, shards=7), "source")
    assert list(shards) == list(range(7))
    for sources in shards.values():
        for segment in (sources, sources[:50], sources[100:300]):
            for source, size in GROUP_SIZES.items():
                assert abs(segment.count(source) - len(segment) * size / 3003) <= 2


def test_assignment_depends_on_seed_not_partitioning(docs):
    def get_assignments(df, seed: int) -> list[tuple]:
        return values(assign_shards(df, seed=seed), "doc_id", "shard", "slot")

    assert (
        get_assignments(docs.repartition(5), 1)
        == get_assignments(docs, 1)
        != get_assignments(docs, -2)
    )


def test_writes_rows_in_slot_order(docs, tmp_path):
    sharded_df = assign_shards(docs, shards=2)
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_part=400)
    for shard, texts in collect_by_shard(sharded_df, "text").items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part=*/*.parquet"))
        assert len(files) == 4
        assert [
            t for file in files for t in pq.read_table(file)["text"].to_pylist()
        ] == texts


def test_handles_edge_cases_and_empty_input(spark, docs):
    sharded_df = assign_shards(create_edge_case_documents(spark), shards=3)
    assert (
        dict(values(sharded_df.where("rank = 'extra'"), "doc_id", "text"))
        == EDGE_CASE_TEXTS
    )
    assert len(collect_by_shard(sharded_df, "doc_id")) == 3
    assert values(assign_shards(docs.limit(2), shards=5), "slot") == [0, 0]
    assert assign_shards(docs.limit(0)).isEmpty()


def test_query_assigns_every_document_without_python_udfs(spark, sample_dir):
    sharded_df = queries.stratified_shards(spark, sample_dir)
    assert len(collect_by_shard(sharded_df, "doc_id")) == 8
    expected_sizes = {
        d: len((text or "").encode()) + 1
        for d, text in load_sample_texts(sample_dir).items()
    }
    assert dict(values(sharded_df, "doc_id", "size")) == expected_sizes
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)
