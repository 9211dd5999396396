"""Check that each query preserves the output schema its users rely on, even on empty input."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from logweir.plans.catalog import all_queries
from tests.support.rows import DATASETS, add_data_file

_LINES = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
EXPECTED_COLUMNS = dict(line.split(": ") for line in _LINES)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request) -> dict[str, Future]:
    """Run the selected queries on empty datasets and return a future for each output schema."""
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    for dataset in DATASETS:
        add_data_file(empty_dir, [], dataset)

    def run_query(name: str) -> str:
        result_df = all_queries()[name](spark.newSession(), empty_dir)
        result_df.collect()
        return ", ".join(f"{column} {dtype}" for column, dtype in result_df.dtypes)

    module_items = [item for item in request.session.items if item.path == request.path]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (i.callspec.params["name"] for i in module_items)
        }


@pytest.mark.parametrize("name", all_queries())
def test_query_returns_expected_schema(results, name):
    assert results[name].result() == EXPECTED_COLUMNS[name]
