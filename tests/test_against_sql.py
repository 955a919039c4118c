"""Check that every query with reference SQL matches DuckDB's columns, types and rows."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from harvane.catalog import QUERIES, find_sql_files
from tests.comparison import assert_same_result, run_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]
GENERATED_DATASETS = ["awkward_dir", "empty_dir"]
DATASETS = ["sample_dir", *GENERATED_DATASETS]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a mapping of selected test cases to futures of their Spark and DuckDB results.

    Small queries spend most of their time waiting, so they run concurrently.
    """
    available_datasets = (
        DATASETS if "TEST_DATA_DIR" in os.environ else GENERATED_DATASETS
    )
    data_dirs = {
        dataset: request.getfixturevalue(dataset) for dataset in available_datasets
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]

    def run_query_and_reference(name, dataset):
        return QUERIES[name](spark, data_dirs[dataset]).toArrow(), run_reference_sql(
            data_dirs[dataset], name
        )

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(run_query_and_reference, *case)
        for case in selected_cases
        if case[1] in data_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_equals_its_sql(request, results, name, dataset):
    request.getfixturevalue(dataset)
    assert_same_result(*results[name, dataset].result())


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*QUERIES_WITH_SQL, "runtime_cost_model"})
)
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1.0]},
        {"a": [1.0, 2.001]},
        {"a": [1.0, None]},
        {"a": [1, 2]},
        {"b": [1.0, 2.0]},
    ],
)
def test_assert_same_result_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_result(pa.table({"a": [1.0, 2.0]}), pa.table(other))
