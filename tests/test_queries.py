"""Tests that each query with a reference SQL statement matches its result on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from fleetpulse.queries.statements import (
    COLUMNS_OMITTED_FROM_SQL,
    load_statement,
    list_statement_files,
)
from tests.compare import assert_matches_sql
from tests.odd_extract import write_edge_case_extract

QUERIES = {
    name: getattr(import_module(f"fleetpulse.queries.{path.parent.name}"), name)
    for name, path in list_statement_files().items()
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def comparisons(request, spark, tmp_path_factory):
    """Run the selected comparisons concurrently, since Spark planning and scheduling dominate on small data."""
    if request.param == "sample":
        data_dir = request.getfixturevalue("sample_data") / "sf0.001"
    else:
        write_edge_case_extract(data_dir := tmp_path_factory.mktemp("odd"))

    def compare_with_sql(name: str) -> None:
        result_df = QUERIES[name](spark, str(data_dir))
        assert_matches_sql(
            result_df,
            load_statement(name),
            str(data_dir),
            COLUMNS_OMITTED_FROM_SQL.get(name, ()),
        )

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_queries = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_with_sql, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
