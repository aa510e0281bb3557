"""Tests that every query with an exact SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotelens.queries import catalogue
from tests.awkward import write_edge_case_tables
from tests.comparing import assert_same_rows, run_sql, collect_sql_definitions

DEFINITIONS = collect_sql_definitions()


@pytest.fixture(scope="module")
def setups(spark, spark_at_scale, small_data, medium_data, tmp_path_factory):
    """Pair regular tables with default plans, and edge-case tables with large-scale plans."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_data, edge_case_dir)
    return {
        "ordinary": (spark, medium_data),
        "awkward": (spark_at_scale, str(edge_case_dir)),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Run the selected cases concurrently, since scheduling overhead dominates small jobs."""
    cases = [
        (item.callspec.params["setup"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(setup, name):
        return catalogue()[name](*setups[setup]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("setup", ["ordinary", "awkward"])
def test_query_matches_sql_definition(setups, results, setup, name):
    _, data_dir = setups[setup]
    assert_same_rows(
        results[setup, name].result(), run_sql(DEFINITIONS[name], data_dir)
    )
