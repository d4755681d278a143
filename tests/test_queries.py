"""Run every query on typical, edge-case and empty data, comparing results with its reference SQL where available."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.catalog import QUERIES, REFERENCE_SQL
from tests.compare import assert_matches_sql


def _check_query(spark, name, archive):
    result_df = QUERIES[name](spark, archive)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, REFERENCE_SQL[name], archive)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently and yield their futures, since one small query leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["archive"]) for params in selected_params]
    thread_pool = ThreadPoolExecutor(os.cpu_count())
    yield {
        (name, archive): thread_pool.submit(
            _check_query, spark, name, request.getfixturevalue(archive)
        )
        for name, archive in cases
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "archive", ["small_archive", "awkward_archive", "empty_archive"]
)
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(outcomes, name, archive):
    outcomes[name, archive].result()
