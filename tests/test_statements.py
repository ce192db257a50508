"""Tests that each built-in query matches its DuckDB reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tradeflow.plans.catalog import discover_queries, get_reference_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}

# These also run on the synthetic feed of boundaries and ties. Other tests run streaming jobs on it.
BOUNDARY_QUERIES = [
    "window_top_n",
    "quote_flow_leaders",
    "home_currency_ranking",
    "live_score_polls",
    "late_ranking_impact",
    "rewindow_divergence",
    "ranking_forward_returns",
    "feed_silences",
    "repeat_report",
    "watermark_delay_sweep",
    "dedup_ttl_sweep",
    "minute_candles",
    "cumulative_flow",
    "large_trades",
    "asset_home_prices",
]
CASES = [(name, "sample") for name in QUERIES] + [
    (name, "awkward") for name in BOUNDARY_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, tables, awkward_tables):
    """Yield a future per selected case, run concurrently as one small query leaves most cores idle."""
    data_dirs = {"sample": tables, "awkward": awkward_tables}

    def compare(name, dataset):
        query = QUERIES[name]
        assert_matches_sql(
            query(spark, data_dirs[dataset]),
            get_reference_sql(query),
            data_dirs[dataset],
        )

    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
