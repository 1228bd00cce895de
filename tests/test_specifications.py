"""Test that each query with a SQL specification returns the same result as that specification."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stayweave import specs
from stayweave.registry import discover_queries
from tests.support import (
    assert_same_table,
    create_duckdb_connection,
    plan_of,
    recorded_writes,
)

QUERIES = discover_queries()
QUERIES_WITH_SPECS = sorted(set(QUERIES) & set(specs.names()))

# Physical plan operators that compare every pair of rows or evaluate Python UDFs.
FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def run(spark, name, folder):
    result = QUERIES[name](spark, folder)
    return result.toArrow(), plan_of(result)


def compute_expected_table(name, folder):
    return (
        create_duckdb_connection(folder)
        .sql(specs.load_specification(name))
        .to_arrow_table()
    )


@pytest.fixture(scope="module")
def written():
    with recorded_writes() as dfs:
        yield dfs


@pytest.fixture(scope="module")
def results(spark, odd_dir, written, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        names = (item.callspec.params["name"] for item in selected)
        return {name: pool.submit(run, spark, name, odd_dir) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec(results, odd_dir, name):
    actual, plan = results[name].result()
    assert actual.num_rows > 0
    assert_same_table(actual, compute_expected_table(name, odd_dir))
    assert [node for node in FORBIDDEN_PLAN_OPERATORS if node in plan] == []


def test_written_tables_use_no_forbidden_plan_operators(written):
    with ThreadPoolExecutor(6) as pool:
        plans = list(pool.map(plan_of, written))
    assert [
        plan for plan in plans if any(node in plan for node in FORBIDDEN_PLAN_OPERATORS)
    ] == []


def assert_queries_match_specs(spark, names, folder):
    with ThreadPoolExecutor(6) as pool:
        for name, (actual, _) in zip(
            names, pool.map(lambda name: run(spark, name, folder), names)
        ):
            assert_same_table(actual, compute_expected_table(name, folder))


# Together, these cover every salted join and sliced scan in the queries that have specifications.
SALTED_OR_SLICED = {
    "catalog": """build_catalog collect_offers update_catalog_incrementally apply_match_verdicts
        merge_duplicate_masters listing_history join_prices""",
    "matching": """match_listings_to_masters match_names_by_edit_distance match_by_street_address
        approx_similar_names best_master_per_listing assign_one_to_one cluster_hotel_records
        match_rule_accuracy learn_name_rewrite_rules""",
    "prices and quality": """market_price_summary price_outliers value_frontier validate_sources
        listing_funnel stale_offers suggest_locality_aliases attribute_conflicts complete_master_records
        consensus_star_ratings""",
    "search": """search_batch search_by_hotel_name recommend_similar_hotels empty_search_report
        hotel_impressions price_at_search_time""",
    "streams": "stream_listing_links stream_first_price_after_crawl stream_search_sessions",
}
