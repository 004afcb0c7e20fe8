"""Compare each exact named query with its reference SQL on typical, edge-case and empty data."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhall.named_queries import load_named_queries
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    get_expected_sql,
    get_physical_plan,
    settings,
    get_standard_queries,
)

EXACT_QUERIES = [
    query for query in get_standard_queries().values() if get_expected_sql(query)
]
CONFIG_BY_DATASET = {
    "medium_data": {},
    "awkward_data": LARGE_DATA_CONFIG,
    "empty_data": {},
}


def compare(spark, query, data_dir):
    result = query(spark, data_dir)
    assert_matches_sql(result, get_expected_sql(query), data_dir)
    plan = get_physical_plan(result)
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python", "Pandas")
        if operator in plan
    ]


@pytest.fixture(scope="module", params=CONFIG_BY_DATASET)
def comparisons(request, spark):
    """Map each selected query to a future holding the outcome of its SQL comparison.

    The comparisons run concurrently because a single query leaves cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected_queries = [
        case["query"] for case in cases if case.get("comparisons") == request.param
    ]
    with settings(spark, CONFIG_BY_DATASET[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return {
            query: pool.submit(compare, spark, query, data_dir)
            for query in selected_queries
        }


@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_expected_sql(comparisons, query):
    comparisons[query].result()


def test_only_approximate_and_model_queries_lack_expected_sql():
    approx_queries = {
        "active_borrowers",
        "fee_quantiles",
        "popular_books",
        "sector_overlap",
    }
    model_queries = {
        "audit_property_listings",
        "estimate_property_rent",
        "forecast_loan_demand",
        "predict_engagement_fee",
        "predict_late_return",
        "recommend_books",
        "segment_companies",
    }
    queries_without_sql = {
        name
        for name, query in load_named_queries().items()
        if not get_expected_sql(query)
    }
    assert queries_without_sql == model_queries | {
        f"approx_{name}" for name in approx_queries
    }


def test_as_of_defaults_to_today_and_is_pinned_by_standard_pack():
    standard_queries = get_standard_queries()
    for name, query in load_named_queries().items():
        as_of = inspect.signature(query).parameters.get("as_of")
        assert (as_of is None) == (standard_queries[name] is query)
        assert as_of is None or as_of.default is None
