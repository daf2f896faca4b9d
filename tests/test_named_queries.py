"""Test each named query against its reference SQL, where it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from nextbuy.plans.catalog import get_named_queries, get_reference_sql
from tests.compare import assert_matches_sql

WITH_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if get_reference_sql(query)
}
DAILY_JOBS = [
    "generate_daily_candidates",
    "publish_recommendations",
    "nightly_generate_and_publish",
    "load_list_files_to_serving",
]


@pytest.fixture(scope="module")
def odd_shop_comparisons(request, odd_shop):
    """Return a future for each selected query's comparison, run concurrently to use idle cores."""

    def compare_with_sql(query):
        result = query(odd_shop.spark, odd_shop.folder)
        return assert_matches_sql(result, get_reference_sql(query), odd_shop.folder)

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_with_sql, WITH_SQL[name]) for name in names}


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_data(odd_shop_comparisons, name):
    assert odd_shop_comparisons[name].result() > 0


@pytest.mark.parametrize("name", DAILY_JOBS)
def test_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert (
        assert_matches_sql(
            WITH_SQL[name](spark, data_dir), get_reference_sql(WITH_SQL[name]), data_dir
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "nightly_generate_and_publish",
        "validate_item_model",
        "sweep_ranking_parameters",
        "mine_basket_rules",
        "product_graph_components",
        "stream_trending_products",
    ],
)
def test_matches_sql_on_empty_tables(make_shop, name):
    shop = make_shop()
    assert_matches_sql(
        WITH_SQL[name](shop.spark, shop.folder),
        get_reference_sql(WITH_SQL[name]),
        shop.folder,
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in get_named_queries().values())
