"""Check that each query with a SQL spec returns the same columns, types and rows as that spec."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import resources

import pytest

from starloom.plans.checks import EmptyTableError
from starloom.registry import PACKAGES, get_package_queries
from starloom.sqlspec import get_spec_sql
from tests.support import assert_matches_sql, plans_for_large_inputs

QUERIES_WITH_SQL_SPECS = {
    name: (query, get_spec_sql(package, name))
    for package in PACKAGES
    for name, query in get_package_queries(package).items()
    if (resources.files("starloom") / package / "sql" / f"{name}.sql").is_file()
}
QUERIES_REJECTING_EMPTY_INPUT = (
    "nightly_warehouse_load",
    "load_extract_in_place",
    "warehouse_inventory",
    "star_publish_under_readers",
)


@pytest.fixture(scope="module", params=["data_dir", "messy_dir", "empty_dir"])
def data_set(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(spark, request, data_set):
    """Return a comparison future per selected query. They run concurrently, as small jobs leave most cores idle."""
    input_dir = request.getfixturevalue(data_set)
    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }

    def compare(query, spec_sql):
        assert_matches_sql(query(spark, input_dir), spec_sql, input_dir)

    with (
        plans_for_large_inputs(spark) if data_set == "messy_dir" else nullcontext()
    ), ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(compare, *QUERIES_WITH_SQL_SPECS[name])
            for name in sorted(selected)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPECS)
def test_query_matches_sql_spec(comparisons, data_set, name):
    with (
        pytest.raises(EmptyTableError)
        if data_set == "empty_dir" and name in QUERIES_REJECTING_EMPTY_INPUT
        else nullcontext()
    ):
        comparisons[name].result()
