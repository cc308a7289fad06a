"""Compare each query with its reference SQL, if any, on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from rooftally.queries.catalog import QUERIES
from tests.support import CLUSTER_SIZED_CONF, assert_same_rows, run_duckdb_query


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


# Together, these queries cover every code path that differs between large and small inputs.
SIZE_DEPENDENT_QUERIES = [
    "clean_listings",
    "rejected_listings",
    "upsert_export_files",
    "refresh_cleaned_table",
    "audit_export_files",
    "describe_numeric",
    "build_feature_table",
    "district_ward_map",
    "category_domains",
    "complete_requests",
    "ward_price_grid",
    "stream_session_quotes",
    "stream_quotes",
]
CASES = [
    *((name, "cluster_sized") for name in SIZE_DEPENDENT_QUERIES),
    *(
        (name, dataset)
        for name in QUERIES
        if get_reference_sql(name)
        for dataset in ("realistic", "odd", "empty")
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since each mostly waits on Spark query planning."""
    data_dirs = {
        "realistic": small_dir,
        "odd": odd_dir,
        "empty": empty_dir,
        "cluster_sized": odd_dir,
    }

    def compare(name: str, dataset: str) -> None:
        session = spark.newSession()
        if dataset == "cluster_sized":
            for setting in CLUSTER_SIZED_CONF.items():
                session.conf.set(*setting)
        data_dir = data_dirs[dataset]
        assert_same_rows(
            QUERIES[name](session, data_dir),
            run_duckdb_query(get_reference_sql(name), data_dir),
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(compare, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
