"""Check each SQL-expressible query against its reference SQL in the sibling `*_sql` module."""

import os
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from carefold.catalogue import get_runnable_commands
from tests.comparison import assert_same_tables, connect_duckdb

QUERIES = get_runnable_commands()


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark):
    """Run the selected queries concurrently and yield the dataset path and futures by name."""
    input_dir = request.getfixturevalue(request.param)
    test_items = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    pool = ThreadPoolExecutor(max(os.cpu_count() // 2, 1))
    yield input_dir, {
        n: pool.submit(lambda n=n: QUERIES[n](spark, input_dir).toArrow())
        for n in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, name):
    input_dir, futures = results
    expected = connect_duckdb(input_dir).sql(get_reference_sql(name)).to_arrow_table()
    assert_same_tables(futures[name].result(), expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_reference_sql_returns_rows_on_sample_data(sample, name):
    assert connect_duckdb(sample).sql(get_reference_sql(name)).limit(1).fetchall()


def test_only_open_ended_and_order_dependent_queries_lack_reference_sql():
    assert {name for name in QUERIES if not get_reference_sql(name)} == {
        "apply_committed_lots",
        "apply_delivery",
        "apply_feed_increments",
        "approx_appointment_lengths",
        "approx_busiest_sources",
        "approx_patients_per_lab",
        "insert_staged_rows",
        "learn_document_type",
        "learn_lab_turnaround",
        "learn_unread_alerts",
        "link_similar_patients",
        "preview_patients",
        "stream_register_practitioners",
    }
