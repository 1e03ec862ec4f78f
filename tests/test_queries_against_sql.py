"""Every query with a reference SQL statement must return the same columns and rows as that statement."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from tallylake import queries
from tallylake.queries import gold
from tests.support import LARGE_INPUT_SETTINGS, assert_matches_sql, get_test_data_dir


def iter_query_sql_cases():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            statement = getattr(module, f"{name.upper()}_SQL", None)
            if statement and query.__module__ == module.__name__:
                yield pytest.param(query, statement, id=name)
    yield pytest.param(dimension_keys, gold.DIM_EVENTS_KEYS_SQL, id="dim_events")


def dimension_keys(spark, data_dir):
    return gold.dim_events(spark, data_dir).drop("created_at")


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_tables, empty_tables):
    """Run all selected comparisons concurrently, since query planning dominates the runtime on small tables."""
    large_input_session = spark.newSession()
    for key, value in LARGE_INPUT_SETTINGS.items():
        large_input_session.conf.set(key, value)
    scenarios = {
        "awkward": (large_input_session, awkward_tables),
        "empty": (spark, empty_tables),
    }
    catalog_lock = Lock()

    def compare(tables, query, statement):
        session, data_dir = scenarios.get(tables) or (
            spark,
            get_test_data_dir("sf0.01"),
        )
        with catalog_lock if query is gold.publish_layers else nullcontext():
            assert_matches_sql(query(session, data_dir), statement, data_dir)

    pool = ThreadPoolExecutor(max_workers=6)
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "awkward", "empty"])
@pytest.mark.parametrize(("query", "statement"), list(iter_query_sql_cases()))
def test_query_matches_reference_sql(request, comparisons, query, statement, tables):
    comparisons[request.node.name].result()
