"""Run a module's independent Spark tests concurrently.

On small inputs, a test spends most of its time in single-threaded query planning, so several tests
can share the available cores. A test is independent if each fixture it requests can be shared or
created here per test: a Spark session with its own configuration, and a temporary directory. Tests
that patch code or capture logs run serially.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_PER_TEST_FIXTURES = {"spark", "configure", "as_if_large", "tmp_path"}
_OUTCOME_KEY = pytest.StashKey[Future]()


def _get_parameter_names(item):
    return set(inspect.signature(item.obj).parameters)


def _get_case_params(item):
    return item.callspec.params if hasattr(item, "callspec") else {}


def _is_independent(item):
    fixture_defs = item._fixtureinfo.name2fixturedefs
    shared_fixtures = {
        name for name, defs in fixture_defs.items() if defs[-1].scope != "function"
    }
    return "spark" in shared_fixtures and _get_parameter_names(item) <= {
        *shared_fixtures,
        *_PER_TEST_FIXTURES,
        *_get_case_params(item),
    }


def _resolve_arguments(item, get_fixture):
    param_names = _get_parameter_names(item)
    session = get_fixture("spark").newSession()
    if "as_if_large" in param_names:
        for key, value in LARGE_DATA_SETTINGS.items():
            session.conf.set(key, value)
    values = {
        "spark": session,
        "configure": session.conf.set,
        "as_if_large": None,
        **_get_case_params(item),
    }
    if "tmp_path" in param_names:
        values["tmp_path"] = get_fixture("tmp_path_factory").mktemp("case")
    if "data_dir" in param_names:
        values["data_dir"] = get_fixture(values["data_dir"])
    return {
        name: values[name] if name in values else get_fixture(name)
        for name in param_names
    }


@pytest.fixture(autouse=True)
def run_independent_tests(request):
    """Run all of a module's independent tests in a thread pool when the first one is set up."""
    if _is_independent(request.node) and _OUTCOME_KEY not in request.node.stash:
        with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
            for item in request.session.items:
                if item.path == request.path and _is_independent(item):
                    arguments = _resolve_arguments(item, request.getfixturevalue)
                    item.stash[_OUTCOME_KEY] = pool.submit(item.obj, **arguments)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the stored outcome of a test that has already run, re-raising any exception."""
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True
