"""Every job that has a DuckDB statement of its result matches it, on the scale tables and the odd tables."""

import importlib
import inspect

import pytest

from tests.compare import assert_same, duck

MODULES = ["activity", "orders", "payments", "sensors", "logins", "stocks", "words", "search", "delivery",
           "enrichment"]


def checked_jobs():
    pairs = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"riverbed.plans.{m}")
        except ModuleNotFoundError:
            continue
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None and fn.__module__ == mod.__name__:
                pairs.append(pytest.param(fn, sql, id=name))
    return pairs


@pytest.mark.parametrize("job,sql", checked_jobs())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)
