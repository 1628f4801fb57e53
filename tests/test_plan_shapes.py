"""Every query plans without Python UDFs, Cartesian products or nested-loop joins."""

import inspect

import pytest

from keelson.plans import basics, dimension, documents, names, sql, tolls

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _queries():
    for module in (basics, dimension, documents, names, sql, tolls):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                    yield pytest.param(fn, id=f"{module.__name__.rsplit('.', 1)[1]}.{name}")


@pytest.mark.parametrize("query", list(_queries()))
def test_plan_has_no_slow_or_quadratic_operators(spark, data_root, query):
    df = query(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, op
