"""Physical plans: no cartesian or nested-loop joins, and no Python step where Spark has the operator."""

import contextlib
import io

import pytest

from tests.test_oracles import checked_jobs

# Jobs whose Python step is the feature: a SQL-callable function and a user accumulator.
PYTHON_BY_DESIGN = {"sensor_custom_average"}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin"]
PYTHON_STEPS = ["ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDTF"]


def plan_of(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job,sql", checked_jobs())
def test_plan(spark, sf001, job, sql):
    plan = plan_of(job(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan]
    if job.__name__ not in PYTHON_BY_DESIGN:
        assert not [op for op in PYTHON_STEPS if op in plan], job.__name__
