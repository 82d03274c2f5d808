"""Compare every job that reads tables with its reference SQL, on populated and empty tables."""

import importlib
import inspect
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from broadsheet.cli import discover_jobs
from broadsheet.frames import materialize
from broadsheet.sources.output import Output
from tests.helpers import assert_same_rows, get_executed_plan, open_database
from tests.sites import write_site

JOBS = {name: job for name, job in discover_jobs().items() if name != "import_site"}
SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := vars(importlib.import_module(f"{job.__module__}_sql")).get(
            name.upper()
        )
    )
}
FAST_FIT_PARAMS = {
    "n_iterations": 1,
    "iterations": [1],
    "factor_counts": [2],
    "penalties": [0.1],
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def folders(spark, site, tmp_path_factory):
    return {"full": site, "empty": write_site(tmp_path_factory.mktemp("empty"))}


class QueryPlanMonitor:
    """Record unscalable operators in every plan that is checkpointed, written or collected.

    Operators on threads not associated with a job, such as streaming threads, count against all jobs.
    """

    def __init__(self, spark, patch):
        self._thread = threading.local()
        self._unclaimed = set()
        df = spark.range(0)
        for action in ("checkpoint", "collect", "count", "toArrow"):
            patch.setattr(type(df), action, self._watched(getattr(type(df), action)))
        patch.setattr(type(df), "write", property(self._watched(type(df).write.fget)))

    def _watched(self, action):
        def wrapper(df):
            plan = get_executed_plan(df)
            operators = getattr(self._thread, "found", self._unclaimed)
            operators.update(
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            )
            return action(df)

        return wrapper

    def run(self, job):
        """Run a job and return its result columns, rows and any unscalable operators recorded."""
        self._thread.found = operators = set()
        result_df = job()
        return result_df.columns, result_df.collect(), operators | self._unclaimed


@pytest.fixture(scope="module")
def watch(spark):
    with pytest.MonkeyPatch.context() as patch:
        yield QueryPlanMonitor(spark, patch)


@pytest.fixture(scope="module")
def runs(request, spark, folders, watch):
    """Run this module's selected cases concurrently, since each mostly waits on Spark."""

    def run_case(name, tables):
        job_params = inspect.signature(JOBS[name]).parameters
        options = {
            key: value for key, value in FAST_FIT_PARAMS.items() if key in job_params
        }
        return watch.run(lambda: JOBS[name](spark, folders[tables], **options))

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected if "runs" in item.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_case, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["full", "empty"])
def test_job_matches_reference_sql(runs, folders, name, tables):
    columns, rows, unscalable_operators = runs[name, tables].result()
    database = open_database(folders[tables])
    expected = database.sql(SQL_BY_JOB[name])
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    assert not unscalable_operators


@pytest.mark.parametrize(
    "store", [materialize, lambda df: Output(df.sparkSession).publish("t", df)]
)
def test_monitor_detects_cross_join_upstream_of_materialized_table(spark, watch, store):
    *_, operators = watch.run(
        lambda: store(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    )
    assert operators == {"BroadcastNestedLoopJoin"}
