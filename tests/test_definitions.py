"""Test each job against its SQL definition on two edge-case datasets, empty tables and a stored graph."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from shopgraph.definitions import find_definition_files, load_job_sql
from shopgraph.jobs import JOBS
from tests.comparison import assert_same_rows, on_each_write, run_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
CHECK_PLANS_PROPERTY = "tests.checksPlans"

GRAPH_REPORTS = [
    name
    for name, path in find_definition_files().items()
    if path.parent.parent.name in ("analytics", "quality")
    and "open_graph" in JOBS[name].__code__.co_names
]
CASES = [
    *[
        (name, folder)
        for folder in ("odd_dir", "awkward_dir")
        for name in find_definition_files()
    ],
    *[
        (name, "empty_dir")
        for name in find_definition_files()
        if name != "extract_work_orders_unique"
    ],
    *[(name, "graph_dir") for name in GRAPH_REPORTS],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected cases to a thread pool up front, since a single case is too small to use all cores."""

    def check_plan(df: DataFrame) -> None:
        if spark.sparkContext.getLocalProperty(CHECK_PLANS_PROPERTY):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ]

    def assert_job_matches_sql(name: str, folder: str) -> None:
        # A job's child threads inherit this property. Skip plan checks on the other raw datasets, which give the same plans.
        spark.sparkContext.setLocalProperty(
            CHECK_PLANS_PROPERTY,
            "yes" if folder in ("awkward_dir", "graph_dir") else None,
        )
        result_df = JOBS[name](spark, job_input_dirs[folder])
        assert_same_rows(result_df, run_sql(load_job_sql(name), sql_input_dirs[folder]))
        check_plan(result_df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["folder"]) for params in selected_params]
    job_input_dirs = {folder: request.getfixturevalue(folder) for _, folder in cases}
    sql_input_dirs = job_input_dirs | {"graph_dir": small_dir}
    pool = ThreadPoolExecutor(6)
    with on_each_write(check_plan):
        yield {case: pool.submit(assert_job_matches_sql, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_job_matches_sql_definition(comparisons, name, folder):
    comparisons[name, folder].result()
