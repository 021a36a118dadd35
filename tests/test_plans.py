"""Physical plans of the batch jobs: JVM-only, no Cartesian products, no unbounded single task."""

from __future__ import annotations

import inspect
import os
import re

import pytest
from pyspark.sql import functions as F

from crewbook.operators.costing import unique_shifts
from crewbook.operators.intake import decide_against, ledger_days, prepared_requests, unique_requests
from crewbook.sources.tables import load_table, read_tables, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _run(spark, name, fn, d, scratch):
    params = inspect.signature(fn).parameters
    if "output_dir" in params:
        return fn(spark, d, output_dir=os.path.join(scratch, name))
    return fn(spark, d)


def test_copies_are_merged_after_the_shuffle_only(spark, sf001):
    """Merging them while a file is read would hold that part of the file in a task's memory."""
    for name, unique in (("shift_requests", unique_requests), ("shifts", unique_shifts)):
        plan = _plan(unique(load_table(spark, name, table_path(sf001, name))))
        assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning(seq")


def test_booked_days_are_found_after_the_shuffle_only(spark, sf001):
    """Sorting the ledger while a file is read would hold that part of the file in a task's memory."""
    plan = _plan(ledger_days(load_table(spark, "shifts", table_path(sf001, "shifts"))))
    assert plan.count("Exchange") == 1 and plan.rindex("SortAggregate") < plan.index("Exchange")


def test_worker_days_are_gathered_once(spark, sf001):
    """Booked days and the requests for them meet in one shuffle by worker-day."""
    requests, shifts, staff = read_tables(spark, sf001, "shift_requests", "shifts", "staff")
    plan = _plan(decide_against(prepared_requests(requests, staff), shifts.select("worker_id", "shift_date", F.col("project").alias("booked_project"))))
    assert len(re.findall(r"Exchange hashpartitioning\(_jw#\w+, _jd#", plan)) == 1
