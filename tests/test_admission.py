"""Set-based admission equals deciding the requests one by one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from admission_model import decide_all, load_rows
from crewbook.operators import intake
from crewbook.sources.tables import load_table, table_path

COLUMNS = ["worker_id", "shift_date", "outcome", "hours", "conflict_project", "project"]


def _tables(spark, d):
    return [load_table(spark, n, table_path(d, n)) for n in ("shift_requests", "shifts", "staff")]


def _model(d, **kw):
    return decide_all(load_rows(table_path(d, "shift_requests")), load_rows(table_path(d, "shifts")),
                      load_rows(table_path(d, "staff")), **kw)


def _spark(df):
    return {r["seq"]: {c: r[c] for c in COLUMNS} for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_one_at_a_time_model(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip("no such table folder")
    got = _spark(intake.admit_shifts(*_tables(spark, d)))
    want = _model(d)
    assert got.keys() == want.keys()
    diffs = [(s, got[s], want[s]) for s in want if got[s] != want[s]]
    assert diffs == []


def test_replaying_requests_accepts_nothing(spark, sf001, scratch):
    requests, shifts, staff = _tables(spark, sf001)
    decisions = intake.admit_shifts(requests, shifts, staff)
    grown = intake.append_shifts(shifts, intake.accepted_shifts(decisions, requests))
    again = intake.admit_shifts(requests, grown, staff)
    assert again.where(F.col("outcome") == intake.ACCEPTED).count() == 0


def test_merging_twice_changes_nothing(spark, sf001):
    requests, shifts, staff = _tables(spark, sf001)
    accepted = intake.accepted_shifts(intake.admit_shifts(requests, shifts, staff), requests)
    once = intake.append_shifts(shifts, accepted)
    twice = intake.append_shifts(once, accepted)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_repartitioning_changes_no_decision(spark, sf001):
    requests, shifts, staff = _tables(spark, sf001)
    base = sorted(intake.admit_shifts(requests, shifts, staff).collect())
    shuffled = sorted(intake.admit_shifts(requests.repartition(7, "worker_ref"), shifts.repartition(3),
                                          staff.repartition(5)).collect())
    assert base == shuffled
