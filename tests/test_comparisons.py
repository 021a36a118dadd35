"""Hand-worked cases of the comparison reports, two-channel admission and the working cycle."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from crewbook.operators import intake
from crewbook.plans import reports
from compare import norm
from seed import SHIFTS, STAFF, frame


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_any_day_of_a_week_gives_its_report(spark, sf001):
    monday, sunday, next_monday = (reports.weekly_shift_report(spark, sf001, week=dt.date(2026, 4, d)).collect() for d in (20, 26, 27))
    assert monday == sunday and monday
    assert {r["shift_date"] for r in next_monday}.isdisjoint(r["shift_date"] for r in monday)


def test_form_and_console_share_the_worker_day(spark):
    staff = frame(spark, "staff", STAFF + [(5, "Alex", None, D("100"), D("10"), 5)])
    at = dt.datetime(2026, 4, 28, 23, 59)
    # Submissions made up for this test.
    requests = frame(spark, "shift_requests", [
        (10, at, "Alex", "o'neil's FLAT", "rubbish", "08:00", "09:00"),
        (11, at, " 5 ", "Loft", "28-04", "08:00", "09:00"),
        (12, at, "alex", "Loft", "28-04", "08:00", "09:00"),
        (13, at, "4", None, "28-04", "08:00", "09:00"),
        (14, at, "Peter", "Loft", None, "08:00", "09:00"),
        (15, at, None, "Loft", "28-04", "08:00", "09:00"),
        (16, at, "3", "LOFT", "28/04", "08:00", "09:00")])
    decided = intake.decide_requests(intake.prepare_two_channels(requests, staff), frame(spark, "shifts", SHIFTS), case="as_given")
    rows = {r["seq"]: (r["channel"], r["worker_id"], r["outcome"], r["project_title"], r["conflict_project"]) for r in decided.collect()}
    assert rows == {
        10: ("form", 5, "ACCEPTED", "O'Neil'S Flat", None), 11: ("console", 5, "CONFLICT", None, "O'Neil'S Flat"),
        12: ("form", None, "UNKNOWN_WORKER", None, None), 13: ("console", 4, "ACCEPTED", None, None),
        14: ("form", 4, "CONFLICT", None, None), 15: ("form", None, "UNKNOWN_WORKER", None, None),
        16: ("console", 3, "INVALID_DATE", None, None)}
