"""Edge cases of the business rules, on small tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from crewbook.operators import budgets, estimates, intake, payroll
from seed import RATES, SHIFTS, STAFF, frame


def _req(seq, ref, project, date_text, start, end):
    return (seq, dt.datetime(2026, 4, 20, 9, 0), ref, project, date_text, start, end)


ADMISSION = [
    (_req(10, "1", "loft", "25-04", "17:00", "08:00"), "CONFLICT", "Mayfair Penthouse"),
    (_req(11, "sam", "loft", "27-04", "09:00", "09:00"), "NON_POSITIVE_DURATION", None),
    (_req(12, "3", "o'neil's flat", "27-04", "08:00", "17:20"), "ACCEPTED", None),
    (_req(13, "SAM", "loft", "27-04", "18:00", "19:00"), "CONFLICT", "O'Neil'S Flat"),
    (_req(14, "3", "loft", "27-04", "noon", "19:00"), "CONFLICT", "O'Neil'S Flat"),
    (_req(15, "4", "loft", "27-04", "08:00", "24:00"), "INVALID_TIME", None),
    (_req(16, "4", "loft", "29-02", "08:00", "17:00"), "INVALID_DATE", None),
    (_req(17, "nobody", "loft", "29-02", "08:00", "17:00"), "UNKNOWN_WORKER", None),
    (_req(18, "99", "loft", "27-04", "08:00", "17:00"), "UNKNOWN_WORKER", None),
]


def test_admission_sequence(spark):
    requests = frame(spark, "shift_requests", [r for r, _, _ in ADMISSION])
    rows = {r["seq"]: r for r in intake.admit_shifts(requests, frame(spark, "shifts", SHIFTS),
                                                       frame(spark, "staff", STAFF)).collect()}
    for req, outcome, conflict in ADMISSION:
        assert (rows[req[0]]["outcome"], rows[req[0]]["conflict_project"]) == (outcome, conflict), req
    assert (rows[12]["hours"], rows[12]["project"]) == (D("9.33"), "O'Neil'S Flat")


@pytest.mark.parametrize("start,end,status,hours", [
    ("8:5", "9:05", "VALID", D("1.00")), ("00:00", "23:59", "VALID", D("23.98")),
    ("08:00", "08:01", "VALID", D("0.02")), ("22:00", "06:00", "NON_POSITIVE_DURATION", None),
    ("08:00", "08:20", "VALID", D("0.33")), (" 08:00", "09:00", "INVALID_TIME", None),
    ("08:00:00", "09:00", "INVALID_TIME", None), ("08:00", None, "INVALID_TIME", None),
    ("08:00\n", "09:00", "INVALID_TIME", None), ("7:60", "9:00", "INVALID_TIME", None),
])
def test_durations(spark, start, end, status, hours):
    df = frame(spark, "shift_requests", [_req(1, "1", "x", "01-01", start, end)])
    row = intake.shift_durations(df).collect()[0]
    assert (row["time_status"], row["hours"]) == (status, hours)


@pytest.mark.parametrize("text,status,date", [
    ("28-04", "VALID", dt.date(2026, 4, 28)), ("8-04", "BAD_FORMAT", None), ("28/04", "BAD_FORMAT", None),
    ("31-04", "BAD_DATE", None), ("29-02", "BAD_DATE", None), ("00-05", "BAD_DATE", None),
    (" 28-04", "BAD_FORMAT", None), ("2026-04-28", "BAD_FORMAT", None), ("", "BAD_FORMAT", None),
    (None, "BAD_FORMAT", None),
])
def test_dates(spark, text, status, date):
    df = frame(spark, "shift_requests", [_req(1, "1", "x", text, "08:00", "09:00")])
    row = intake.shift_dates(df).collect()[0]
    assert (row["date_status"], row["shift_date"]) == (status, date)


def test_worker_resolution_picks_first_namesake(spark):
    staff = frame(spark, "staff", STAFF + [(5, "alex", "Painter", D("100"), D("10"), 5)])
    requests = frame(spark, "shift_requests", [
        _req(1, "ALEX", "x", "01-01", "08:00", "09:00"), _req(2, " 3 ", "x", "01-01", "08:00", "09:00"),
        _req(3, "3.0", "x", "01-01", "08:00", "09:00"), _req(4, "-1", "x", "01-01", "08:00", "09:00"),
        _req(5, "", "x", "01-01", "08:00", "09:00"), _req(6, None, "x", "01-01", "08:00", "09:00"),
        _req(7, "Alex ", "x", "01-01", "08:00", "09:00"), _req(8, "+4", "x", "01-01", "08:00", "09:00")])
    rows = {r["seq"]: (r["worker_id"], r["matched_by"]) for r in intake.resolve_workers(requests, staff).collect()}
    assert rows == {1: (1, "name"), 2: (3, "id"), 3: (None, None), 4: (None, None), 5: (None, None),
                    6: (None, None), 7: (None, None), 8: (4, "id")}


def test_case_variants_share_a_budget_but_not_a_dashboard_group(spark):
    shifts = frame(spark, "shifts", SHIFTS + [(4, 2, "chelsea studio", D("1"), dt.date(2026, 4, 27), None, None)])
    staff = frame(spark, "staff", STAFF)
    groups = {(r["worker"], r["project"]) for r in payroll.worker_project_summary(shifts, staff).collect()}
    assert ("Jordan", "chelsea studio") in groups and ("Jordan", "Chelsea Studio") in groups
    twins = frame(spark, "budgets", [("Chelsea Studio", D("1000"), 1), ("chelsea studio", D("1000"), 2)])
    spent = {r["project"]: r["spent"] for r in budgets.budget_variance(twins, shifts, staff).collect()}
    assert spent == {"Chelsea Studio": D("247.5"), "chelsea studio": D("247.5")}


@pytest.mark.parametrize("spent_hours,status", [
    ("40", "HEALTHY"), ("40.01", "WARNING"), ("50", "WARNING"), ("50.01", "OVER BUDGET")])
def test_budget_thresholds_are_strict(spark, spent_hours, status):
    staff = frame(spark, "staff", [(1, "A", None, D("160"), D("0"), 1)])
    shifts = frame(spark, "shifts", [(1, 1, "P", D(spent_hours), dt.date(2026, 1, 1), None, None)])
    b = frame(spark, "budgets", [("P", D("1000"), 1)])
    assert budgets.budget_variance(b, shifts, staff).collect()[0]["status"] == status


def test_zero_and_negative_budgets_read_healthy(spark):
    staff = frame(spark, "staff", [(1, "A", None, D("160"), D("0"), 1)])
    shifts = frame(spark, "shifts", [(1, 1, "P", D("15"), dt.date(2026, 1, 1), None, None),
                                     (2, 1, "Q", D("15"), dt.date(2026, 1, 2), None, None)])
    b = frame(spark, "budgets", [("P", D("0"), 1), ("Q", D("-10"), 2)])
    rows = {r["project"]: r for r in budgets.budget_variance(b, shifts, staff).collect()}
    assert (rows["P"]["usage"], rows["P"]["status"], rows["P"]["remaining"]) == (0.0, "HEALTHY", D("-300"))
    assert rows["Q"]["remaining"] == D("-310")


def test_role_validation(spark):
    rates = frame(spark, "role_rates", RATES)
    req = frame(spark, "requirements", [
        (1, 1, "P", "Plumber", "1", "1"), (1, 2, "P", "\tpainter ", "1", "1"),
        (1, 3, "P", "Painter", "0", "1"), (1, 4, "P", "Painter", "2.0", "1"),
        (1, 5, "P", "Painter", "x", "1"), (1, 6, "P", "Painter", "1", "0"),
        (1, 7, "P", "Painter", "1", "-1"), (1, 8, "P", "Painter", "1", "nan"),
        (1, 9, "P", "Painter", "1", "1e1"), (1, 10, " ", "Painter", "1", "1"),
        (1, 11, "P", "Painter", "1_0", "1"), (1, 12, "P", "Painter", "1", "1,5")])
    rows = {r["line_no"]: (r["role"], r["reason"]) for r in estimates.validate_requirements(req, rates).collect()}
    assert rows[1] == (None, "UNKNOWN_ROLE") and rows[2] == ("Painter", None)
    assert [rows[i][1] for i in (3, 4, 5, 6, 7, 8, 11, 12)] == [
        "NOT_POSITIVE", "BAD_NUMBER", "BAD_NUMBER", "NOT_POSITIVE", "NOT_POSITIVE", "BAD_NUMBER",
        "BAD_NUMBER", "BAD_NUMBER"]
    assert rows[9] == ("Painter", None) and rows[10] == ("Painter", "EMPTY_PROJECT")


def test_exact_role_pricing_of_plans(spark):
    rates = frame(spark, "role_rates", RATES)
    plans = frame(spark, "blueprints", [("X", [("Plumber", 1, D("1")), ("painter", 1, D("1")),
                                                (None, 1, D("1")), ("Painter", None, D("1"))]),
                                        ("Empty", []), ("None", None)])
    rows = {r["line_no"]: (r["rate"], r["cost"]) for r in estimates.plan_line_costs(plans, rates).collect()}
    assert rows == {1: (0, 0), 2: (0, 0), 3: (0, 0), 4: (180, None)}
    totals = {r["project"]: (r["lines"], r["total"]) for r in estimates.plan_totals(plans, rates).collect()}
    assert totals == {"X": (4, 0), "Empty": (0, 0), "None": (0, 0)}


def test_latest_estimate_replaces(spark):
    rates = frame(spark, "role_rates", RATES)
    req = frame(spark, "requirements", [(1, 1, "Loft", "Painter", "1", "1"), (2, 1, "LOFT", "Labourer", "1", "1"),
                                        (3, 1, "loft", "Plumber", "1", "1")])
    v = estimates.validate_requirements(req, rates)
    stored = estimates.upsert_estimates(frame(spark, "estimates", []), estimates.estimate_totals(v, rates))
    assert [(r["project_key"], r["estimated_cost"]) for r in stored.collect()] == [("loft", 150)]


def test_budget_update_rules(spark):
    est = frame(spark, "estimates", [("loft", D("0"), 1)])
    upd = frame(spark, "budget_updates", [(1, " Loft ", ""), (2, "Attic", ""), (3, "Loft", " "),
                                          (4, "Loft", "1,000"), (5, "Loft", "-5"), (6, "Loft", None),
                                          (7, "Loft", "£4000"), (8, "Loft", "3e3"), (9, "Loft", "inf")])
    rows = {r["seq"]: (r["outcome"], r["amount"]) for r in budgets.resolve_budget_updates(upd, est).collect()}
    assert rows == {1: ("ADOPTED", 0), 2: ("INVALID_AMOUNT", None), 3: ("INVALID_AMOUNT", None),
                    4: ("INVALID_AMOUNT", None), 5: ("SET", -5), 6: ("ADOPTED", 0),
                    7: ("INVALID_AMOUNT", None), 8: ("SET", 3000), 9: ("INVALID_AMOUNT", None)}
    snap = budgets.upsert_budgets(frame(spark, "budgets", [("Loft", D("10"), 7)]),
                                  budgets.resolve_budget_updates(upd, est))
    assert sorted((r["project"], r["budget"], r["pos"]) for r in snap.collect()) == [("Loft", 3000, 7)]
