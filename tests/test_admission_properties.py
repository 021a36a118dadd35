"""Random small submission sets: Spark admission equals the one-at-a-time model."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings, strategies as st

from admission_model import decide_all
from crewbook.operators import intake
from seed import STAFF, frame

COLUMNS = ["worker_id", "shift_date", "outcome", "hours", "conflict_project", "project"]
STAFF_ROWS = STAFF + [(5, "alex", "Painter", D("100"), D("10"), 5)]
REFS = ["1", "2", " 3", "+4", "5", "9", "alex", "ALEX", "Sam", "sam ", "", None, "-1", "3.0"]
DATES = ["25-04", "26-04", "27-04", "29-02", "31-04", "8-04", None]
TIMES = ["08:00", "8:5", "17:00", "17:30", "24:00", "noon", "09:00", None]
PROJECTS = ["loft", "O'Neil's flat", "Mayfair Penthouse", "", None]

requests_strategy = st.lists(
    st.tuples(st.sampled_from(REFS), st.sampled_from(PROJECTS), st.sampled_from(DATES),
              st.sampled_from(TIMES), st.sampled_from(TIMES)),
    min_size=1, max_size=25)
ledger_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["Mayfair Penthouse", "loft", "Chelsea Studio"]),
              st.sampled_from([dt.date(2026, 4, 25), dt.date(2026, 4, 26), dt.date(2026, 4, 27)])),
    max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests_strategy, ledger_strategy)
def test_random_submissions_match_model(spark, reqs, ledger):
    requests = [(100 + i, dt.datetime(2026, 4, 20, 9, 0), ref, proj, date, start, end)
                for i, (ref, proj, date, start, end) in enumerate(reqs)]
    # A re-delivered copy of the first request.
    requests.append(requests[0])
    shifts = [(i + 1, wid, proj, D("8"), day, None, None) for i, (wid, proj, day) in enumerate(ledger)]
    got = {r["seq"]: {c: r[c] for c in COLUMNS} for r in intake.admit_shifts(
        frame(spark, "shift_requests", requests), frame(spark, "shifts", shifts),
        frame(spark, "staff", STAFF_ROWS)).collect()}
    names = ["seq", "submitted_at", "worker_ref", "project", "date_text", "start_time", "end_time"]
    want = decide_all([dict(zip(names, r)) for r in requests],
                      [dict(zip(["seq", "worker_id", "project", "hours", "shift_date", "start_time", "end_time"], s))
                       for s in shifts],
                      [dict(zip(["worker_id", "name", "skill", "day_rate", "contracted_hours", "pos"], w))
                       for w in STAFF_ROWS])
    assert got == want
