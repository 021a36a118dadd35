"""A one-request-at-a-time model of shift admission, in plain Python.

It walks the submissions in decision order and keeps the booked worker-days
in a dict, the way a form handler would. The Spark job decides all requests
at once; both must give the same decisions.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import regex


def title(text):
    if text is None:
        return None
    return "".join(run[:1].upper() + run[1:].lower() if regex.match(r"\p{L}", run) else run
                   for run in regex.findall(r"\p{L}+|\P{L}+", text))


def clock(text):
    if text is None or not regex.fullmatch(r"[0-9]{1,2}:[0-9]{1,2}", text):
        return None
    h, m = (int(x) for x in text.split(":"))
    return h * 60 + m if h <= 23 and m <= 59 else None


def day_month(text, year):
    if text is None or not regex.fullmatch(r"[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(year, int(text[3:]), int(text[:2]))
    except ValueError:
        return None


def load_rows(path):
    return pq.read_table(path).to_pylist()


def decide_all(requests, shifts, staff, year=2026, order=None):
    """Decisions keyed by seq, for lists of row dicts."""
    workers = {}
    for w in sorted({tuple(sorted(r.items())) for r in staff}):
        w = dict(w)
        if w["worker_id"] is not None and (w["worker_id"] not in workers
                                           or w["pos"] < workers[w["worker_id"]]["pos"]):
            workers[w["worker_id"]] = w
    by_name = {}
    for w in sorted(workers.values(), key=lambda w: w["pos"]):
        by_name.setdefault(w["name"].lower(), w)
    booked = {}
    for s in sorted({r["seq"]: r for r in shifts}.values(), key=lambda r: r["seq"]):
        booked.setdefault((s["worker_id"], s["shift_date"]), s["project"])
    unique = {r["seq"]: r for r in requests}
    key = order or (lambda r: r["seq"])
    out = {}
    for r in sorted(unique.values(), key=lambda r: (key(r), r["seq"])):
        ref = r["worker_ref"]
        w = None
        if ref not in (None, ""):
            t = ref.strip()
            if regex.fullmatch(r"[+-]?[0-9]+", t):
                w = workers.get(int(t))
            else:
                w = by_name.get(ref.lower())
        d = day_month(r["date_text"], year)
        res = {"worker_id": w["worker_id"] if w else None, "shift_date": d, "hours": None,
               "conflict_project": None, "project": None}
        if w is None:
            res["outcome"] = "UNKNOWN_WORKER"
        elif d is None:
            res["outcome"] = "INVALID_DATE"
        elif (w["worker_id"], d) in booked:
            res["outcome"] = "CONFLICT"
            res["conflict_project"] = booked[(w["worker_id"], d)]
        else:
            s, e = clock(r["start_time"]), clock(r["end_time"])
            if s is None or e is None:
                res["outcome"] = "INVALID_TIME"
            elif e - s <= 0:
                res["outcome"] = "NON_POSITIVE_DURATION"
            else:
                res["outcome"] = "ACCEPTED"
                res["hours"] = (Decimal(e - s) / 60).quantize(Decimal("0.01"), ROUND_HALF_UP)
                res["project"] = title(r["project"])
                booked[(w["worker_id"], d)] = res["project"]
        out[r["seq"]] = res
    return out
