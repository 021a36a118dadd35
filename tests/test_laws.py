"""Laws between reports, approximate answers and the CSV export."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from crewbook.operators import budgets, costing, payroll
from crewbook.plans import reports
from crewbook.sources.tables import load_table, table_path


def _t(spark, d, name):
    return load_table(spark, name, table_path(d, name))


def _sum(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).collect()[0][0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_agree_across_reports(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    shifts, staff, bud = _t(spark, d, "shifts"), _t(spark, d, "staff"), _t(spark, d, "budgets")
    total = payroll.total_outgoings(shifts, staff).collect()[0]["total_cost"]
    assert _sum(payroll.worker_project_summary(shifts, staff), "cost") == total
    assert _sum(payroll.shift_report(shifts, staff), "cost") == total
    assert _sum(payroll.staff_hours_summary(staff, shifts), "pay") == total
    costed = costing.shift_costs(shifts, staff).withColumn("k", F.lower("project"))
    keys = bud.select(F.lower("project").alias("k")).distinct()
    matched = _sum(costed.join(keys, "k", "left_semi"), "cost")
    assert _sum(budgets.unbudgeted_spend(shifts, staff, bud), "cost") + matched == total


def test_export_round_trip(spark, odd, scratch):
    out = os.path.join(scratch, "export")
    report = reports.shift_report_export(spark, odd, output_dir=out)
    parts = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    rows = []
    for i, part in enumerate(parts):
        with open(part, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            assert header == ["worker", "project", "shift_date", "hours", "cost"]
            rows.extend(reader)
    want = [[r["worker"], r["project"], str(r["shift_date"]), str(r["hours"]), str(r["cost"])]
            for r in report.collect()]
    assert rows == want


def test_ledger_preview_is_first_five(spark, odd):
    rows = [r["seq"] for r in reports.ledger_preview(spark, odd).collect()]
    seqs = sorted({r["seq"] for r in _t(spark, odd, "shifts").select("seq").collect()})
    assert rows == seqs[:5]
