"""Cost, payroll, budget and audit reports over the whole ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from crewbook.operators import audits, budgets as bud, costing, payroll, render
from crewbook.sources.sinks import export_csv
from crewbook.sources.tables import load_table, table_path
from crewbook.session import checkpoint_dir, work_dir


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, name, table_path(tables_dir, name))


def shift_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each priced ledger shift with its worker name and exact labour cost."""
    return costing.shift_costs(_t(spark, tables_dir, "shifts"), _t(spark, tables_dir, "staff"))


def orphan_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger shifts whose worker is missing from the roster."""
    return costing.orphan_shifts(_t(spark, tables_dir, "shifts"), _t(spark, tables_dir, "staff"))


def staff_hours_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours worked against contract and pay owed, per worker."""
    return payroll.staff_hours_summary(_t(spark, tables_dir, "staff"), _t(spark, tables_dir, "shifts"))


def worker_project_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours and cost per worker name and exact project."""
    return payroll.worker_project_summary(_t(spark, tables_dir, "shifts"), _t(spark, tables_dir, "staff"))


def total_outgoings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total labour cost of every priced shift."""
    return payroll.total_outgoings(_t(spark, tables_dir, "shifts"), _t(spark, tables_dir, "staff"))


def shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-shift cost report, sorted by worker, project and ledger order."""
    return payroll.shift_report(_t(spark, tables_dir, "shifts"), _t(spark, tables_dir, "staff"))


def shift_report_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sort the per-shift report and export it as UTF-8 CSV with a header.

    The export holds worker, project, shift_date, hours and cost; the
    returned report keeps ``seq`` as well.
    """
    return _exported(shift_report(spark, tables_dir), output_dir or work_dir(spark, "shift_report_export"))


def _exported(report: DataFrame, path: str) -> DataFrame:
    """Export a sorted shift report; it is costed and sorted once, for the export and the result."""
    checkpoint_dir(report.sparkSession)
    report = report.checkpoint()
    export_csv(report, path, ["worker", "project", "shift_date", "hours", "cost"])
    return report


def weekly_shift_report(spark: SparkSession, tables_dir: str, week: dt.date = dt.date(2026, 4, 25),
                        output_dir: str | None = None) -> DataFrame:
    """The per-shift cost report of the Monday-to-Sunday week that holds ``week``, exported like the full one."""
    monday = week - dt.timedelta(days=week.weekday())
    shifts = _t(spark, tables_dir, "shifts").where(
        F.col("shift_date").between(F.lit(monday), F.lit(monday + dt.timedelta(days=6))))
    return _exported(payroll.shift_report(shifts, _t(spark, tables_dir, "staff")),
                     output_dir or work_dir(spark, "weekly_shift_report"))


def ledger_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` ledger rows in arrival order."""
    return payroll.ledger_preview(_t(spark, tables_dir, "shifts"), n)


def budget_variance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend against each budget: remaining, usage, status and progress."""
    return bud.budget_variance(_t(spark, tables_dir, "budgets"), _t(spark, tables_dir, "shifts"),
                               _t(spark, tables_dir, "staff"))


def budget_tracker_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget variance with shifts logged and the stored staff-cost estimate."""
    return bud.budget_tracker(_t(spark, tables_dir, "budgets"), _t(spark, tables_dir, "shifts"),
                              _t(spark, tables_dir, "staff"), _t(spark, tables_dir, "estimates"))


def budget_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budgets, budget total and spend per health status."""
    return bud.budget_status_counts(budget_variance_report(spark, tables_dir))


def top_overspent_projects(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` budgets overspent by the most money."""
    return bud.top_overspent(budget_variance_report(spark, tables_dir), k)


def budget_breach_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First dates on which cumulative spend passed the warning level and the budget."""
    return bud.budget_breach_dates(_t(spark, tables_dir, "budgets"), _t(spark, tables_dir, "shifts"),
                                   _t(spark, tables_dir, "staff"))


def unbudgeted_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per stored project on shifts that match no budget."""
    return bud.unbudgeted_spend(_t(spark, tables_dir, "shifts"), _t(spark, tables_dir, "staff"),
                                _t(spark, tables_dir, "budgets"))


def monthly_project_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours and cost per project and calendar month."""
    return audits.monthly_project_spend(_t(spark, tables_dir, "shifts"), _t(spark, tables_dir, "staff"))


def weekly_project_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours and cost per project and week, the weekly overview of spend."""
    return audits.weekly_project_spend(_t(spark, tables_dir, "shifts"), _t(spark, tables_dir, "staff"))


def worker_monthly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours and pay per worker and calendar month."""
    return payroll.worker_monthly_hours(_t(spark, tables_dir, "shifts"), _t(spark, tables_dir, "staff"))


def approx_project_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct workers per project."""
    return audits.approx_project_headcount(_t(spark, tables_dir, "shifts"))


def shift_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of shift hours and cost per project."""
    return audits.shift_hours_quantiles(_t(spark, tables_dir, "shifts"), _t(spark, tables_dir, "staff"))


def double_booking_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker-days the ledger books more than once."""
    return audits.double_bookings(_t(spark, tables_dir, "shifts"))


def namesake_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff names shared by several workers."""
    return audits.namesake_workers(_t(spark, tables_dir, "staff"))


def project_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project names that differ only in case or surrounding whitespace."""
    return audits.project_name_variants(_t(spark, tables_dir, "shifts"), _t(spark, tables_dir, "budgets"),
                                        _t(spark, tables_dir, "blueprints"), _t(spark, tables_dir, "estimates"))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values carried by several rows in the roster, ledger, submissions and timesheet."""
    keyed = {"staff": "worker_id", "shifts": "seq", "shift_requests": "seq", "clock_entries": "seq"}
    return audits.duplicate_key_report({name: (_t(spark, tables_dir, name), key) for name, key in keyed.items()})


def dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan projects, roles and worker names with their display ranks."""
    return audits.dimension_keys(_t(spark, tables_dir, "blueprints"), _t(spark, tables_dir, "role_rates"),
                                 _t(spark, tables_dir, "staff"))


def format_budget_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The budget variance report in its published text form."""
    return render.format_budget_report(budget_variance_report(spark, tables_dir))


def format_budget_tracker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The budget tracker in its printed form."""
    return render.format_budget_tracker(budget_tracker_report(spark, tables_dir))


def format_shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-shift report with hours and money as text, in report order."""
    return render.format_shift_report(shift_report(spark, tables_dir))


def format_staff_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff summary with current pay as money text."""
    return render.format_staff_summary(staff_hours_summary(spark, tables_dir))
