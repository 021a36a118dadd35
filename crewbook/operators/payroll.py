"""Hours, pay and shift reports over the whole ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crewbook.operators.costing import (
    HOURS_PER_DAY, SUM_COST_TYPE, SUM_HOURS_TYPE, per_hour, shift_costs,
    unique_shifts, unique_workers)

OWES_HOURS = "OWES HOURS"
TARGET_MET = "TARGET MET"


def staff_hours_summary(staff: DataFrame, shifts: DataFrame,
                        hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """Per worker: hours worked over the whole ledger against the contract, and pay.

    Workers without shifts have worked 0. ``difference`` is unsigned; the
    status says which way it goes. Pay is hours x day rate / 8, exact.
    """
    workers = unique_workers(staff, ["worker_id", "name", "contracted_hours", "day_rate"])
    return hours_against_contract(workers, worked_by_worker(shifts), hours_per_day)


def worked_by_worker(shifts: DataFrame) -> DataFrame:
    """Hours worked per worker id over the whole ledger."""
    return (unique_shifts(shifts, ["seq", "worker_id", "hours"])
            .groupBy("worker_id").agg(F.sum("hours").alias("worked")))


def hours_against_contract(workers: DataFrame, worked: DataFrame,
                           hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """The summary columns for one row per worker, given hours worked per worker id."""
    w = workers.join(worked.select("worker_id", "worked"), "worker_id", "left")
    worked_col = F.coalesce(F.col("worked"), F.lit(0)).cast(SUM_HOURS_TYPE)
    short = F.col("contracted_hours") - worked_col
    return w.select(
        "worker_id", "name",
        worked_col.alias("worked"),
        "contracted_hours",
        F.abs(short).cast(SUM_HOURS_TYPE).alias("difference"),
        F.when(short > 0, F.lit(OWES_HOURS)).otherwise(F.lit(TARGET_MET)).alias("status"),
        # decimal(20,2) keeps the product exact: (20,2) x (10,2) x (3,3) is (35,7).
        (worked_col.cast("decimal(20,2)") * F.col("day_rate") * per_hour(hours_per_day))
        .cast(SUM_COST_TYPE).alias("pay"),
    )


def worker_project_summary(shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """Hours and cost per worker name and exact project text, sorted by both.

    Grouping is by name, so namesakes merge, and by the exact stored project,
    so case variants stay apart, as on the manager's dashboard.
    """
    costed = shift_costs(shifts, staff, keep=["seq", "worker_id", "project", "hours"])
    return worker_project_totals(costed).orderBy("worker", "project")


def worker_project_totals(costed: DataFrame) -> DataFrame:
    """Unsorted hours and cost per worker name and exact project, from costed shifts."""
    return (costed.groupBy(F.col("name").alias("worker"), "project")
            .agg(F.sum("hours").cast(SUM_HOURS_TYPE).alias("hours"),
                 F.sum("cost").cast(SUM_COST_TYPE).alias("cost")))


def total_outgoings(shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """One row: the labour cost of every priced shift, budgeted or not."""
    return outgoings_of(shift_costs(shifts, staff, keep=["seq", "worker_id", "hours"]))


def outgoings_of(costed: DataFrame) -> DataFrame:
    """Total cost and number of costed shifts, as one row (0 when there are none)."""
    return (costed
            .agg(F.coalesce(F.sum("cost"), F.lit(0)).cast(SUM_COST_TYPE).alias("total_cost"),
                 F.count(F.lit(1)).alias("shifts")))


def shift_report(shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per priced shift, sorted by worker, then project, then ledger order."""
    return (shift_costs(shifts, staff)
            .select("seq", F.col("name").alias("worker"), "project", "shift_date", "hours", "cost")
            .orderBy("worker", "project", "seq"))


def ledger_preview(shifts: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` ledger rows in arrival order (a top-k on ``seq``).

    The smallest ``n`` distinct ``seq`` values are found on that one column
    (partial de-duplication, then a top-k), and only those ``n`` keys, a
    fixed-size set, are broadcast to pick their rows from the ledger.
    """
    first = shifts.select("seq").distinct().orderBy("seq").limit(n)
    return (unique_shifts(shifts.join(F.broadcast(first), "seq", "left_semi"))
            .select(*shifts.columns).orderBy("seq"))


def worker_monthly_hours(shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """Shifts, hours and pay per worker and calendar month of the shift: a pay-period view.

    Pay is hours x the worker's day rate / 8, exact; shifts of unknown
    workers are left out.
    """
    costed = shift_costs(shifts, staff, keep=["seq", "worker_id", "shift_date", "hours"])
    return (costed.groupBy("worker_id", "name", F.trunc("shift_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("shifts"),
                 F.sum("hours").cast(SUM_HOURS_TYPE).alias("hours"),
                 F.sum("cost").cast(SUM_COST_TYPE).alias("pay")))
