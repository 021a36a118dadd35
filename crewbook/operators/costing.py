"""Labour cost of ledger shifts.

A shift costs hours x the worker's own day rate / 8 (an eight-hour day).
The cost is exact: ``x / 8`` is written ``x * 0.125``, so
``decimal(6,2) * decimal(10,2) * 0.125`` is an exact ``decimal(21,7)`` and
sums do not depend on how rows are partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from crewbook.functions.text import lower_key

HOURS_PER_DAY = 8
COST_TYPE = "decimal(21,7)"
SUM_COST_TYPE = "decimal(38,7)"
SUM_HOURS_TYPE = "decimal(38,2)"

STAFF_COLUMNS = ["worker_id", "name", "skill", "day_rate", "contracted_hours", "pos"]
SHIFT_COLUMNS = ["seq", "worker_id", "project", "hours", "shift_date", "start_time", "end_time"]


def per_hour(hours_per_day: int = HOURS_PER_DAY) -> Column:
    """The exact factor that turns a day rate into an hourly rate."""
    factor = Decimal(1) / Decimal(hours_per_day)
    if factor * hours_per_day != 1 or factor.as_tuple().exponent < -10:
        raise ValueError("the working day must divide a power of ten exactly")
    return F.lit(factor)


def labour_cost(hours: Column, day_rate: Column, hours_per_day: int = HOURS_PER_DAY) -> Column:
    """hours x day_rate / hours_per_day, as an exact decimal."""
    return (hours * day_rate * per_hour(hours_per_day)).cast(COST_TYPE)


def unique_rows(df: DataFrame, key: list[str], columns: list[str] | None = None) -> DataFrame:
    """``df`` restricted to ``columns`` with re-delivered copies counted once.

    Re-delivered rows are identical copies of one key, so on a table this is
    a ``distinct`` over the columns the caller needs (``key`` among them): a
    hash aggregate, no sort, and only those columns read. Rows are dealt out by
    key first, as hardly any are copies: aggregating them while a file is read
    would hold the whole part of the file in memory. On a stream it is the state
    store's drop of repeated keys, which also catches a copy arriving in a later batch.
    """
    columns = columns or df.columns
    if df.isStreaming:
        return df.dropDuplicates(key).select(*columns)
    return df.select(*columns).repartition(*key).distinct()


def unique_workers(staff: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The roster with re-delivered copies counted once: one row per worker id.

    ``columns`` (with ``worker_id``) are the ones the caller needs; the
    roster's rows for one id are identical copies, so each id keeps one row.
    They are not dealt out by id: joins on it do that, and can then split the
    shifts of a busy worker.
    """
    return staff.where(F.col("worker_id").isNotNull()).select(*(columns or STAFF_COLUMNS)).distinct()


def first_row_per_worker(staff: DataFrame) -> DataFrame:
    """One row per worker id, the one with the smallest ``pos`` if an id's rows differ."""
    rest = [c for c in STAFF_COLUMNS if c not in ("worker_id", "pos")]
    best = F.min(F.struct("pos", *rest)).alias("w")
    return (staff.where(F.col("worker_id").isNotNull())
            .groupBy("worker_id").agg(best)
            .select("worker_id", *[F.col(f"w.{c}").alias(c) for c in rest], F.col("w.pos").alias("pos")))


COSTED_SHIFT_COLUMNS = ["seq", "worker_id", "project", "shift_date", "hours"]


def unique_shifts(shifts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The ledger with re-delivered rows (same ``seq``) counted once."""
    return unique_rows(shifts, ["seq"], columns)


def shift_costs(shifts: DataFrame, staff: DataFrame, hours_per_day: int = HOURS_PER_DAY,
                keep: list[str] | None = None, on_orphan: str = "drop") -> DataFrame:
    """Each ledger shift with its worker's name and its exact labour cost.

    Shifts of workers missing from the roster (orphans) cannot be priced and
    are left out; ``orphan_shifts`` lists them. ``keep`` names the ledger
    columns to carry (``seq``, ``worker_id`` and ``hours`` always come), so a
    report reads and de-duplicates only what it uses. ``on_orphan="error"``
    makes the job fail on the first orphan instead of leaving it out.
    """
    if on_orphan not in ("drop", "error"):
        raise ValueError(f"on_orphan must be 'drop' or 'error', not {on_orphan!r}")
    keep = keep or COSTED_SHIFT_COLUMNS
    columns = ["seq", "worker_id", "hours"] + [c for c in keep if c not in ("seq", "worker_id", "hours")]
    workers = unique_workers(staff, ["worker_id", "name", "day_rate"])
    out = [c for c in ["seq", "worker_id", "name", "project", "shift_date", "hours"] if c in columns or c == "name"]
    cost = labour_cost(F.col("hours"), F.col("day_rate"), hours_per_day)
    if on_orphan == "error":
        # The check sits inside the cost, so column pruning cannot drop it.
        cost = F.when(F.col("name").isNull(),
                      F.raise_error(F.concat(F.lit("shift of unknown worker, seq "),
                                             F.col("seq").cast("string")))).otherwise(cost).cast(COST_TYPE)
    how = "left" if on_orphan == "error" else "inner"
    return (unique_shifts(shifts, columns)
            .join(workers, "worker_id", how)
            .select(*out, cost.alias("cost")))


def orphan_shifts(shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """Ledger shifts whose worker id is in no roster row."""
    known = staff.select("worker_id").where(F.col("worker_id").isNotNull())
    return (unique_shifts(shifts, COSTED_SHIFT_COLUMNS)
            .join(known, "worker_id", "left_anti")
            .select("seq", "worker_id", "project", "shift_date", "hours"))


def with_project_key(df: DataFrame, column: str = "project", key: str = "project_key") -> DataFrame:
    """Add the lower-cased, untrimmed project key used to match projects across tables."""
    return df.withColumn(key, lower_key(F.col(column)))
