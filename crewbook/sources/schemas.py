"""Declared schemas of the raw input tables.

Jobs read with these schemas instead of inferring them, so a file with a
missing or retyped column fails at the scan instead of deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLAN_LINE = T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("days", T.DecimalType(10, 4)),
])

SCHEMAS: dict[str, T.StructType] = {
    "staff": T.StructType([
        T.StructField("worker_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("skill", T.StringType()),
        T.StructField("day_rate", T.DecimalType(10, 2)),
        T.StructField("contracted_hours", T.DecimalType(8, 2)),
        T.StructField("pos", T.LongType()),
    ]),
    "role_rates": T.StructType([
        T.StructField("role", T.StringType()),
        T.StructField("day_rate", T.DecimalType(10, 2)),
        T.StructField("pos", T.LongType()),
    ]),
    "shifts": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("worker_id", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("hours", T.DecimalType(6, 2)),
        T.StructField("shift_date", T.DateType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
    ]),
    "shift_requests": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("worker_ref", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
    ]),
    "requirements": T.StructType([
        T.StructField("estimate_seq", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("role_text", T.StringType()),
        T.StructField("quantity_text", T.StringType()),
        T.StructField("days_text", T.StringType()),
    ]),
    "blueprints": T.StructType([
        T.StructField("project", T.StringType()),
        T.StructField("lines", T.ArrayType(PLAN_LINE)),
    ]),
    "budgets": T.StructType([
        T.StructField("project", T.StringType()),
        T.StructField("budget", T.DecimalType(14, 2)),
        T.StructField("pos", T.LongType()),
    ]),
    "estimates": T.StructType([
        T.StructField("project_key", T.StringType()),
        T.StructField("estimated_cost", T.DecimalType(20, 6)),
        T.StructField("estimate_seq", T.LongType()),
    ]),
    "budget_updates": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("amount_text", T.StringType()),
    ]),
    "clock_entries": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("worker", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("entered_at", T.TimestampNTZType()),
    ]),
    "worker_contracts": T.StructType([
        T.StructField("contract_id", T.LongType()),
        T.StructField("worker_id", T.LongType()),
        T.StructField("contracted_hours", T.DecimalType(8, 2)),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name``."""
    try:
        return SCHEMAS[name]
    except KeyError:
        raise KeyError(f"no declared schema for table {name!r}") from None
