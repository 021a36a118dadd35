"""Outputs named by URI, exact money, typed times and reruns."""

from __future__ import annotations

import csv
import datetime as dt
import os
from decimal import Decimal

import pytest

from crewbook.operators import budgets, intake as rules
from crewbook.sources.storage import path_exists, read_stored, write_marker
from compare import norm


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_missing_tables_are_empty_and_markers_can_be_written_twice(spark, scratch):
    assert read_stored(spark, f"{scratch}/none", "a long").count() == 0
    for _ in range(2):
        write_marker(spark, f"{scratch}/folder/done")
    assert path_exists(spark, f"file://{scratch}/folder/done")


def test_remaining_and_overspend_keep_seven_decimals(spark):
    budget = spark.createDataFrame([("Site", Decimal("0.10"))], "project string, budget decimal(14,2)")
    spend = spark.createDataFrame([("site", Decimal("0.1250125"), 1)], "project_key string, spent decimal(38,7), shifts_logged long")
    report = budgets.variance_from_spend(budget, spend)
    assert report.first()["remaining"] == Decimal("-0.0250125")
    assert budgets.top_overspent(report).first()["overspend"] == Decimal("0.0250125")


def test_entry_times_stay_as_typed_when_clocks_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        entries = spark.createDataFrame([(1, "Ann", "08:00", "16:00", dt.datetime(2026, 3, 29, 1, 30, 5, 250000))],
                                        "seq long, worker string, start_time string, end_time string, entered_at timestamp_ntz")
        assert rules.timesheet_entries(entries).selectExpr("string(logged_at)").first()[0] == "2026-03-29 01:30:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
