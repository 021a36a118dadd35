"""Settings for tests of the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def run_as_jobs(spark):
    """Small literal tables run as jobs, as stored tables do, rather than inside the optimizer."""
    rule = "spark.sql.optimizer.excludedRules"
    spark.conf.set(rule, "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation")
    yield
    spark.conf.unset(rule)
