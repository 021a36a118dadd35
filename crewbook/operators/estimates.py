"""Staffing estimates and project plans priced at standard role rates.

Plans and estimates use the role's standard day rate, not a worker's own
rate. ``role_rates`` is a fixed list of a few roles, so it is broadcast to
every task instead of shuffling the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crewbook.functions.numbers import parse_decimal, parse_integer
from crewbook.functions.text import lower_key, unicode_trim

UNKNOWN_ROLE = "UNKNOWN_ROLE"
BAD_NUMBER = "BAD_NUMBER"
NOT_POSITIVE = "NOT_POSITIVE"
EMPTY_PROJECT = "EMPTY_PROJECT"

LINE_COST_TYPE = "decimal(32,6)"
TOTAL_TYPE = "decimal(38,6)"


def _rates(role_rates: DataFrame) -> DataFrame:
    return F.broadcast(role_rates.select(F.col("role").alias("_rate_role"),
                                         F.col("day_rate").alias("rate")))


def canonical_roles(role_rates: DataFrame) -> DataFrame:
    """Lower-cased role -> canonical spelling; the earliest role wins a case clash."""
    return F.broadcast(
        role_rates.groupBy(lower_key(F.col("role")).alias("_role_key"))
        .agg(F.min_by("role", "pos").alias("role")))


def validate_requirements(requirements: DataFrame, role_rates: DataFrame,
                          min_days: str | None = None) -> DataFrame:
    """Check typed requirement lines and derive person-days for the valid ones.

    Project and role are trimmed of any whitespace; the role must be a known
    role in any case and takes its canonical spelling; quantity must be an
    integer and days a plain decimal number, both above 0. ``reason`` names the
    first failed check, in the order unknown role, bad number, not positive,
    empty project, and is null for a valid line. ``min_days`` (for example
    ``"0.5"``) also rejects shorter lines as NOT_POSITIVE.
    """
    r = requirements.select(
        "estimate_seq", "line_no",
        unicode_trim(F.col("project")).alias("project_name"),
        lower_key(unicode_trim(F.col("role_text"))).alias("_role_key"),
        parse_integer(F.col("quantity_text"), "int").alias("quantity"),
        parse_decimal(F.col("days_text"), 10, 4).alias("days"))
    v = r.join(canonical_roles(role_rates), "_role_key", "left")
    q, d = F.col("quantity"), F.col("days")
    reason = (F.when(F.col("role").isNull(), F.lit(UNKNOWN_ROLE))
              .when(q.isNull() | d.isNull(), F.lit(BAD_NUMBER))
              .when((q <= 0) | (d <= 0), F.lit(NOT_POSITIVE)))
    if min_days is not None:
        reason = reason.when(d < F.lit(min_days).cast("decimal(10,4)"), F.lit(NOT_POSITIVE))
    reason = reason.when(F.col("project_name").isNull() | (F.col("project_name") == ""), F.lit(EMPTY_PROJECT))
    return v.select(
        "estimate_seq", "line_no", "project_name", "role", "quantity", "days",
        F.when(reason.isNull(), (q.cast("decimal(10,0)") * d)).cast("decimal(21,4)").alias("person_days"),
        reason.alias("reason"))


def estimate_line_costs(validated: DataFrame, role_rates: DataFrame) -> DataFrame:
    """Each valid line priced at its role's day rate: person-days x rate, exact."""
    return (validated.where(F.col("reason").isNull())
            .join(_rates(role_rates), F.col("role") == F.col("_rate_role"), "inner")
            .select("estimate_seq", "line_no", "project_name", "role", "person_days", "rate",
                    (F.col("person_days") * F.col("rate")).cast(LINE_COST_TYPE).alias("cost")))


def estimate_totals(validated: DataFrame, role_rates: DataFrame) -> DataFrame:
    """Total of the valid priced lines of each estimate submission.

    The name comes from the submission's first line that has one, valid or
    not; a submission without valid lines gives no row.
    """
    return named_totals(submission_groups(validated, role_rates))


def submission_groups(validated: DataFrame, role_rates: DataFrame) -> DataFrame:
    """Per submission: its first named line, and total and count of its valid priced lines.

    A plain aggregation, so a stream can keep it in its state while the lines
    of one submission arrive in different batches.
    """
    # Every line stays, since an invalid one may name the submission; only
    # valid lines carry a cost. One broadcast join and one aggregation.
    priced = (validated.join(_rates(role_rates), F.col("role") == F.col("_rate_role"), "left")
              .select("estimate_seq", "line_no", "project_name",
                      F.when(F.col("reason").isNull(), F.col("person_days") * F.col("rate"))
                      .cast(LINE_COST_TYPE).alias("cost")))
    named = F.when(F.col("project_name") != "", F.struct("line_no", "project_name"))
    return priced.groupBy("estimate_seq").agg(
        F.min(named).alias("first"), F.sum("cost").alias("total"), F.count("cost").alias("lines"))


def named_totals(groups: DataFrame) -> DataFrame:
    """The totals of submissions with at least one valid line."""
    return (groups.where(F.col("lines") > 0)
            .select("estimate_seq",
                    F.col("first.project_name").alias("project_name"),
                    lower_key(F.col("first.project_name")).alias("project_key"),
                    F.col("total").cast(TOTAL_TYPE).alias("total"),
                    "lines"))


def upsert_estimates(estimates: DataFrame, totals: DataFrame) -> DataFrame:
    """New estimates snapshot: per project key the candidate with the largest ``estimate_seq``.

    A new total replaces the stored one; it is never added to it. Keys match
    exactly, so a stored key with a trailing space is another project.
    """
    stored = estimates.select("project_key", F.col("estimated_cost").cast(TOTAL_TYPE).alias("cost"),
                              "estimate_seq")
    fresh = totals.select("project_key", F.col("total").cast(TOTAL_TYPE).alias("cost"), "estimate_seq")
    return (stored.unionByName(fresh)
            .groupBy("project_key")
            .agg(F.max(F.struct("estimate_seq", "cost")).alias("last"))
            .select("project_key", F.col("last.cost").alias("estimated_cost"),
                    F.col("last.estimate_seq").alias("estimate_seq")))


def flatten_blueprints(blueprints: DataFrame) -> DataFrame:
    """One row per plan line with its 1-based position; empty or null plans give none."""
    return (blueprints.select("project", F.posexplode("lines").alias("_pos", "line"))
            .select("project", (F.col("_pos") + 1).cast("bigint").alias("line_no"),
                    F.col("line.role").alias("role"), F.col("line.quantity").alias("quantity"),
                    F.col("line.days").alias("days")))


def price_plan_lines(lines: DataFrame, role_rates: DataFrame) -> DataFrame:
    """Flat plan lines priced at quantity x days x rate.

    The role must match exactly (case-sensitive, untrimmed); unknown,
    wrong-case and null roles cost 0. Cost is null when quantity or days is.
    """
    return (lines.join(_rates(role_rates), F.col("role") == F.col("_rate_role"), "left")
            .select("project", "line_no", "role", "quantity", "days",
                    F.coalesce(F.col("rate"), F.lit(0)).cast("decimal(10,2)").alias("rate"),
                    (F.col("quantity").cast("decimal(10,0)") * F.col("days")
                     * F.coalesce(F.col("rate"), F.lit(0)).cast("decimal(10,2)"))
                    .cast(LINE_COST_TYPE).alias("cost")))


def plan_line_costs(blueprints: DataFrame, role_rates: DataFrame,
                    project: str | None = None) -> DataFrame:
    """Priced lines of every plan, or of the one plan named exactly ``project``."""
    if project is not None:
        blueprints = blueprints.where(F.col("project") == F.lit(project))
    return price_plan_lines(flatten_blueprints(blueprints), role_rates)


def plan_totals(blueprints: DataFrame, role_rates: DataFrame) -> DataFrame:
    """Per plan: number of lines and total cost (null line costs skipped, 0 if none).

    Plans are only priced; stored estimates are not touched.
    """
    sums = (plan_line_costs(blueprints, role_rates)
            .groupBy("project").agg(F.sum("cost").alias("total")))
    plans = blueprints.select("project",
                              F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("lines"))
    plans = plans.select("project", F.when(F.col("lines") < 0, F.lit(0)).otherwise(F.col("lines"))
                         .cast("bigint").alias("lines"))
    return (plans.join(sums, "project", "left")
            .select("project", "lines",
                    F.coalesce(F.col("total"), F.lit(0)).cast(TOTAL_TYPE).alias("total")))
