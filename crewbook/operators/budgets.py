"""Budget health: spend against budget, trackers, breach dates and upkeep.

Shifts match a budget when their project equals the budget's project
ignoring case (both lower-cased, nothing trimmed). Spend is aggregated per
lower-cased project first - partial sums before the shuffle, so a site that
holds a large share of the ledger costs no more than any other - and only
then joined to the budgets, which drive every report: unspent budgets
appear, unbudgeted spend does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crewbook.functions.numbers import parse_decimal
from crewbook.functions.text import lower_key, unicode_trim
from crewbook.operators.costing import SUM_COST_TYPE, SUM_HOURS_TYPE, shift_costs
from crewbook.operators.ranking import global_rank

OVER_BUDGET = "OVER BUDGET"
WARNING = "WARNING"
HEALTHY = "HEALTHY"
STATUSES = [HEALTHY, WARNING, OVER_BUDGET]
WARNING_SHARE = "0.8"

# Ledger columns the spend reports read.
PROJECT_COLUMNS = ["seq", "worker_id", "project", "hours"]

ADOPTED = "ADOPTED"
SET = "SET"
INVALID_AMOUNT = "INVALID_AMOUNT"


# Spark rounds results that need over 38 digits. These widths leave room for differences and for a share of
# a budget with six decimals; a typed budget of 10^27 or more has no ``remaining`` and reads healthy.
EXACT_TYPE = "decimal(36,7)"
EXACT_BUDGET_TYPE = "decimal(33,6)"


def spend_by_project_key(costed: DataFrame) -> DataFrame:
    """Spend and shift count per lower-cased project, from costed shifts."""
    return (costed.groupBy(lower_key(F.col("project")).alias("project_key"))
            .agg(F.sum("cost").cast(SUM_COST_TYPE).alias("spent"),
                 F.count(F.lit(1)).alias("shifts_logged")))


def health(spent, budget, warning_share: str):
    """Status on exact amounts: usage > 100 is over, usage > 80 a warning.

    Comparing ``spent > budget`` is ``usage > 100`` without the rounding of a
    division; a budget of 0 or less has usage 0 and always reads healthy.
    """
    spent, budget = spent.cast(EXACT_TYPE), budget.try_cast(EXACT_BUDGET_TYPE)
    return (F.when((budget > 0) & (spent > budget), F.lit(OVER_BUDGET))
            .when((budget > 0) & (spent > budget * F.lit(warning_share).cast("decimal(3,2)")),
                  F.lit(WARNING))
            .otherwise(F.lit(HEALTHY)))


def usage_percent(spent: Column, budget: Column) -> Column:
    """Spend in percent of the budget; 0 for a budget of 0 or less."""
    return F.when(budget > 0, spent.cast("double") / budget.cast("double") * 100).otherwise(F.lit(0.0))


def budget_variance(budgets: DataFrame, shifts: DataFrame, staff: DataFrame,
                    warning_share: str = WARNING_SHARE) -> DataFrame:
    """One row per budget: spent, remaining, usage %, status and progress (0 to 1)."""
    spend = spend_by_project_key(shift_costs(shifts, staff, keep=PROJECT_COLUMNS))
    return variance_from_spend(budgets, spend, warning_share).drop("shifts_logged")


def variance_from_spend(budgets: DataFrame, spend: DataFrame,
                        warning_share: str = WARNING_SHARE) -> DataFrame:
    """The variance columns for each budget row, given spend per project key."""
    b = budgets.select("project", "budget", lower_key(F.col("project")).alias("project_key"))
    joined = b.join(spend, "project_key", "left")
    spent = F.coalesce(F.col("spent"), F.lit(0)).cast(SUM_COST_TYPE)
    budget = F.col("budget")
    usage = usage_percent(spent, budget)
    return joined.select(
        "project", "budget",
        spent.alias("spent"),
        (budget.try_cast(EXACT_BUDGET_TYPE) - spent.cast(EXACT_TYPE)).cast(SUM_COST_TYPE).alias("remaining"),
        usage.alias("usage"),
        health(spent, budget, warning_share).alias("status"),
        F.least(usage / 100, F.lit(1.0)).alias("progress"),
        F.coalesce(F.col("shifts_logged"), F.lit(0)).alias("shifts_logged"),
    )


def budget_tracker(budgets: DataFrame, shifts: DataFrame, staff: DataFrame,
                   estimates: DataFrame, warning_share: str = WARNING_SHARE) -> DataFrame:
    """The variance report plus shifts logged and the stored staff-cost estimate.

    The estimate is looked up by the lower-cased budget name and is 0 when
    there is none; it never changes the status.
    """
    spend = spend_by_project_key(shift_costs(shifts, staff, keep=PROJECT_COLUMNS))
    return tracker_from_spend(budgets, spend, estimates, warning_share)


def tracker_from_spend(budgets: DataFrame, spend: DataFrame, estimates: DataFrame,
                       warning_share: str = WARNING_SHARE) -> DataFrame:
    """The tracker's columns for each budget row, given spend per project key."""
    report = variance_from_spend(budgets, spend, warning_share)
    est = estimates.select(F.col("project_key").alias("_key"), "estimated_cost")
    return (report.join(est, lower_key(F.col("project")) == F.col("_key"), "left")
            .select("project",
                    F.coalesce(F.col("estimated_cost"), F.lit(0)).cast(estimates.schema["estimated_cost"].dataType)
                    .alias("estimated_cost"),
                    "budget", "spent", "remaining", "usage", "shifts_logged", "status"))


def budget_status_counts(report: DataFrame) -> DataFrame:
    """Budgets, total budget and total spend per health status, all three statuses shown."""
    spark = report.sparkSession
    statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = (report.groupBy("status")
              .agg(F.count(F.lit(1)).alias("budgets"),
                   F.sum("budget").alias("budget_total"),
                   F.sum("spent").alias("spent_total")))
    return (F.broadcast(statuses).join(counts, "status", "left")
            .select("status",
                    F.coalesce(F.col("budgets"), F.lit(0)).cast("bigint").alias("budgets"),
                    F.coalesce(F.col("budget_total"), F.lit(0)).cast("decimal(38,2)").alias("budget_total"),
                    F.coalesce(F.col("spent_total"), F.lit(0)).cast("decimal(38,7)").alias("spent_total")))


def top_overspent(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` budgets overspent by the most money, ties by project name."""
    over = (report.where(F.col("spent") > F.col("budget"))
            .select("project", "budget", "spent",
                    (F.col("spent").cast(EXACT_TYPE) - F.col("budget")).cast(SUM_COST_TYPE).alias("overspend"),
                    "status")
            .orderBy(F.col("overspend").desc(), F.col("project").asc())
            .limit(k))
    # At most k rows remain, so numbering them in one task is free.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("overspend").desc(), F.col("project").asc())
    return over.select(F.row_number().over(w).cast("int").alias("rank"),
                       "project", "budget", "spent", "overspend", "status")


def budget_breach_dates(budgets: DataFrame, shifts: DataFrame, staff: DataFrame,
                        warning_share: str = WARNING_SHARE) -> DataFrame:
    """First shift dates on which cumulative spend passed the warning level and the budget.

    Spend is first summed per project key and day, so the running total per
    budget walks at most one row per calendar day, however many shifts a
    site holds.
    """
    from pyspark.sql import Window
    daily = (shift_costs(shifts, staff)
             .groupBy(lower_key(F.col("project")).alias("project_key"), "shift_date")
             .agg(F.sum("cost").alias("day_cost")))
    b = (budgets.where(F.col("budget") > 0)
         .select("project", "budget", lower_key(F.col("project")).alias("project_key")))
    joined = b.join(daily, "project_key", "left")
    w = (Window.partitionBy("project").orderBy("shift_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = joined.withColumn("cum", F.sum("day_cost").over(w))
    share = F.lit(warning_share).cast("decimal(3,2)")
    return (running.groupBy("project", "budget")
            .agg(F.coalesce(F.sum("day_cost"), F.lit(0)).cast(SUM_COST_TYPE).alias("spent"),
                 F.min(F.when(F.col("cum") > F.col("budget") * share, F.col("shift_date"))).alias("warning_date"),
                 F.min(F.when(F.col("cum") > F.col("budget"), F.col("shift_date"))).alias("over_date")))


def unbudgeted_spend(shifts: DataFrame, staff: DataFrame, budgets: DataFrame) -> DataFrame:
    """Spend per exact stored project on shifts whose project matches no budget."""
    keys = budgets.select(lower_key(F.col("project")).alias("project_key")).distinct()
    # One row per project reaches the join, however many shifts a site holds.
    spend = (shift_costs(shifts, staff, keep=PROJECT_COLUMNS).groupBy("project")
             .agg(F.count(F.lit(1)).alias("shifts"),
                  F.sum("hours").cast(SUM_HOURS_TYPE).alias("hours"),
                  F.sum("cost").cast(SUM_COST_TYPE).alias("cost")))
    return (spend.withColumn("project_key", lower_key(F.col("project")))
            .join(keys, "project_key", "left_anti").drop("project_key"))


def resolve_budget_updates(updates: DataFrame, estimates: DataFrame) -> DataFrame:
    """Decide each typed budget change.

    A blank amount (null or exactly empty) adopts the stored estimate of the
    lower-cased, trimmed name, even an estimate of 0, and fails without one.
    Anything else must be a plain decimal number (sign, fraction and exponent
    allowed; ``1,000``, ``£4000``, ``n/a``, ``nan``, ``inf``, ``1_000`` are not).
    """
    est = estimates.select(F.col("project_key").alias("_key"),
                           F.col("estimated_cost").alias("suggested"))
    u = updates.select("seq", unicode_trim(F.col("project")).alias("project_name"), "amount_text")
    joined = u.join(est, lower_key(F.col("project_name")) == F.col("_key"), "left")
    blank = F.col("amount_text").isNull() | (F.col("amount_text") == "")
    parsed = parse_decimal(F.col("amount_text"), 38, 6)
    amount = F.when(blank, F.col("suggested")).otherwise(parsed).cast("decimal(38,6)")
    outcome = (F.when(blank & F.col("suggested").isNotNull(), F.lit(ADOPTED))
               .when(blank, F.lit(INVALID_AMOUNT))
               .when(parsed.isNotNull(), F.lit(SET))
               .otherwise(F.lit(INVALID_AMOUNT)))
    return joined.select("seq", "project_name", "amount_text",
                         "suggested", amount.alias("amount"), outcome.alias("outcome"))


def upsert_budgets(budgets: DataFrame, resolved: DataFrame) -> DataFrame:
    """The new budgets snapshot after applying resolved updates.

    Per exact name the kept update with the largest ``seq`` wins; failed
    updates change nothing. Existing rows keep their ``pos``; new names are
    numbered after the largest existing ``pos`` in order of their first kept
    update.
    """
    return apply_latest_amounts(budgets, latest_amounts(resolved))


def latest_amounts(resolved: DataFrame) -> DataFrame:
    """Per exact name: the kept update with the largest ``seq`` and the first kept ``seq``."""
    kept = resolved.where(F.col("outcome") != INVALID_AMOUNT)
    return (kept.groupBy(F.col("project_name").alias("project"))
            .agg(F.max(F.struct("seq", "amount")).alias("last"),
                 F.min("seq").alias("first_seq")))


def apply_latest_amounts(budgets: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge per-name latest amounts into the budgets; new names follow the existing ``pos``."""
    old = budgets.select("project", "budget", "pos")
    merged = old.join(latest, "project", "full_outer")
    existing = (merged.where(F.col("pos").isNotNull())
                .select("project",
                        F.coalesce(F.col("last.amount"), F.col("budget")).cast("decimal(38,6)").alias("budget"),
                        "pos"))
    fresh = merged.where(F.col("pos").isNull()).select(
        "project", F.col("last.amount").cast("decimal(38,6)").alias("budget"), "first_seq")
    base = budgets.select(F.coalesce(F.max("pos"), F.lit(0)).alias("m")).scalar()
    numbered = (global_rank(fresh, [F.col("first_seq"), F.col("project")])
                .select("project", "budget", (F.col("rank") + base).alias("pos")))
    return existing.unionByName(numbered)


def plan_estimate_budget_spend(plan_totals: DataFrame, estimates: DataFrame, budgets: DataFrame,
                               costed: DataFrame) -> DataFrame:
    """Plan cost, latest stored estimate, budget and actual spend per lower-cased project.

    A key appears when any plan, budget or estimate has it; shift projects
    with none of those give no row. Each side is aggregated to one row per
    key first, so the joins are key-to-key and co-partitioned.
    """
    plans = (plan_totals.groupBy(lower_key(F.col("project")).alias("project_key"))
             .agg(F.sum("total").cast("decimal(38,6)").alias("plan_cost")))
    est = (estimates.groupBy(lower_key(F.col("project_key")).alias("project_key"))
           .agg(F.max(F.struct("estimate_seq", "estimated_cost")).alias("_e"))
           .select("project_key", F.col("_e.estimated_cost").cast("decimal(20,6)").alias("estimate")))
    bud = (budgets.groupBy(lower_key(F.col("project")).alias("project_key"))
           .agg(F.min(F.struct("pos", "budget")).alias("_b"))
           .select("project_key", F.col("_b.budget").cast("decimal(14,2)").alias("budget")))
    spend = spend_by_project_key(costed).select("project_key", "spent")
    keys = (plans.select("project_key").unionByName(est.select("project_key"))
            .unionByName(bud.select("project_key")).distinct())
    return (keys.join(plans, "project_key", "left").join(est, "project_key", "left")
            .join(bud, "project_key", "left").join(spend, "project_key", "left")
            .select("project_key", "plan_cost", "estimate", "budget",
                    F.coalesce(F.col("spent"), F.lit(0)).cast(SUM_COST_TYPE).alias("spent")))
