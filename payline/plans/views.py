"""The SQL reports: two views over the raw tables and six reports on them.

These follow the SQL definition of the reports, which differs from the payout
ledger on purpose: duplicate submissions are all paid, unknown employees and
NULL keys drop out of the strict joins, ties round away from zero, the
employee bonus is a true mean and variance is rounded once from unrounded terms.

The reports by employee or region first add up the payments per employee id and
then join the employee records. An account that holds a tenth of all sales is
then one row in that join, not one task. A repeated employee record repeats the
sums, as it repeats the payments in the views.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.functions import calendar_sort_keys, exact_sum, money_half_up, round_half_up
from payline.functions.sqlfiles import load_sql
from payline.operators.cleaning import drop_negative
from payline.operators.incentives import EMP, with_bonus_tier
from payline.operators.joins import join_strict
from payline.sources.tables import RawTables

SQL_DIR = Path(__file__).parent / "sql"
AMOUNTS = ("sales", "target", "payout", "expected_payout", "variance")


def reference_sql(name: str) -> str:
    """DuckDB statement of what the report ``name`` returns."""
    return load_sql(SQL_DIR, name)


def _priced(pairs: DataFrame, rules: PayoutRules) -> DataFrame:
    """Sale-target pairs with the amounts of both views."""
    tiered = with_bonus_tier(pairs, rules)
    actual = F.col("sales") * F.when(F.col("hit_target"), F.lit(rules.high_rate)).otherwise(F.lit(rules.base_rate))
    expected = F.col("target") * rules.expected_rate
    return tiered.select(
        "*", round_half_up(actual, 2).alias("payout"), round_half_up(expected, 2).alias("expected_payout"), round_half_up(actual - expected, 2).alias("variance"))


def _payments(t: RawTables, rules: PayoutRules) -> DataFrame:
    """One row for every payment in the views, before employees are joined."""
    pairs = drop_negative(t.sales).join(t.targets.select("emp_id", "month", "target"), ["emp_id", "month"])
    return _priced(pairs, rules)


def incentive_view(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Raw sales paid through strict joins."""
    return _priced(join_strict(drop_negative(t.sales), t.targets, t.employees), rules).select(
        *EMP, "month", "sales", "target", "bonus_pct", "payout")


def reconciliation_view(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Actual against expected payout per strictly joined row."""
    return _priced(join_strict(drop_negative(t.sales), t.targets, t.employees), rules).select(
        *EMP, "month", F.col("sales").alias("actual_sales"), F.col("target").alias("target_sales"),
        F.col("payout").alias("actual_payout"), "expected_payout", "variance")


def _sums_with_employees(t: RawTables, rules: PayoutRules) -> DataFrame:
    """Exact sums per employee id, beside every record of that employee."""
    sums = _payments(t, rules).groupBy("emp_id").agg(
        *[exact_sum(c).alias(c) for c in AMOUNTS], F.sum("bonus_pct").alias("bonus"), F.count(F.lit(1)).alias("n"))
    return sums.join(t.employees.select(*EMP), "emp_id")


def _mean_bonus():
    return round_half_up(F.sum("bonus") / F.sum("n"), 1)


def employee_payout(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Annual payout per employee with the true mean bonus rate."""
    return _sums_with_employees(t, rules).groupBy(*EMP).agg(
        F.sum("sales").cast("double").alias("total_sales"), F.sum("target").cast("double").alias("total_target"),
        money_half_up(F.sum("payout")).alias("total_payout"), _mean_bonus().alias("avg_bonus_pct"))


def region_payout(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Payout per region with headcount, target and mean bonus rate."""
    return _sums_with_employees(t, rules).groupBy("region").agg(
        F.countDistinct("emp_id").alias("headcount"),
        *[money_half_up(F.sum(c)).alias(f"total_{c}") for c in ("sales", "target", "payout")],
        _mean_bonus().alias("avg_bonus_pct"))


def monthly_trend(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Monthly payout counting paid rows; labels that are not months first."""
    return (incentive_view(t, rules).groupBy("month")
            .agg(money_half_up(exact_sum("payout")).alias("monthly_payout"), F.count(F.lit(1)).alias("employees_paid"))
            .orderBy(*calendar_sort_keys("month", rules.months, unknown_last=False)))


def top_performers(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """The employees with the largest total payout, numbered from 1."""
    order = [F.desc("total_payout"), *[F.asc_nulls_first(c) for c in EMP]]
    top = employee_payout(t, rules).select(*EMP, "total_payout").orderBy(*order).limit(rules.top_k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def employee_reconciliation(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Actual against expected payout per employee, largest variance first."""
    sums = _sums_with_employees(t, rules).groupBy(*EMP).agg(
        *[F.sum(c).alias(c) for c in ("payout", "expected_payout", "variance")])
    share = F.try_divide(F.col("variance").cast("double"), F.col("expected_payout").cast("double")) * 100
    return sums.select(
        *EMP, money_half_up("payout").alias("total_actual_payout"), money_half_up("expected_payout").alias("total_expected_payout"),
        money_half_up("variance").alias("total_variance"), round_half_up(share, 1).alias("variance_pct")
    ).orderBy(F.abs("total_variance").desc())


def monthly_reconciliation(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Reconciliation totals per month; labels that are not months first."""
    names = {"actual_payout": "total_actual", "expected_payout": "total_expected", "variance": "total_variance"}
    return (reconciliation_view(t, rules).groupBy("month")
            .agg(*[money_half_up(exact_sum(c)).alias(name) for c, name in names.items()])
            .orderBy(*calendar_sort_keys("month", rules.months, unknown_last=False)))
