"""Reconciliation of the commission actually earned against an expected rate.

Actual payout multiplies by the rate first (``sales * 0.10``), so it can be a
cent away from the ledger's ``sales * 10 / 100``. The expected payout is a flat
share of target. Both are computed from ledger columns, so reconciliation can
run on a stored ledger instead of repeating the clean-and-join work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.functions import calendar_sort_keys, exact_sum, money_even, round_even, zero_if_null

EMP = ("emp_id", "name", "region", "role")
FACT = ("emp_id", "name", "region", "role", "month", "sales", "target")


def with_actual_payout(facts: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """``r2(sales * 0.10)`` above target, else ``r2(sales * 0.05)``; NULL target is a miss."""
    hit = F.coalesce(F.col("sales") > F.col("target"), F.lit(False))
    actual = F.when(hit, round_even(F.col("sales") * rules.high_rate, 2)) \
              .otherwise(round_even(F.col("sales") * rules.base_rate, 2))
    return facts.withColumn("actual_payout", actual)


def with_expected_payout(facts: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """``r2(target * 0.05)``; NULL when the target is."""
    return facts.withColumn("expected_payout", round_even(F.col("target") * rules.expected_rate, 2))


def actual_payout(facts: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    return with_actual_payout(facts, rules).select(*FACT, "actual_payout")


def expected_payout(facts: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    return with_expected_payout(facts, rules).select(*FACT, "expected_payout")


def reconciliation_detail(facts: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Row-level variance from the rounded terms, and its percentage of expected."""
    r = with_expected_payout(with_actual_payout(facts, rules), rules)
    variance = round_even(F.col("actual_payout") - F.col("expected_payout"), 2)
    return (r.withColumn("variance", variance)
             .withColumn("variance_pct",
                         round_even(F.try_divide(F.col("variance"), F.col("expected_payout")) * 100.0, 1))
             .select(*FACT, "actual_payout", "expected_payout", "variance", "variance_pct"))


def largest_variance_first(by_employee: DataFrame) -> DataFrame:
    """The order of the employee section; files are read back in any order."""
    return by_employee.orderBy(F.abs("total_variance").desc(), *[F.col(c).asc() for c in EMP])


def reconciliation_by_employee(recon: DataFrame) -> DataFrame:
    """Totals per employee with status; largest absolute variance first.

    Rows with a NULL attribute are left out. ``UNDERPAID`` includes zero.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in EMP])
    g = (recon.filter(present)
              .groupBy(*EMP)
              .agg(money_even(zero_if_null(exact_sum("actual_payout"))).alias("total_actual_payout"),
                   money_even(zero_if_null(exact_sum("expected_payout"))).alias("total_expected_payout"),
                   money_even(zero_if_null(exact_sum("variance"))).alias("total_variance")))
    return (g.withColumn("variance_pct",
                         round_even(F.try_divide(F.col("total_variance"), F.col("total_expected_payout")) * 100.0, 1))
             .withColumn("status", F.when(F.col("total_variance") > 0, F.lit("OVERPAID")).otherwise(F.lit("UNDERPAID")))
             .transform(largest_variance_first))


def reconciliation_by_month(recon: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Monthly totals over every fact, orphans included; calendar order."""
    return (recon.filter(F.col("month").isNotNull())
                 .groupBy("month")
                 .agg(money_even(zero_if_null(exact_sum("actual_payout"))).alias("total_actual"),
                      money_even(zero_if_null(exact_sum("expected_payout"))).alias("total_expected"),
                      money_even(zero_if_null(exact_sum("variance"))).alias("total_variance"))
                 .orderBy(*calendar_sort_keys("month", rules.months)))


def reconciliation_summary(by_employee: DataFrame) -> DataFrame:
    """Grand totals of the employee reconciliation and counts by sign."""
    v = F.col("total_variance")
    return by_employee.agg(
        money_even(zero_if_null(exact_sum("total_actual_payout"))).alias("grand_actual_payout"),
        money_even(zero_if_null(exact_sum("total_expected_payout"))).alias("grand_expected_payout"),
        money_even(zero_if_null(exact_sum("total_variance"))).alias("grand_variance"),
        F.count_if(v > 0).cast("long").alias("overpaid_count"),
        F.count_if(v < 0).cast("long").alias("underpaid_count"),
        F.count_if(v == 0).cast("long").alias("exact_count"),
    )
