"""Where the inputs lag behind: sales without a target, figures submitted late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.functions import calendar_sort_keys, exact_sum, money_even
from payline.functions.months import month_number
from payline.operators.cleaning import KEY_PARTS, SALES_KEY, clean_sales
from payline.operators.incentives import with_bonus_tier, with_payout
from payline.operators.joins import enrich_employees, join_null_safe


def target_coverage_by_region(sales: DataFrame, targets: DataFrame, employees: DataFrame,
                              rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Per region and month, the share of employee-months with a sale but no target.

    A target row counts even if its amount is missing. An employee listed with
    two regions counts in both. Repeated rows change nothing. Every task holds the keys
    of one of ``KEY_PARTS`` parts.
    """
    dealt = sales.select(*SALES_KEY, "sales", "row_seq").repartition(KEY_PARTS, *SALES_KEY)
    paid = clean_sales(dealt).where(F.col("month").isNotNull()).select(*SALES_KEY)
    known = targets.select(*SALES_KEY).repartition(KEY_PARTS, *SALES_KEY).distinct().withColumn("has_target", F.lit(True))
    regions = employees.where(F.col("region").isNotNull()).select("emp_id", "region").distinct()
    missing = F.count_if(F.col("has_target").isNull())
    total = F.count(F.lit(1))
    return (paid.join(known, list(SALES_KEY), "left").repartition(KEY_PARTS, "emp_id").join(regions, "emp_id")
            .groupBy("region", "month")
            .agg(total.alias("employee_months"), missing.alias("without_target"),
                 (missing / total).alias("share_without_target"))
            .orderBy("region", *calendar_sort_keys("month", rules.months)))


def late_submission_payouts(sales: DataFrame, targets: DataFrame, employees: DataFrame,
                            rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """What was paid for figures submitted more than one month after their month.

    ``sales`` and ``targets`` carry the year. The figure that counts is the one
    first loaded for the employee and month, so a later correction of a figure
    in time is not late. Rows without a valid month or a time are left out.
    """
    key = ["emp_id", "year", "month"]
    first = clean_sales(sales, key, "sale_id")
    month = F.col("year") * 12 + month_number("month", rules.months)
    submitted = F.year("submitted_at") * 12 + F.month("submitted_at")
    late = first.withColumn("months_late", (submitted - month - 1).cast("long")).where(F.col("months_late") >= 1)
    facts = enrich_employees(join_null_safe(late, targets.select(*key, "target"), key, "inner"), employees)
    return (facts.transform(lambda d: with_payout(with_bonus_tier(d, rules)))
            .groupBy(F.date_format("submitted_at", "yyyy-MM").alias("cycle"), *key, "months_late")
            .agg(money_even(exact_sum("payout")).alias("payout")))
