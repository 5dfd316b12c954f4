"""Tiered commission: the payout ledger and its summaries.

A fact is a cleaned sale paired with a target and its employee attributes.
The tier is all-or-nothing: beating the target (strictly) pays the high rate
on all sales, otherwise the base rate; a missing target is a miss.

Summaries group the ledger with partial (map-side) aggregation. Money totals
are exact decimal sums rounded once. Rows whose group key is NULL leave a
summary; each summary filters on its own keys, so grand totals over all facts
can exceed the sum of the groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.functions import (
    calendar_sort_keys, exact_sum, money_even, round_even, zero_if_null,
)
from payline.operators.cleaning import SALES_KEY, clean_sales
from payline.operators.joins import enrich_employees, join_targets, join_targets_to_grouped

EMP = ("emp_id", "name", "region", "role")
LEDGER_COLUMNS = ("emp_id", "name", "region", "role", "month", "sales", "target",
                  "bonus_pct", "payout", "hit_target")


def paid_facts(sales: DataFrame, targets: DataFrame, employees: DataFrame) -> DataFrame:
    """Cleaned sales joined to their targets and employees (the payable facts)."""
    return enrich_employees(join_targets(clean_sales(sales), targets), employees)


def with_bonus_tier(facts: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """``hit_target`` (strictly above target, NULL target a miss) and ``bonus_pct``."""
    hit = F.coalesce(F.col("sales") > F.col("target"), F.lit(False))
    return (facts.withColumn("hit_target", hit)
                 .withColumn("bonus_pct", F.when(hit, F.lit(rules.high_pct)).otherwise(F.lit(rules.base_pct))))


def with_payout(facts: DataFrame) -> DataFrame:
    """``payout = r2(sales * bonus_pct / 100)``: the rate applies to all sales."""
    return facts.withColumn("payout", round_even(F.col("sales") * F.col("bonus_pct") / 100, 2))


def incentive_detail(facts: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """The row-level payout ledger."""
    return facts.transform(lambda d: with_bonus_tier(d, rules)).transform(with_payout).select(*LEDGER_COLUMNS)


def payout_ledger(sales: DataFrame, targets: DataFrame, employees: DataFrame,
                  rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Raw tables in, payout ledger out."""
    figures = clean_sales(sales.select(*SALES_KEY, "sales", "row_seq")).drop("row_seq")
    return incentive_detail(enrich_employees(join_targets_to_grouped(figures, targets), employees), rules)


def _all_present(cols) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def incentives_by_employee(detail: DataFrame, rules: PayoutRules = DEFAULT_RULES, period=()) -> DataFrame:
    """Annual totals per employee; the annual tier compares the exact totals.

    A ledger of several years names its year column in ``period``."""
    g = (detail.filter(_all_present(EMP))
               .groupBy(*EMP, *period)
               .agg(zero_if_null(exact_sum("sales")).alias("_s"),
                    zero_if_null(exact_sum("target")).alias("_t"),
                    zero_if_null(exact_sum("payout")).alias("_p"),
                    F.count_if(F.col("hit_target")).cast("long").alias("months_above")))
    return g.select(
        *EMP, *period,
        money_even("_s").alias("total_sales"),
        money_even("_t").alias("total_target"),
        money_even("_p").alias("total_payout"),
        "months_above",
        F.when(F.col("_s") > F.col("_t"), F.lit(rules.high_pct)).otherwise(F.lit(rules.base_pct))
         .alias("avg_bonus_pct"),
    )


def incentives_by_region(detail: DataFrame) -> DataFrame:
    """Totals per region label with the distinct employees paid."""
    return (detail.filter(F.col("region").isNotNull())
                  .groupBy("region")
                  .agg(F.countDistinct("emp_id").cast("long").alias("headcount"),
                       money_even(zero_if_null(exact_sum("sales"))).alias("total_sales"),
                       money_even(zero_if_null(exact_sum("payout"))).alias("total_payout")))


def incentives_by_month(detail: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Monthly trend in calendar order; labels that are not months come last."""
    return (detail.filter(F.col("month").isNotNull())
                  .groupBy("month")
                  .agg(money_even(zero_if_null(exact_sum("sales"))).alias("monthly_sales"),
                       money_even(zero_if_null(exact_sum("payout"))).alias("monthly_payout"),
                       F.countDistinct("emp_id").cast("long").alias("employees_paid"))
                  .orderBy(*calendar_sort_keys("month", rules.months)))


def incentives_by_month_stored(ledger: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """``incentives_by_month`` of a stored ledger, read twice: for the sums, and for the
    employees. Together, the sums of each employee would be exchanged as well."""
    facts = ledger.filter(F.col("month").isNotNull())
    staff = facts.groupBy("month").agg(F.countDistinct("emp_id").cast("long").alias("employees_paid"))
    return (facts.groupBy("month")
                 .agg(money_even(zero_if_null(exact_sum("sales"))).alias("monthly_sales"),
                      money_even(zero_if_null(exact_sum("payout"))).alias("monthly_payout"))
                 .join(staff, "month")
                 .orderBy(*calendar_sort_keys("month", rules.months)))


def incentives_by_role(detail: DataFrame) -> DataFrame:
    """Totals per role label; here the bonus is a true mean of the rates."""
    return (detail.filter(F.col("role").isNotNull())
                  .groupBy("role")
                  .agg(F.countDistinct("emp_id").cast("long").alias("headcount"),
                       money_even(zero_if_null(exact_sum("payout"))).alias("total_payout"),
                       round_even(F.avg("bonus_pct"), 1).alias("avg_bonus_pct")))


def one_row_join(*frames: DataFrame) -> DataFrame:
    """Side by side join of one-row frames."""
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(b, "_one"), keyed).drop("_one")


def incentive_kpis(detail: DataFrame, employees: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Headline figures over every fact; employees are counted in the master."""
    facts = detail.agg(
        money_even(zero_if_null(exact_sum("payout"))).alias("grand_total_payout"),
        money_even(zero_if_null(exact_sum("sales"))).alias("grand_total_sales"),
        round_even(F.avg("bonus_pct"), 1).alias("avg_bonus_pct"),
        round_even(F.try_divide(F.count_if(F.col("hit_target")), F.count(F.lit(1))) * 100.0, 1)
         .alias("pct_above_target"),
    )
    staff = employees.agg(F.countDistinct("emp_id").cast("long").alias("total_employees"))
    return one_row_join(facts, staff).withColumn("months_analyzed", F.lit(rules.months_analyzed).cast("long"))


def _sketched_count(column: str):
    """Distinct count from a HyperLogLog sketch of 2^14 registers, whose standard
    error is below 1%; a group without values has none."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(14)))


def approx_headcount_by_region(detail: DataFrame) -> DataFrame:
    """Region totals with a HyperLogLog count of employees: one small sketch per
    group and task crosses the network instead of every distinct id."""
    return (detail.filter(F.col("region").isNotNull())
                  .groupBy("region")
                  .agg(_sketched_count("emp_id").cast("long").alias("headcount"),
                       money_even(zero_if_null(exact_sum("sales"))).alias("total_sales"),
                       money_even(zero_if_null(exact_sum("payout"))).alias("total_payout")))


def approx_employees_paid_by_month(detail: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Monthly trend with a HyperLogLog count of employees paid."""
    return (detail.filter(F.col("month").isNotNull())
                  .groupBy("month")
                  .agg(money_even(zero_if_null(exact_sum("sales"))).alias("monthly_sales"),
                       money_even(zero_if_null(exact_sum("payout"))).alias("monthly_payout"),
                       _sketched_count("emp_id").cast("long").alias("employees_paid"))
                  .orderBy(*calendar_sort_keys("month", rules.months)))


def payout_by_source_file(sales: DataFrame, targets: DataFrame, employees: DataFrame,
                          rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Per inbound file: rows loaded, ledger rows paid from it and their payout.

    Both sides are grouped by file first (one small row per file), so the
    join that lines them up moves only those rows. Files with nothing paid
    show zero.
    """
    loaded = sales.groupBy("source_file").agg(F.count(F.lit(1)).cast("long").alias("rows_loaded"))
    facts = with_payout(with_bonus_tier(paid_facts(sales, targets, employees), rules))
    paid = (facts.groupBy("source_file")
                 .agg(F.count(F.lit(1)).cast("long").alias("rows_paid"),
                      zero_if_null(exact_sum("payout")).alias("_p")))
    return (loaded.join(paid, "source_file", "left")
                  .select("source_file", "rows_loaded",
                          F.coalesce("rows_paid", F.lit(0).cast("long")).alias("rows_paid"),
                          money_even(zero_if_null(F.col("_p"))).alias("total_payout")))
