"""What the payout rules cost: other plans, double payments, corrections, several years.

Every summary first adds up per employee or per key, with partial aggregation on
each task, and only then joins or compares. So an account that holds a tenth of
all sales adds one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.functions import exact_sum, money_even, round_even, zero_if_null
from payline.operators.cleaning import clean_sales
from payline.operators.incentives import EMP, LEDGER_COLUMNS, incentives_by_employee, with_bonus_tier, with_payout
from payline.operators.joins import enrich_employees, join_null_safe, join_targets
from payline.sources.tables import nan_to_null

KEY = ["emp_id", "month"]


def compare_commission_plans(facts: DataFrame, bonus_rates=(8, 10, 12), target_pcts=(90, 100, 110),
                             current=(10, 100), rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """What every combination of bonus rate and target threshold would have paid.

    One row per plan: its total, the change against the ``current`` plan, and how
    many employees would get more or less over all their facts. A missing target
    is a miss under every plan. Facts without an employee id count in the totals
    only. ``current`` must be one of the plans.
    """
    plans = [(rate, pct) for rate in bonus_rates for pct in target_pcts]

    def paid(rate: int, pct: int):
        hit = F.coalesce(F.col("sales") > F.col("target") * (pct / 100), F.lit(False))
        return round_even(F.col("sales") * F.when(hit, F.lit(float(rate))).otherwise(F.lit(rules.base_pct)) / 100, 2)

    by_employee = facts.groupBy("emp_id").agg(*[exact_sum(paid(*p)).alias(f"paid_{k}") for k, p in enumerate(plans)])
    now = f"paid_{plans.index(tuple(current))}"
    known = F.col("emp_id").isNotNull()
    totals = by_employee.agg(
        *[zero_if_null(F.sum(f"paid_{k}")).alias(f"total_{k}") for k in range(len(plans))],
        *[F.count_if(known & (F.col(f"paid_{k}") > F.col(now))).alias(f"gaining_{k}") for k in range(len(plans))],
        *[F.count_if(known & (F.col(f"paid_{k}") < F.col(now))).alias(f"losing_{k}") for k in range(len(plans))])
    base = F.col(now.replace("paid", "total"))
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(rate).cast("long").alias("bonus_rate"), F.lit(pct).cast("long").alias("target_pct"),
                 money_even(f"total_{k}").alias("total_payout"), money_even(F.col(f"total_{k}") - base).alias("change"),
                 F.col(f"gaining_{k}").alias("employees_gaining"), F.col(f"losing_{k}").alias("employees_losing"))
        for k, (rate, pct) in enumerate(plans)])))


def repeated_payments(sales: DataFrame, targets: DataFrame, employees: DataFrame,
                      rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Employee-months that the ledger pays more than once, with the excess.

    The ledger pays a sale once for every matching target and employee row. Rows
    are counted per key and multiplied, so the copies are never built. NULL keys
    match each other, as in the ledger.
    """
    payments = with_payout(with_bonus_tier(join_targets(clean_sales(sales), targets), rules))
    by_key = payments.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_targets"), F.sum(F.col("payout").cast("decimal(18,2)")).alias("once"),
        F.max(F.col("payout").cast("decimal(18,2)")).alias("largest"))
    records = employees.groupBy("emp_id").agg(F.count(F.lit(1)).alias("n_employee_rows"))
    found = join_null_safe(by_key, records, ["emp_id"], "left").withColumn(
        "n_employee_rows", F.coalesce("n_employee_rows", F.lit(0).cast("long")))
    copies = F.greatest(F.col("n_employee_rows"), F.lit(1).cast("long"))
    total = F.col("once") * copies.cast("decimal(10,0)")
    return (found.withColumn("n_payments", F.col("n_targets") * copies).where(F.col("n_payments") > 1)
            .select(*KEY, "n_targets", "n_employee_rows", "n_payments", money_even(total).alias("total_payout"),
                    money_even(total - F.col("largest")).alias("excess_payout")))


def settle_corrections(sales: DataFrame, targets: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """What is owed, or was overpaid, where a figure was corrected after its first submission.

    The ledger pays the first submission of each employee and month; due is what
    the last valid one would pay. Keys without a valid figure or a target are left
    out, and so are those where nothing changes.
    """
    valid = F.col("sales").isNotNull() & (F.col("sales") >= 0)
    figures = (sales.groupBy(*KEY)
               .agg(F.min_by("sales", "row_seq").alias("first_sales"),
                    F.max_by("sales", F.when(valid, F.col("row_seq"))).alias("final_sales"))
               .where(F.col("final_sales").isNotNull() & ~F.col("first_sales").eqNullSafe(F.col("final_sales"))))

    def payout(figure: str):
        hit = F.coalesce(F.col(figure) > F.col("target"), F.lit(False))
        rate = F.when(hit, F.lit(rules.high_pct)).otherwise(F.lit(rules.base_pct))
        return F.when(F.col(figure) >= 0, round_even(F.col(figure) * rate / 100, 2)).otherwise(F.lit(0.0))

    settled = (join_targets(figures, targets).groupBy(*KEY)
               .agg(F.max("first_sales").alias("first_sales"), F.max("final_sales").alias("final_sales"),
                    exact_sum(payout("first_sales")).alias("paid"), exact_sum(payout("final_sales")).alias("due")))
    return (settled.where(F.col("paid") != F.col("due"))
            .select(*KEY, "first_sales", "final_sales", money_even("paid").alias("paid"), money_even("due").alias("due"),
                    money_even(F.col("due") - F.col("paid")).alias("adjustment")))


def multi_year_ledger(sales: DataFrame, targets: DataFrame, employees: DataFrame,
                      rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """The payout ledger of several years, one row per fact with its ``year``."""
    key = ["emp_id", "year", "month"]
    paired = join_null_safe(clean_sales(sales, key, "sale_id"), targets.select(*key, nan_to_null("target").alias("target")),
                            key, "inner")
    facts = enrich_employees(paired, employees)
    return with_payout(with_bonus_tier(facts, rules)).select("year", *LEDGER_COLUMNS)


def multi_year_payouts(ledger: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Annual totals per employee and year, beside the payout of the year before.

    Without a row for the year directly before, there is nothing to compare with.
    """
    years = Window.partitionBy(*EMP).orderBy("year")
    before = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("total_payout").over(years))
    return incentives_by_employee(ledger, rules, period=("year",)).withColumn("prev_year_payout", before)
