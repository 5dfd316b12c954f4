"""Next year's monthly payouts of each employee, to set commission cost aside in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.functions import exact_sum, is_valid_month, money_even, round_even, zero_if_null
from payline.operators.joins import join_null_safe

#: How many months of an employee's own payouts the average of their role is worth.
ROLE_MONTHS = 12


def monthly_payouts(ledger: DataFrame, targets: DataFrame) -> DataFrame:
    """``actual_payout`` of every employee-month with a target, 0 where nothing was paid.

    ``ledger`` has one row per fact with its ``year``. It is added up per month first,
    so an account with a large part of all facts adds one row per month to the join.
    Rows whose month is not one of the twelve are left out.
    """
    key = ["emp_id", "year", "month"]
    paid = ledger.groupBy(*key).agg(exact_sum("payout").alias("paid"))
    due = targets.where(is_valid_month("month")).select(*key).distinct()
    return join_null_safe(due, paid, key, "left").select(*key, money_even(zero_if_null("paid")).alias("actual_payout"))


def forecast_payouts(monthly: DataFrame, employees: DataFrame, year: int) -> DataFrame:
    """``forecast_payout`` beside ``actual_payout`` for every employee-month of ``year``.

    ``monthly`` comes from ``monthly_payouts``; only its earlier years are learnt from.
    A forecast is the employee's average month, drawn towards that of their role the
    more the less is known of them, times what the calendar month usually deviates.
    New employees get the average of their role, and without a known role that of all.
    An id with several roles counts under the first by name. Without any earlier year
    all forecasts are 0.
    """
    earlier = monthly.where(F.col("year") < year)
    # At most twelve rows, one per calendar month.
    by_month = earlier.groupBy("month").agg(exact_sum("actual_payout").cast("double").alias("paid"), F.count(F.lit(1)).alias("n")).collect()
    average = sum(r.paid for r in by_month) / max(sum(r.n for r in by_month), 1)
    season = F.lit(1.0)
    for r in by_month:
        season = F.when(F.col("month") == r.month, F.lit(r.paid / r.n / average if average else 1.0)).otherwise(season)

    role = employees.groupBy("emp_id").agg(F.min("role").alias("role"))
    own = earlier.groupBy("emp_id").agg(exact_sum("actual_payout").alias("paid"), F.count(F.lit(1)).alias("n"))
    usual = (join_null_safe(own, role, ["emp_id"], "inner").groupBy("role")
             .agg((F.sum("paid").cast("double") / F.sum("n")).alias("usual")))
    wanted = monthly.where(F.col("year") == year).select("emp_id", "month", "actual_payout")
    known = join_null_safe(join_null_safe(wanted, own, ["emp_id"], "left"), role, ["emp_id"], "left").join(usual, "role", "left")
    level = ((zero_if_null("paid").cast("double") + ROLE_MONTHS * F.coalesce("usual", F.lit(average)))
             / (F.coalesce("n", F.lit(0)) + ROLE_MONTHS))
    return known.select("emp_id", "month", round_even(level * season, 2).alias("forecast_payout"), "actual_payout")
