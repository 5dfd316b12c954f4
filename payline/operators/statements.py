"""Commission statements: what is paid in each cycle as figures and corrections come in.

An overpayment is never claimed back. It stays on the statement as a negative balance
and is held back from later cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.functions import exact_sum, money_even, zero_if_null
from payline.operators.incentives import with_bonus_tier, with_payout
from payline.operators.joins import join_null_safe
from payline.sources.tables import nan_to_null

KEY = ["emp_id", "year", "month"]


def changes_by_cycle(sales: DataFrame, targets: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """What each employee-month earned before and after every cycle that brought figures for it.

    The cycle is the calendar month of submission. Of all valid figures so far, the last
    one loaded counts, so a figure that was loaded before an earlier cycle's changes
    nothing. Each task first sends its last figure per employee-month and cycle.
    """
    valid = sales.where("emp_id is not null and submitted_at is not null").where(nan_to_null("sales") >= 0)
    last = valid.groupBy(*KEY, F.date_format("submitted_at", "yyyy-MM").alias("cycle")).agg(
        F.max("sale_id").alias("sale_id"), F.max_by("sales", "sale_id").alias("sales"))
    priced = with_payout(with_bonus_tier(join_null_safe(
        last, targets.select(*KEY, nan_to_null("target").alias("target"), F.lit(True).alias("aimed")), KEY, "left"), rules))
    earned = priced.groupBy(*KEY, "cycle", "sale_id").agg(zero_if_null(exact_sum(F.when(F.col("aimed"), F.col("payout")))).alias("earns"))
    cycles = Window.partitionBy(*KEY).orderBy("cycle")
    so_far = cycles.rowsBetween(Window.unboundedPreceding, 0)
    counts = earned.withColumn("new", F.max_by("earns", "sale_id").over(so_far))
    return counts.select(*KEY, "cycle", zero_if_null(F.lag("new").over(cycles)).alias("old"), "new")


def commission_statements(changes: DataFrame) -> DataFrame:
    """One statement per employee and cycle with a figure, from ``changes_by_cycle``.

    ``earned`` is the change of all that the employee has earned. ``paid`` is what is due
    beyond the most ever earned before, so it is never negative. ``balance`` is what is
    still held back, zero or less.
    """
    by_cycle = changes.groupBy("emp_id", "cycle").agg(F.sum(F.col("new") - F.col("old")).alias("earned"))
    cycles = Window.partitionBy("emp_id").orderBy("cycle")
    so_far = cycles.rowsBetween(Window.unboundedPreceding, 0)
    totals = by_cycle.withColumn("total", F.sum("earned").over(so_far)).withColumn("most", F.max("total").over(so_far))
    return totals.select("emp_id", "cycle", money_even("earned").alias("earned"),
                         money_even(F.col("most") - zero_if_null(F.lag("most").over(cycles))).alias("paid"),
                         money_even(F.col("total") - F.col("most")).alias("balance"))
