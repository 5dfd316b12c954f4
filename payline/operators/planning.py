"""Next year's monthly targets: one sales goal spread over all employees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.functions import is_valid_month
from payline.operators.cleaning import clean_sales

#: Lowest and highest monthly target of each role.
TARGET_BANDS = {"SDR": (20_000.0, 35_000.0), "AE": (40_000.0, 70_000.0), "Manager": (80_000.0, 120_000.0)}
#: Factors that one pass over the employees tries.
TRIED = 32


def _within(factor: float) -> Column:
    return F.greatest("lower", F.least("upper", F.col("average_sales") * F.lit(factor)))


def common_factor(staff: DataFrame, goal: float) -> float:
    """The factor at which ``average_sales`` times it, kept between ``lower`` and ``upper``,
    adds up to ``goal``.

    The sum is a line that bends where an employee meets a limit. Each pass adds up the
    targets at TRIED of these bends at once and goes on between the two that enclose the
    goal. Between neighbouring bends the factor follows directly. So a handful of passes
    serve any number of employees, and only sums reach the driver.
    """
    meets = {c: F.col(c) / F.col("average_sales") for c in ("lower", "upper")}
    low, high = 0.0, float("inf")
    while True:
        bends = staff.select(F.explode(F.array(*meets.values())).alias("bend")).where((F.col("bend") > low) & (F.col("bend") < high))
        tried = bends.agg(F.percentile_approx("bend", [k / TRIED for k in range(TRIED + 1)], 10_000)).first()[0]
        if not tried:
            break
        tried = sorted(set(tried))
        for factor, total in zip(tried, staff.agg(*[F.sum(_within(f)) for f in tried]).first()):
            if total > goal:
                high = factor
                break
            low = factor
    free = (meets["lower"] <= low) & (meets["upper"] >= high)
    fixed = F.when(meets["lower"] > low, F.col("lower")).otherwise(F.col("upper"))
    slope, rest = staff.agg(F.sum(F.when(free, F.col("average_sales"))), F.coalesce(F.sum(F.when(~free, fixed)), F.lit(0.0))).first()
    return (goal - rest) / slope if slope else low


def allocate_targets(sales: DataFrame, employees: DataFrame, year: int, growth: float = 0.05, bands: dict = TARGET_BANDS) -> DataFrame:
    """``average_sales`` of the year and ``proposed_target`` for every employee with sales.

    Everyone gets the same growth on their average, except where that leaves the band of
    their role; the others then make up for it, so that the targets reach the goal. An id
    with several roles gets the widest limits. If the bands rule the goal out, all get
    their upper or their lower limit. ``employees`` without a role from ``bands`` are left
    out. Runs a few small Spark jobs to find the common factor.
    """
    figures = clean_sales(sales.where((F.col("year") == year) & F.col("emp_id").isNotNull()), ["emp_id", "month"], "sale_id")
    average = figures.where(is_valid_month("month")).groupBy("emp_id").agg(F.avg("sales").alias("average_sales")).where("average_sales > 0")
    limits = employees.sparkSession.createDataFrame([(r, *b) for r, b in bands.items()], "role string, lower double, upper double")
    allowed = employees.join(limits, "role").groupBy("emp_id").agg(F.min("lower").alias("lower"), F.max("upper").alias("upper"))
    staff = average.join(allowed, "emp_id").persist()
    try:
        total, least, most = staff.agg(F.sum("average_sales"), F.sum("lower"), F.sum("upper")).first()
        goal = (1 + growth) * (total or 0.0)
        if not total or goal <= least:
            target = F.col("lower")
        elif goal >= most:
            target = F.col("upper")
        else:
            target = _within(common_factor(staff, goal))
    finally:
        staff.unpersist()
    return staff.select("emp_id", "average_sales", target.alias("proposed_target"))
