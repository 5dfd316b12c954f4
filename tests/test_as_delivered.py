"""Jobs that return raw rows leave their amounts as stored; other small rules."""

import math
from datetime import datetime

from payline.operators import incentives, ranking, timeliness
from payline.plans import jobs

SALES = "sale_id long, emp_id string, month string, sales double, submitted_at timestamp_ntz, source_file string"


def test_nan_stays_nan_and_null_stays_null(spark, scratch):
    nan = float("nan")
    spark.createDataFrame([(1, "E1", "Jan", nan, None, "f"), (2, "E1", "Jan", 5.0, None, "f"), (3, "E2", "JAN", nan, None, "f"),
                           (4, "E2", "Jan", None, None, "f")], SALES).write.parquet(f"{scratch}/monthly_sales.parquet")
    spark.createDataFrame([("E1", "n", "North", "AE"), ("E2", "m", "South", "AE")],
                          "emp_id string, name string, region string, role string").write.parquet(f"{scratch}/employees.parquet")
    spark.createDataFrame([("E1", "Jan", 1.0), ("E2", "Jan", 1.0)],
                          "emp_id string, month string, target double").write.parquet(f"{scratch}/monthly_targets.parquet")

    def amounts(df):
        return {r.sale_id: "NaN" if r.sales is not None and math.isnan(r.sales) else r.sales for r in df.collect()}

    assert amounts(jobs.dedupe_keep_first(spark, scratch)) == {1: "NaN", 3: "NaN", 4: None}
    assert amounts(jobs.invalid_months(spark, scratch)) == {3: "NaN"}
    assert amounts(jobs.join_strict(spark, scratch)) == {1: "NaN", 2: 5.0, 4: None}


def test_sort_employees_by_text_and_number(spark):
    df = spark.createDataFrame([("1", "zoe", 9.0), ("2", "Émile", 10.0), ("3", "emil", None), ("4", None, 2.0), ("5", "Frank", 10.5)],
                               "emp_id string, name string, total_payout double").selectExpr("*", "'r' AS region", "'o' AS role")

    def order(*how):
        return "".join(r.emp_id for r in sorted(ranking.sort_employees(df, *how).collect(), key=lambda r: r.position))

    assert order("name") == "32514"
    assert order("name", False) == "15234"
    assert order("total_payout") == "41253"
    assert order("total_payout", False) == "52143"


def test_sketched_counts_are_close(spark):
    ledger = spark.range(30_000).selectExpr(
        "concat('E', id % 12000) AS emp_id", "if(id % 12000 < 9000, 'North', 'South') AS region", "'Jan' AS month", "1.0D AS sales", "0.1D AS payout")
    found = {r.region: r.headcount for r in incentives.approx_headcount_by_region(ledger).collect()}
    assert abs(found["North"] / 9000 - 1) < 0.05 and abs(found["South"] / 3000 - 1) < 0.05
    assert abs(incentives.approx_employees_paid_by_month(ledger).first().employees_paid / 12000 - 1) < 0.05


EMPLOYEES = "emp_id string, name string, region string, role string"


def test_target_coverage(spark):
    sales = spark.createDataFrame([(1, "E1", "Feb", 5.0), (2, "E1", "Jan", 5.0), (3, "E2", "Jan", 5.0), (4, "E2", "Jan", 6.0), (5, "E9", "Jan", 1.0),
                                   (6, "E2", None, 1.0)], "sale_id long, emp_id string, month string, sales double").selectExpr("*", "sale_id AS row_seq")
    targets = spark.createDataFrame([("E1", "Jan", None), ("E1", "Jan", 2.0)], "emp_id string, month string, target double")
    employees = spark.createDataFrame([("E1", "a", "North", "AE"), ("E1", "b", "North", "AE"), ("E2", "c", "North", "AE"), ("E2", "c", "South", "AE")], EMPLOYEES)
    found = timeliness.target_coverage_by_region(sales, targets, employees).collect()
    assert [tuple(r) for r in found] == [("North", "Jan", 2, 1, 0.5), ("North", "Feb", 1, 1, 1.0), ("South", "Jan", 1, 1, 1.0)]


def test_late_submissions(spark):
    at = datetime
    sales = spark.createDataFrame([
        (1, "E1", 2025, "Mar", 100.0, at(2025, 5, 1)), (2, "E1", 2025, "Apr", 100.0, at(2025, 5, 31)), (3, "E1", 2025, "Apr", 200.0, at(2026, 1, 1)),
        (4, "E2", 2025, "Mar", 50.0, at(2026, 3, 2)), (5, "E2", 2025, "mar", 50.0, at(2026, 3, 2)), (6, "E2", 2024, "Jan", 50.0, None)],
        "sale_id long, emp_id string, year long, month string, sales double, submitted_at timestamp_ntz")
    targets = spark.createDataFrame([("E1", 2025, "Mar", 50.0), ("E1", 2025, "Apr", 50.0), ("E2", 2025, "Mar", 80.0), ("E2", 2025, "Mar", 90.0)],
                                    "emp_id string, year long, month string, target double")
    employees = spark.createDataFrame([("E1", "a", "North", "AE")], EMPLOYEES)
    found = timeliness.late_submission_payouts(sales, targets, employees).collect()
    assert sorted(tuple(r) for r in found) == [("2025-05", "E1", 2025, "Mar", 1, 10.0), ("2026-03", "E2", 2025, "Mar", 11, 5.0)]
