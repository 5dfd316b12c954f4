"""Payout forecasts: accuracy on years not learnt from, and rows worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from payline.operators import forecast, settlements
from payline.plans import jobs
from tests.conftest import scale_dir

MONTHLY = "emp_id string, year long, month string, actual_payout double"


def test_forecast_beats_last_year(spark):
    found = {(r.emp_id, r.month): r for r in jobs.forecast_payouts(spark, scale_dir("sf0.01")).collect()}
    folder = scale_dir("sf0.01")
    sales, targets, employees = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("sales_history", "target_history", "employees"))
    ledger = settlements.multi_year_ledger(sales.where("year = 2025"), targets, employees)
    last = {(r.emp_id, r.month): r.paid for r in ledger.groupBy("emp_id", "month").agg(F.sum("payout").alias("paid")).collect()}
    both = [(r.forecast_payout - r.actual_payout, last[k] - r.actual_payout) for k, r in found.items() if k in last]
    ours, theirs = (math.sqrt(sum(pair[i] ** 2 for pair in both) / len(both)) for i in (0, 1))
    assert len(both) > 1000 and ours <= 0.85 * theirs
    assert sum(r.forecast_payout for r in found.values()) == pytest.approx(sum(r.actual_payout for r in found.values()), rel=0.15)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_of_the_year_itself_change_no_forecast(spark, folder):
    folder = scale_dir(folder)
    sales, targets, employees = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("sales_history", "target_history", "employees"))
    found = []
    for given in (sales, sales.where("year < 2026"), sales.withColumn("sales", F.when(F.col("year") == 2026, 1e6).otherwise(F.col("sales")))):
        monthly = forecast.monthly_payouts(settlements.multi_year_ledger(given, targets, employees), targets)
        rows = forecast.forecast_payouts(monthly, employees, 2026).collect()
        found.append({(r.emp_id, r.month): r.forecast_payout for r in rows})
        assert len(found[-1]) == len(rows) and all(r.forecast_payout >= 0 for r in rows)
    assert found[0] and found[0] == found[1] == found[2]
    due = targets.where("year = 2026").where(F.col("month").isin(*"Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()))
    assert set(found[0]) == {(r.emp_id, r.month) for r in due.collect()}


def test_forecasts_by_hand(spark):
    employees = spark.createDataFrame([("E1", "AE"), ("E2", "AE"), ("E3", "AE"), ("E4", "SDR"), (None, None)], "emp_id string, role string")
    monthly = spark.createDataFrame([("E1", 2025, "Jan", 300.0), ("E1", 2025, "Feb", 100.0), ("E2", 2025, "Jan", 0.0), ("E2", 2025, "Feb", 0.0),
                                     *((e, 2026, "Jan", 7.0) for e in ("E1", "E2", "E3", "E4", None)), ("E1", 2026, "Mar", 7.0)], MONTHLY)
    # All and the role average 100; January is half above that, March unknown.
    expected = {("E1", "Jan"): (400 + 1200) / 14 * 1.5, ("E2", "Jan"): 1200 / 14 * 1.5, ("E3", "Jan"): 150.0, ("E4", "Jan"): 150.0,
                (None, "Jan"): 150.0, ("E1", "Mar"): (400 + 1200) / 14}
    got = {(r.emp_id, r.month): r.forecast_payout for r in forecast.forecast_payouts(monthly, employees, 2026).collect()}
    assert got == pytest.approx(expected, abs=0.006)
    alone = forecast.forecast_payouts(monthly.where("year = 2026"), employees, 2026).collect()
    assert len(alone) == 6 and {r.forecast_payout for r in alone} == {0.0}
    assert forecast.forecast_payouts(monthly.limit(0), employees, 2026).collect() == []
