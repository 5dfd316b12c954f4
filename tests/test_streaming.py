"""Stream jobs on small made-up arrival files: keep-first across micro-batches,
a stop and restart, and equality with the batch ledger on the same rows.

All ids, names and amounts here are made up for the tests.
"""

import datetime
import os
import time

from pyspark.sql import functions as F

from payline.operators import incentives as inc
from payline.sources import schemas
from payline.sources.tables import ingest_sales
from payline.streaming import landing, ledger, quality
from payline.streaming.feed import with_stored
from tests.compare import rows

T0 = datetime.datetime(2026, 3, 2, 8, 0, 0)

EMPLOYEES = [("E1", "Ana", "North", "AE"), ("E2", "Bo", "South", "SDR"), ("E2", "Bo", "East", "SDR")]
TARGETS = [("E1", "Jan", 1000.0), ("E1", "Feb", 1000.0), ("E2", "Jan", 500.0), ("E2", "Jan", 500.0),
           ("E3", "Jan", 100.0), (None, None, 50.0)]
# three arrival files, in load order
FILES = [
    [(1, "E1", "Jan", 1500.0), (2, "E2", "Jan", None), (3, "E1", "Feb", -5000.0)],
    [(4, "E2", "Jan", 800.0), (5, "E1", "Jan", 2000.0), (6, "E3", "Jan", 120.0)],
    [(7, "E1", "Feb", 900.0), (8, None, None, 70.0), (9, None, None, 80.0), (10, "E1", "Mar", float("nan"))],
]


def _frame(spark, batch):
    return spark.createDataFrame([(i, e, m, s, T0, "made-up.csv") for i, e, m, s in batch], schemas.SALES)


def _arrive(spark, inbox, index):
    path = os.path.join(inbox, f"part-{index}")
    _frame(spark, FILES[index]).coalesce(1).write.parquet(path)
    stamp = time.time() - 1000 + index
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def test_ledger_and_totals_survive_a_restart_and_equal_batch(spark, scratch):
    employees = spark.createDataFrame(EMPLOYEES, schemas.EMPLOYEES)
    targets = spark.createDataFrame(TARGETS, schemas.TARGETS)
    inbox, out, chk = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/chk"
    os.makedirs(inbox)
    _arrive(spark, inbox, 0)
    _arrive(spark, inbox, 1)
    ledger.keep_ledger_current(spark, f"{inbox}/*", targets, employees, out, chk)
    _arrive(spark, inbox, 2)
    ledger.keep_ledger_current(spark, f"{inbox}/*", targets, employees, out, chk)

    all_rows = ingest_sales(_frame(spark, [r for f in FILES for r in f]))
    want = inc.payout_ledger(all_rows, targets, employees)
    got = ledger.current_ledger(spark, out)
    assert rows(got.toPandas(), got.columns) == rows(want.toPandas(), got.columns)
    totals = ledger.current_monthly_totals(spark, out)
    want_totals = inc.incentives_by_month(want)
    assert rows(totals.toPandas(), totals.columns) == rows(want_totals.toPandas(), totals.columns)


def test_landing_and_alerts_are_exactly_once(spark, scratch):
    employees = spark.createDataFrame(EMPLOYEES, schemas.EMPLOYEES)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    for i in range(2):
        _arrive(spark, inbox, i)
    landing.land_sales(spark, f"{inbox}/*", f"{scratch}/landed", f"{scratch}/chk_land")
    quality.emit_quality_alerts(spark, f"{inbox}/*", employees, f"{scratch}/alerts", f"{scratch}/chk_alert")
    _arrive(spark, inbox, 2)
    landing.land_sales(spark, f"{inbox}/*", f"{scratch}/landed", f"{scratch}/chk_land")
    quality.emit_quality_alerts(spark, f"{inbox}/*", employees, f"{scratch}/alerts", f"{scratch}/chk_alert")

    landed = spark.read.parquet(f"{scratch}/landed")
    assert sorted(r.sale_id for r in landed.collect()) == list(range(1, 11))
    assert landed.filter("sale_id = 10").first().sales is None
    alerts = sorted((r.sale_id, r.anomaly_type, r.region) for r in spark.read.parquet(f"{scratch}/alerts").collect())
    assert alerts == [(2, "MISSING_VALUE", "East"), (2, "MISSING_VALUE", "South"),
                      (3, "NEGATIVE_SALE", "North"), (10, "MISSING_VALUE", "North")]


def test_totals_come_from_stored_decisions(spark, scratch):
    """A key decided in one run adds nothing to the totals in the next, without any state in memory."""
    employees = spark.createDataFrame(EMPLOYEES, schemas.EMPLOYEES)
    targets = spark.createDataFrame(TARGETS, schemas.TARGETS)
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    os.makedirs(inbox)
    for index in range(3):
        _arrive(spark, inbox, index)
        ledger.keep_ledger_current(spark, f"{inbox}/*", targets, employees, out, f"{scratch}/chk")
    decided = spark.read.parquet(f"{out}/decided")
    assert sorted((r.batch_id, r.sale_id) for r in decided.collect()) == [(0, 1), (0, 2), (0, 3), (1, 6), (2, 8), (2, 10)]
    totals = {r.month: (r.monthly_sales, r.employees_paid) for r in ledger.current_monthly_totals(spark, out).collect()}
    assert totals == {"Jan": (1620.0, 2)}


def test_stored_keys_are_passed_over_without_a_join(spark, scratch):
    """A batch meets the keys of earlier ones in a single exchange."""
    columns = "emp_id string, month string, sale_id long, sales double"
    spark.createDataFrame([("E1", "Jan", 1, 5.0), (None, None, 2, 6.0)], columns).write.parquet(f"{scratch}/decided/batch_id=0")
    batch = spark.createDataFrame([("E1", "Jan", 3, 7.0), (None, None, 4, 8.0), ("E2", None, 6, 9.0), ("E2", None, 5, None)], columns)
    rows = with_stored(spark, batch, f"{scratch}/decided", 1, ["emp_id", "month"])
    new = ledger.first_arrivals(rows, F.max("stored").alias("stored")).where("not stored")
    assert [(r.emp_id, r.month, r.sale_id, r.sales) for r in new.collect()] == [("E2", None, 5, None)]
    plan = new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
