"""Small hand-made input tables for edge-case tests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from payline.sources import schemas
from payline.sources.tables import POSITION, RawTables, ingest_sales, nan_to_null

_T0 = datetime.datetime(2026, 2, 3, 9, 0, 0)


def _ordered(df):
    return df.withColumn(POSITION, F.struct(F.lit("mem").alias("file"), F.lit(0).cast("long").alias("block"),
                                            F.monotonically_increasing_id().alias("row")))


def make_tables(spark, employees, sales, targets) -> RawTables:
    """employees: (emp_id, name, region, role); sales: (emp_id, month, sales) in
    load order; targets: (emp_id, month, target)."""
    emp = spark.createDataFrame(employees, schemas.EMPLOYEES).coalesce(1)
    sale_rows = [(i + 1, e, m, s, _T0, "made-up/file.csv") for i, (e, m, s) in enumerate(sales)]
    raw = spark.createDataFrame(sale_rows, schemas.SALES)
    tgt = spark.createDataFrame(targets, schemas.TARGETS).coalesce(1)
    tgt = tgt.select("emp_id", "month", nan_to_null("target").alias("target"))
    return RawTables(employees=emp, sales=ingest_sales(raw), targets=tgt,
                     employees_in_order=_ordered(emp), targets_in_order=_ordered(tgt))
