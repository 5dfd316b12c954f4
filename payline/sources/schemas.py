"""Declared schemas of the three raw inputs.

Every column is nullable: dirty rows must load so that they can be reported.
Schemas are always declared, never inferred.
"""

from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

EMPLOYEES = StructType([
    StructField("emp_id", StringType()),
    StructField("name", StringType()),
    StructField("region", StringType()),
    StructField("role", StringType()),
])

SALES = StructType([
    StructField("sale_id", LongType()),
    StructField("emp_id", StringType()),
    StructField("month", StringType()),
    StructField("sales", DoubleType()),
    StructField("submitted_at", TimestampNTZType()),
    StructField("source_file", StringType()),
])

TARGETS = StructType([
    StructField("emp_id", StringType()),
    StructField("month", StringType()),
    StructField("target", DoubleType()),
])

# Business columns: the ones validation compares; load columns are left out.
EMPLOYEE_COLUMNS = ("emp_id", "name", "region", "role")
SALES_COLUMNS = ("emp_id", "month", "sales")
TARGET_COLUMNS = ("emp_id", "month", "target")

SALES_OUT = tuple(f.name for f in SALES.fields)
