"""Reading the three raw inputs with their declared schemas.

Each reader keeps the information that "first" and "position in the file"
depend on, which a distributed table otherwise loses:

* monthly sales carry ``sale_id``, the load sequence number; ``row_seq`` is a
  copy of it, so sorting by ``row_seq`` is load order;
* employees and targets get ``row_pos``, the number of the file and of the row in
  it, packed into one long, which sorts rows in file order across files and splits.

NaN amounts become NULL at the input: Spark orders NaN above every number, so
a NaN sale would otherwise pass ``sales >= 0`` and earn the top rate.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.sources import schemas

POSITION = "row_pos"


def nan_to_null(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


#: Bits of ``row_pos`` that number the rows of one file.
ROW_BITS = 40


def with_file_order(table: DataFrame) -> DataFrame:
    """A parquet table with ``row_pos``; its files count in the order of their paths."""
    # Rows name their file with one slash where there is no host.
    files = sorted(re.sub(r"^(\w+):///", r"\1:/", f) for f in table.inputFiles())
    numbers = table.sparkSession.createDataFrame(list(enumerate(files)), "file_number long, file string")
    row = F.col("_metadata.row_index")
    if len(files) <= 1:
        return table.select("*", row.alias(POSITION))
    placed = table.select("*", F.col("_metadata.file_path").alias("_file"), row.alias("_row"))
    number = F.coalesce("file_number", F.raise_error(F.concat(F.lit("file not listed: "), "_file")).cast("long"))
    # One small row per file, already listed here: without the broadcast, every file's rows would meet in one task.
    return placed.join(F.broadcast(numbers), placed["_file"] == numbers["file"], "left").select(
        *table.columns, (F.shiftleft(number, ROW_BITS) + F.col("_row")).alias(POSITION))


def text_position() -> Column:
    """File order for text formats, which have no row index: the split's start
    offset orders splits of one file, and ``monotonically_increasing_id``
    orders rows within a split."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    ).alias(POSITION)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_employees(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """Employee master; with ``row_pos`` (file order) when asked for."""
    raw = spark.read.schema(schemas.EMPLOYEES).parquet(path)
    return with_file_order(raw) if with_position else raw


def read_targets(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """Monthly targets, NaN as NULL; with ``row_pos`` (file order) when asked for."""
    raw = spark.read.schema(schemas.TARGETS).parquet(path)
    return (with_file_order(raw) if with_position else raw).withColumn("target", nan_to_null("target"))


def read_sales_as_delivered(spark: SparkSession, path: str) -> DataFrame:
    """Monthly sales exactly as stored, NaN included (for defect injection)."""
    return spark.read.schema(schemas.SALES).parquet(path)


def ingest_sales(raw: DataFrame) -> DataFrame:
    """Uniform missing amounts and an explicit load-order column."""
    return raw.select(
        "sale_id", "emp_id", "month", nan_to_null("sales").alias("sales"),
        "submitted_at", "source_file", F.col("sale_id").alias("row_seq"),
    )


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Monthly sales in load order terms: NaN as NULL, plus ``row_seq``."""
    return ingest_sales(read_sales_as_delivered(spark, path))


@dataclass(frozen=True)
class RawTables:
    """The three raw inputs of one payout cycle.

    ``employees_in_order`` and ``targets_in_order`` are the same tables with
    their file position; only audits that report rows in table order use them,
    so other jobs never read the row index.
    """

    employees: DataFrame
    sales: DataFrame
    targets: DataFrame
    employees_in_order: DataFrame | None = None
    targets_in_order: DataFrame | None = None

    def ordered_employees(self) -> DataFrame:
        return self.employees_in_order if self.employees_in_order is not None else self.employees

    def ordered_targets(self) -> DataFrame:
        return self.targets_in_order if self.targets_in_order is not None else self.targets


def load_tables(spark: SparkSession, base_dir: str) -> RawTables:
    """Read ``employees``, ``monthly_sales`` and ``monthly_targets`` from a folder
    holding one parquet dataset per table."""
    emp, tgt = table_path(base_dir, "employees"), table_path(base_dir, "monthly_targets")
    return RawTables(
        employees=read_employees(spark, emp),
        sales=read_sales(spark, table_path(base_dir, "monthly_sales")),
        targets=read_targets(spark, tgt),
        employees_in_order=read_employees(spark, emp, with_position=True),
        targets_in_order=read_targets(spark, tgt, with_position=True),
    )
