"""Headered CSV in and out, losing no value.

Spark's CSV defaults trim spaces on write, keep only milliseconds and read an
empty string back as NULL. The options below keep leading and trailing
spaces and tabs, microseconds, quotes (doubled, as RFC 4180 does), embedded
commas and line breaks, and tell an empty string (written ``""``) from NULL
(written as an empty field). NaN amounts are read back as NULL, as they are
on every other input path.

Reading uses ``multiLine`` so that quoted line breaks survive; each file is
then read by one task, so files are written with at most ``ROWS_PER_FILE`` rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from payline.sources import schemas
from payline.sources.tables import POSITION, RawTables, ingest_sales, nan_to_null, text_position
from payline.sources.versions import new_version, publish

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Read-side NULL marker: never produced by the writer, so only an empty
# unquoted field (what the writer emits for NULL) becomes NULL.
_READ_NULL = "\u0000"
#: How amounts may be written, spaces around them included.
NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity|NaN)\s*$"

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": _READ_NULL, "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT, "multiLine": "true", "mode": "PERMISSIVE",
}


#: Most rows of a written file; about 100 MB of sales.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV, replacing what ``path`` held."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV with a declared schema (never inferred)."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def replace_tables_csv(tables: dict[str, DataFrame], path: str) -> str:
    """Write each table as a folder of headered CSV, replacing all that ``path`` held at once.

    Returns the folder of the tables; ``newest_version`` gives it to later readers.
    """
    folder = new_version(path)
    for name, table in tables.items():
        write_csv(table, f"{folder}/{name}")
    publish(next(iter(tables.values())).sparkSession, folder, {name: table.schema for name, table in tables.items()})
    return folder


def read_employees_csv(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    extra = [text_position()] if with_position else []
    return read_csv(spark, path, schemas.EMPLOYEES).select(*schemas.EMPLOYEES.names, *extra)


def _typed(cell: Column, to: DataType) -> Column:
    """The cell converted, or NULL if it isn't written as a value of that type. A cast
    alone would also take an amount with a trailing letter, such as ``12d``."""
    readable = cell.rlike(NUMBER) if isinstance(to, DoubleType) else F.lit(True)
    return F.when(readable, cell.try_cast(to))


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, missing=()) -> DataFrame:
    """Typed rows of a CSV folder, none left out.

    The file is read as text and every field is converted with ``try_cast``. A
    field that is present but does not convert (an amount such as ``12O.00``) comes
    out NULL and sets ``unreadable``; ``raw_record`` has the row's fields as text
    and ``csv_file`` the file. Deciding this from the text makes it independent of
    which columns a query reads. Fields that are exactly one of ``missing`` are NULL.
    """
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    text = spark.read.schema(text_schema).options(**READ_OPTIONS).csv(path).select(
        F.struct(*schema.names).alias("cells"), F.col("_metadata.file_path").alias("csv_file"), text_position())
    present = {f.name: F.when(~F.col("cells")[f.name].isin(*missing), F.col("cells")[f.name]) if missing
               else F.col("cells")[f.name] for f in schema.fields}
    typed = {f.name: _typed(present[f.name], f.dataType) for f in schema.fields}
    unreadable = reduce(lambda a, b: a | b, [present[c].isNotNull() & typed[c].isNull() for c in schema.names])
    return text.select(*[typed[c].alias(c) for c in schema.names], unreadable.alias("unreadable"), "csv_file",
                       F.to_json("cells").alias("raw_record"), POSITION)


def read_targets_csv(spark: SparkSession, path: str, with_position: bool = False) -> tuple[DataFrame, DataFrame]:
    """Targets and, kept aside, rows with an unreadable amount: paying those as
    if they had no target would pay the base rate."""
    rows = read_typed_csv(spark, path, schemas.TARGETS)
    good = rows.where(~F.col("unreadable")).select(
        "emp_id", "month", nan_to_null("target").alias("target"), *([POSITION] if with_position else []))
    return good, rows.where("unreadable").select("csv_file", "raw_record")


def read_sales_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Sales rows and, kept aside, rows with an unreadable field."""
    rows = read_typed_csv(spark, path, schemas.SALES)
    return (ingest_sales(rows.where(~F.col("unreadable")).select(*schemas.SALES.names)),
            rows.where("unreadable").select("source_file", "csv_file", "raw_record"))


def load_tables_csv(spark: SparkSession, base_dir: str) -> tuple[RawTables, DataFrame]:
    """The three raw tables from one CSV folder each, as ``write_csv`` wrote them,
    and the rows left out because a field was unreadable: ``dataset``,
    ``csv_file`` and ``raw_record``. Employees are all text, so they have none."""
    base = base_dir.rstrip("/")
    sales, bad_sales = read_sales_csv(spark, f"{base}/monthly_sales")
    targets, bad_targets = read_targets_csv(spark, f"{base}/monthly_targets")
    rejects = [df.select(F.lit(name).alias("dataset"), "csv_file", "raw_record")
               for name, df in (("monthly_sales", bad_sales), ("monthly_targets", bad_targets))]
    return RawTables(
        employees=read_employees_csv(spark, f"{base}/employees"),
        sales=sales,
        targets=targets,
        employees_in_order=read_employees_csv(spark, f"{base}/employees", with_position=True),
        targets_in_order=read_targets_csv(spark, f"{base}/monthly_targets", with_position=True)[0],
    ), rejects[0].unionByName(rejects[1])
