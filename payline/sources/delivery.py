"""Loading CSV files as other systems deliver them.

Deliveries spell missing values in many ways and now and then hold an amount that
is not a number. Missing values become NULL. An unreadable amount is set aside
with its file and its original text, so it is neither paid nor lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from payline.sources.csv import read_typed_csv

#: Cells that stand for a missing value; case and spaces count.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
           "NULL", "NaN", "None", "n/a", "nan", "null")
#: Text columns and amount column of each delivered table.
TABLES = {
    "employees": (("emp_id", "name", "region", "role"), None),
    "monthly_sales": (("emp_id", "month"), "sales"),
    "monthly_targets": (("emp_id", "month"), "target"),
}
_TEXTS = ("emp_id", "name", "region", "role", "month")


def _delivered(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    texts, amount = TABLES[dataset]
    fields = [StructField(c, StringType()) for c in texts] + ([StructField(amount, DoubleType())] if amount else [])
    rows = read_typed_csv(spark, f"{folder.rstrip('/')}/{dataset}", StructType(fields), MISSING)
    return rows.select(
        F.lit(dataset).alias("dataset"), *[F.col(c) if c in texts else F.lit(None).cast("string").alias(c) for c in _TEXTS],
        (F.col(amount) if amount else F.lit(None).cast("double")).alias("amount"),
        F.when(F.col("unreadable"), "rejected").otherwise("loaded").alias("status"), "csv_file", "raw_record")


def load_delivery(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load the three delivered tables; return one row per delivered row.

    Writes ``out/rows``, and for sales and targets ``out/rejected`` (file and
    original text of each rejected row) and ``out/rejected_counts`` (per table,
    zeros included). ``out`` must be new.
    """
    rows = reduce(DataFrame.unionByName, [_delivered(spark, folder, dataset) for dataset in TABLES])
    rows.write.parquet(f"{out}/rows")
    stored = spark.read.schema(rows.schema).parquet(f"{out}/rows")
    rejected = F.col("status") == "rejected"
    stored.where(rejected).select("dataset", "csv_file", "raw_record").write.parquet(f"{out}/rejected")
    tables = spark.createDataFrame([(name,) for name, (_, amount) in TABLES.items() if amount], "dataset string")
    counts = stored.where(rejected).groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rejected"))
    (tables.join(counts, "dataset", "left").select("dataset", F.coalesce("n_rejected", F.lit(0).cast("long")).alias("n_rejected"))
     .coalesce(1).write.parquet(f"{out}/rejected_counts"))
    return stored.select("dataset", *_TEXTS, "amount", "status")
