"""Data-quality monitoring of the arriving sales feed.

Running counts: every micro-batch writes its own counts into a folder keyed
by batch id, replacing that folder if the batch is replayed after a restart,
so the running totals (the sum over batch folders) never count a row twice.
Repeated rows need memory of every row seen so far: each batch also stores the
distinct rows that no earlier batch had. One query does both, so the counts
always speak of the same files.

Alerts: each arriving row with a missing or negative amount becomes one alert
per matching employee row, through a stream-static join, written by the file
sink, which never repeats a committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.functions import grouped_whole, is_valid_month
from payline.operators.joins import attach_employees_exact
from payline.sources import schemas
from payline.streaming.feed import FILES_PER_BATCH, run_until_caught_up, sales_feed, with_stored

ALERT_COLUMNS = ("sale_id", "emp_id", "name", "region", "role", "month", "sales", "target", "payout",
                 "anomaly_type", "anomaly_detail", "severity")


def batch_counts(batch: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """One row of additive counts for a micro-batch."""
    negative = (F.col("sales") < 0) & F.col("emp_id").isNotNull() & F.col("month").isNotNull()
    missing = sum(F.col(c).isNull().cast("long") for c in schemas.SALES_COLUMNS)
    return batch.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.coalesce(F.sum(missing), F.lit(0)).alias("n_missing"),
                     F.count_if(negative).alias("n_negative"),
                     F.count_if(~is_valid_month("month", rules.months)).alias("n_invalid_months"))


def track_validation_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                            files_per_batch: int = FILES_PER_BATCH, rules: PayoutRules = DEFAULT_RULES) -> None:
    """Update the running counts with every sales file that has arrived."""

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            slice_of = f"{out}/seen/batch_id={batch_id}"
            (with_stored(spark, batch.select(*schemas.SALES_COLUMNS), f"{out}/seen", batch_id, schemas.SALES_COLUMNS)
             .groupBy(*schemas.SALES_COLUMNS).agg(F.max("stored").alias("stored")).where("not stored").drop("stored")
             .write.mode("overwrite").parquet(slice_of))
            new = spark.read.schema(batch.select(*schemas.SALES_COLUMNS).schema).parquet(slice_of).count()
            (batch_counts(batch, rules).withColumn("n_distinct", F.lit(new).cast("long"))
             .coalesce(1).write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    run_until_caught_up(sales_feed(spark, source, files_per_batch).writeStream.foreachBatch(count)
                        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def validation_counts(spark: SparkSession, out: str) -> DataFrame:
    """The running counts as of the last committed micro-batch."""
    counts = spark.read.parquet(f"{out}/counts").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_rows", "n_missing", "n_negative", "n_invalid_months", "n_distinct")])
    return counts.select("n_rows", "n_missing", (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"),
                         "n_negative", "n_invalid_months")


def quality_alerts(feed: DataFrame, employees: DataFrame) -> DataFrame:
    """Missing and negative amounts of a (streaming) sales frame as alerts."""
    missing = (attach_employees_exact(feed.filter(F.col("sales").isNull()).select("sale_id", "emp_id", "month"),
                                      employees)
               .select("sale_id", "emp_id", "name", "region", "role", "month",
                       F.lit(None).cast("double").alias("sales"), F.lit(None).cast("double").alias("target"),
                       F.lit(0.0).alias("payout"), F.lit("MISSING_VALUE").alias("anomaly_type"),
                       F.lit("Sales value is NULL/missing").alias("anomaly_detail"), F.lit("LOW").alias("severity")))
    negative_rows = feed.filter((F.col("sales") < 0) & F.col("emp_id").isNotNull() & F.col("month").isNotNull())
    negative = (attach_employees_exact(negative_rows.select("sale_id", "emp_id", "month", "sales"), employees)
                .select("sale_id", "emp_id", "name", "region", "role", "month", "sales",
                        F.lit(None).cast("double").alias("target"), F.lit(0.0).alias("payout"),
                        F.lit("NEGATIVE_SALE").alias("anomaly_type"),
                        F.concat(F.lit("Invalid sales = $"), grouped_whole("sales")).alias("anomaly_detail"),
                        F.lit("HIGH").alias("severity")))
    return missing.unionByName(negative).select(*ALERT_COLUMNS)


def emit_quality_alerts(spark: SparkSession, source: str, employees: DataFrame, table: str, checkpoint: str,
                        files_per_batch: int = FILES_PER_BATCH) -> None:
    """Append an alert for each arrived row with a missing or negative amount."""
    query = (quality_alerts(sales_feed(spark, source, files_per_batch), employees)
             .writeStream.format("parquet")
             .option("path", table)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
