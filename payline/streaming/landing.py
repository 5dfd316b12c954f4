"""Landing the arriving sales feed into a raw table.

The parquet file sink commits each micro-batch through its own log, so after
a stop and restart on the same checkpoint no batch is lost or landed twice,
and readers of the table only ever see committed batches. Late submissions
are ordinary rows here: nothing is dropped by event time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from payline.streaming.feed import FILES_PER_BATCH, run_until_caught_up, sales_feed


def land_sales(spark: SparkSession, source: str, table: str, checkpoint: str,
               files_per_batch: int = FILES_PER_BATCH) -> None:
    """Append every sales file that has arrived in ``source`` to ``table``."""
    query = (sales_feed(spark, source, files_per_batch)
             .writeStream.format("parquet")
             .option("path", table)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    run_until_caught_up(query)
