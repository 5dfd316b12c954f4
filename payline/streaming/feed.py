"""The arriving sales feed: parquet files landing in a folder.

Files are picked up oldest first, a bounded number per micro-batch, and read
with the declared schema (a stream never infers one). Rows are made uniform
exactly as in batch: NaN amounts become NULL and ``row_seq`` carries the load
sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.sources import schemas
from payline.sources.tables import ingest_sales

#: Most files that one micro-batch reads; a backlog is worked off in parallel.
FILES_PER_BATCH = 1000


def sales_feed(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame over the sales files arriving in ``folder``."""
    raw = (spark.readStream.schema(schemas.SALES)
           .option("maxFilesPerTrigger", files_per_batch)
           .parquet(folder))
    return ingest_sales(raw)


def with_stored(spark: SparkSession, rows: DataFrame, stored: str, batch_id: int, columns: Sequence[str]) -> DataFrame:
    """The ``rows`` of a batch and the ``columns`` that earlier batches have stored under
    ``stored``, told apart by the flag ``stored``.

    Grouping them by ``columns`` finds what is new: groups without a stored row. Both are
    then exchanged once, and nothing is sorted. Stored rows are NULL in all other columns,
    which aggregates such as ``min`` and ``min_by`` pass over.
    """
    new = rows.withColumn("stored", F.lit(False))
    if batch_id == 0:
        return new
    earlier = spark.read.parquet(stored).where(F.col("batch_id") < batch_id).select(*columns, F.lit(True).alias("stored"))
    return new.unionByName(earlier, allowMissingColumns=True)


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to process everything present, and
    surface its failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
