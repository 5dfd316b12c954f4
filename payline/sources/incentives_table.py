"""The incentives table: the payout ledger stored with a unique id per fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.sources.versions import read_table, replace_table

INCENTIVE_COLUMNS = ("incentive_id", "emp_id", "month", "sales", "target", "bonus_pct", "payout")


def with_incentive_id(ledger: DataFrame) -> DataFrame:
    """A unique, never-NULL id per ledger row (unique across partitions)."""
    return ledger.select(F.monotonically_increasing_id().alias("incentive_id"),
                         "emp_id", "month", "sales", "target", "bonus_pct", "payout")


def write_incentives_table(ledger: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with the ledger and return it as stored.

    Readers see the old table until the new one is complete. A rerun after a stop
    replaces it again, so each fact is stored exactly once.
    """
    return replace_table(with_incentive_id(ledger), path)


def read_incentives_table(spark: SparkSession, path: str) -> DataFrame:
    """The incentives table as last written."""
    return read_table(spark, path).select(*INCENTIVE_COLUMNS)
