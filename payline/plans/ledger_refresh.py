"""A stored payout ledger that takes in or gives up single deliveries.

A refresh redoes only the employee-months that the delivery touches. It stores them
as a layer over the ledger: their keys and their new facts, which may be none. Readers
take each employee-month from the newest layer that redid it. A layer counts once it
is published, so a refresh that stops halfway changes nothing and can be run again.
``store_ledger`` starts over with a single table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.operators.cleaning import SALES_KEY
from payline.operators.incentives import payout_ledger
from payline.operators.joins import join_null_safe
from payline.sources.tables import RawTables
from payline.sources.versions import new_version, publish, published_versions, replace_table


def store_ledger(t: RawTables, path: str, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Pay all sales of ``t`` and store the ledger in place of the one at ``path``."""
    return replace_table(payout_ledger(t.sales, t.targets, t.employees, rules), path)


def _redo(t: RawTables, delivery: DataFrame, path: str, rules: PayoutRules) -> None:
    """Pay the employee-months of ``delivery`` anew from the sales in ``t``."""
    spark, folder = t.sales.sparkSession, new_version(path)
    keys = delivery.select(*SALES_KEY).distinct()
    keys.write.parquet(f"{folder}/redone")
    keys = spark.read.schema(keys.schema).parquet(f"{folder}/redone")
    sales, targets = (join_null_safe(table, keys, list(SALES_KEY), "left_semi") for table in (t.sales, t.targets))
    facts = payout_ledger(sales, targets, t.employees, rules)
    facts.write.parquet(f"{folder}/rows")
    publish(spark, folder, {"rows": facts.schema, "redone": keys.schema})


def add_delivery(t: RawTables, source_file: str, path: str, rules: PayoutRules = DEFAULT_RULES) -> None:
    """Bring the ledger up to date with a file that has arrived. ``t`` has the sales of all
    files present, this one included."""
    _redo(t, t.sales.where(F.col("source_file") == source_file), path, rules)


def withdraw_delivery(t: RawTables, source_file: str, path: str, rules: PayoutRules = DEFAULT_RULES) -> None:
    """Take a file's rows back out of the ledger. ``t`` still has them."""
    of_file = F.col("source_file").eqNullSafe(source_file)
    rest = RawTables(employees=t.employees, sales=t.sales.where(~of_file), targets=t.targets)
    _redo(rest, t.sales.where(of_file), path, rules)


def current_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger as of the last refresh."""
    layers = published_versions(spark, path)
    base = max(k for k, (_, schemas) in enumerate(layers) if "redone" not in schemas)
    layers = list(enumerate(layers[base:]))

    def stored(part: str) -> list[DataFrame]:
        return [spark.read.schema(schemas[part]).parquet(f"{folder}/{part}").withColumn("layer", F.lit(k))
                for k, (folder, schemas) in layers if part in schemas]

    rows = reduce(DataFrame.unionByName, stored("rows"))
    if len(layers) == 1:
        return rows.drop("layer")
    newest = reduce(DataFrame.unionByName, stored("redone")).groupBy(*SALES_KEY).agg(F.max("layer").alias("newest"))
    return join_null_safe(rows, newest, list(SALES_KEY), "left").where("layer >= coalesce(newest, 0)").drop("layer", "newest")
