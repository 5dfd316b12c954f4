"""What a single inbound file changes in the payout ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.functions import exact_sum, money_even, zero_if_null
from payline.operators.cleaning import KEY_PARTS, SALES_KEY, drop_missing, drop_negative
from payline.operators.incentives import with_bonus_tier, with_payout
from payline.operators.joins import enrich_employees, join_targets


def effect_of_each_file(sales: DataFrame, targets: DataFrame, employees: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Per ``source_file``, the ledger with it compared with the ledger without it.

    ``decided`` counts the employee-months that the file decides, having their first
    row, and ``replaced`` those of them that another file would then decide. The payouts
    are those of the decided employee-months. A file that decides nothing has zeros.

    The rows of an employee and month are brought together once. The earliest of each
    file are taken there, and the earliest two of these, from different files, are all
    that the comparison needs.
    """
    dealt = sales.select(*SALES_KEY, "source_file", "row_seq", "sales").repartition(KEY_PARTS, *SALES_KEY)
    first = dealt.groupBy(*SALES_KEY, "source_file").agg(F.min("row_seq").alias("row_seq"), F.min_by("sales", "row_seq").alias("sales"))
    loaded = Window.partitionBy(*SALES_KEY).orderBy("row_seq")
    two = (first.withColumn("place", F.row_number().over(loaded)).where("place <= 2")
           .withColumn("file", F.when(F.col("place") == 1, F.col("source_file")).otherwise(F.lag("source_file").over(loaded))))
    payable = two.transform(drop_missing).transform(drop_negative)
    facts = with_payout(with_bonus_tier(enrich_employees(join_targets(payable, targets), employees), rules))

    parts = [sales.select(F.col("source_file").alias("file")).distinct(),
             two.groupBy("file").agg(*[F.count_if(F.col("place") == k).alias(name) for k, name in enumerate(("decided", "replaced"), 1)]),
             facts.groupBy("file").agg(*[exact_sum(F.when(F.col("place") == k, F.col("payout"))).alias(name)
                                         for k, name in enumerate(("paid_with", "paid_without"), 1)])]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(F.col("file").alias("source_file")).agg(
        *[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in ("decided", "replaced")],
        *[zero_if_null(F.sum(c)).alias(c) for c in ("paid_with", "paid_without")])
    return whole.select("source_file", "decided", "replaced", money_even("paid_with").alias("payout_with"),
                        money_even("paid_without").alias("payout_without"),
                        money_even(F.col("paid_with") - F.col("paid_without")).alias("change"))
