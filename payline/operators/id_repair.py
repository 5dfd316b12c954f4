"""Malformed employee ids in the sales feed, and what they leave unpaid.

An id that lost, gained or changed one character is matched to the employee master.
Two ids that differ by one character share a variant with at most one character
deleted, so the candidates come from an equality join on such variants and no id is
compared with the whole master.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.functions import exact_sum, money_even, zero_if_null
from payline.operators.cleaning import SALES_KEY
from payline.operators.incentives import payout_ledger
from payline.operators.joins import join_null_safe

#: A well-formed employee id.
WELL_FORMED = r"\AE[0-9]{9}\z"


def _variants(c: str) -> Column:
    """The text itself and the text without each one of its characters."""
    col, n = F.col(c), F.char_length(c)
    shorter = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.substring(col, F.lit(1), i - 1), F.substring(col, i + 1, n)))
    return F.array_distinct(F.concat(F.array(col), F.when(n > 0, shorter).otherwise(F.array().cast("array<string>"))))


def malformed_ids(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Every malformed id with its number of sales rows, how many employee ids fit it
    (``none``, ``one`` or ``several``), and the one that does as ``match``.

    Case and spaces count as characters. A well-formed id that the master lacks isn't
    malformed; it may belong to someone who isn't listed yet.
    """
    master = employees.where("emp_id is not null").select(F.col("emp_id").alias("known")).distinct()
    odd = sales.where(~F.col("emp_id").rlike(WELL_FORMED)).groupBy("emp_id").agg(F.count(F.lit(1)).alias("n_sales"))
    bad = odd.join(master, odd["emp_id"] == master["known"], "left_anti")
    lengths = master.select(F.explode(F.array(*[F.char_length("known") + d for d in (-1, 0, 1)])).alias("n")).distinct()
    near = bad.join(lengths, F.char_length("emp_id") == lengths["n"], "left_semi")
    pairs = (near.select("emp_id", F.explode(_variants("emp_id")).alias("variant"))
             .join(master.select("known", F.explode(_variants("known")).alias("variant")), "variant")
             .where(F.levenshtein("emp_id", "known") == 1).select("emp_id", "known").distinct())
    fitting = pairs.groupBy("emp_id").agg(F.count(F.lit(1)).alias("n"), F.min("known").alias("match"))
    n = F.coalesce("n", F.lit(0))
    return bad.join(fitting, "emp_id", "left").select(
        "emp_id", "n_sales", F.when(n == 0, "none").when(n == 1, "one").otherwise("several").alias("fits"),
        F.when(n == 1, F.col("match")).alias("match"))


def owed_after_repair(sales: DataFrame, targets: DataFrame, employees: DataFrame, ids: DataFrame) -> DataFrame:
    """Employee-months whose payout changes once matched ids are repaired.

    ``ids`` is the result of ``malformed_ids``. A repaired row joins the other rows of
    its employee and month and decides it only if it was loaded first. Only the
    employee-months that repaired rows leave or enter are paid anew.
    """
    repairs = ids.where("match is not null").select("emp_id", "match")
    moved = sales.where(~F.col("emp_id").rlike(WELL_FORMED)).join(repairs, "emp_id")
    keys = moved.select("emp_id", "month").union(moved.select("match", "month")).distinct()
    involved = join_null_safe(sales, keys, list(SALES_KEY), "left_semi")
    repaired = involved.join(repairs, "emp_id", "left").withColumn("emp_id", F.coalesce("match", "emp_id")).drop("match")
    zero = F.lit(0.0)
    paid = payout_ledger(involved, targets, employees).select(*SALES_KEY, F.col("payout").alias("paid"), zero.alias("due"))
    due = payout_ledger(repaired, targets, employees).select(*SALES_KEY, zero.alias("paid"), F.col("payout").alias("due"))
    sums = paid.unionByName(due).groupBy(*SALES_KEY).agg(
        zero_if_null(exact_sum("paid")).alias("paid"), zero_if_null(exact_sum("due")).alias("due"))
    return sums.select(*SALES_KEY, money_even("paid").alias("paid"), money_even("due").alias("due"),
                       money_even(F.col("due") - F.col("paid")).alias("adjustment")).where("adjustment <> 0")
