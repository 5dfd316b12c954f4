"""The payout ledger and monthly totals, kept current as sales arrive.

Keep-first in a stream: for each (emp_id, month), NULL equal to NULL, the first
arrived row decides and every later row of that key (corrections, late
submissions, exact resubmissions) is ignored, even when the decided row has no
valid amount. Within one micro-batch the first arrived row is the one with the
smallest ``sale_id``. The deciding rows are stored batch by batch beside the
ledger, so a restart resumes with every earlier decision intact.

A decision is final once made and the targets and employees are static, so
each key's ledger rows are produced exactly once, in the batch that decided
the key. Each micro-batch therefore writes its own slice of the decisions, of the
ledger and of the monthly deltas under its batch id, replacing the slices if the
batch is replayed after a stop: the ledger holds one decision per key, and no fact
is lost or stored twice. Monthly totals are sums of the deltas: an employee
is paid for a month label through one key only, so distinct employees per
month add up across batches too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.functions import calendar_sort_keys, exact_sum, money_even, zero_if_null
from payline.operators.cleaning import SALES_KEY, drop_missing, drop_negative
from payline.operators.incentives import LEDGER_COLUMNS, incentive_detail
from payline.operators.joins import enrich_employees, join_targets
from payline.streaming.feed import FILES_PER_BATCH, run_until_caught_up, sales_feed, with_stored


def first_arrivals(batch: DataFrame, *also: Column) -> DataFrame:
    """The first row of each (emp_id, month) in a micro-batch, with the aggregates ``also``.
    Each task sends one row per key, so a key with many rows is cut down before the shuffle."""
    return (batch.groupBy(*SALES_KEY)
                 .agg(F.min("sale_id").alias("sale_id"), F.min_by("sales", "sale_id").alias("sales"), *also))


def decided_facts(decisions: DataFrame, targets: DataFrame, employees: DataFrame,
                  rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Ledger rows of decided keys whose amount can be paid."""
    payable = decisions.transform(drop_missing).transform(drop_negative)
    return incentive_detail(enrich_employees(join_targets(payable, targets), employees), rules)


def monthly_deltas(facts: DataFrame) -> DataFrame:
    """Exact monthly sums of one batch of new facts."""
    return (facts.filter(F.col("month").isNotNull())
                 .groupBy("month")
                 .agg(zero_if_null(exact_sum("sales")).alias("sales_sum"),
                      zero_if_null(exact_sum("payout")).alias("payout_sum"),
                      F.countDistinct("emp_id").cast("long").alias("employees")))


def keep_ledger_current(spark: SparkSession, source: str, targets: DataFrame, employees: DataFrame,
                        out: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH,
                        rules: PayoutRules = DEFAULT_RULES) -> None:
    """Decide every arrived key, and write its ledger rows and monthly deltas."""

    def decide(batch: DataFrame, batch_id: int) -> None:
        def stored(rows: DataFrame, part: str) -> DataFrame:
            path = f"{out}/{part}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        rows = with_stored(spark, batch.select(*SALES_KEY, "sale_id", "sales"), f"{out}/decided", batch_id, SALES_KEY)
        new = first_arrivals(rows, F.max("stored").alias("stored")).where("not stored").drop("stored")
        facts = stored(decided_facts(stored(new, "decided"), targets, employees, rules), "ledger")
        stored(monthly_deltas(facts).coalesce(1), "deltas")

    run_until_caught_up(sales_feed(spark, source, files_per_batch).writeStream.foreachBatch(decide)
                        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The ledger as of the last committed micro-batch."""
    return spark.read.parquet(f"{out}/ledger").select(*LEDGER_COLUMNS)


def current_monthly_totals(spark: SparkSession, out: str, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Monthly payout totals as of the last committed micro-batch."""
    return (spark.read.parquet(f"{out}/deltas")
                 .groupBy("month")
                 .agg(money_even(F.sum("sales_sum")).alias("monthly_sales"),
                      money_even(F.sum("payout_sum")).alias("monthly_payout"),
                      F.sum("employees").cast("long").alias("employees_paid"))
                 .orderBy(*calendar_sort_keys("month", rules.months)))
