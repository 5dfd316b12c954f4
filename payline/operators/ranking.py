"""Rankings and report views over the summaries: positions, top-k, search,
sorting, calendar order and export labels.

``with_position`` numbers rows of any size without moving them to one task:
the rows are range-partitioned and sorted, checkpointed so that partitions
stay fixed, and each partition's offset is the count of rows in the
partitions before it (one small row per partition).
"""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payline.config import ANOMALY_TYPE_LABELS, DEFAULT_RULES, PayoutRules
from payline.functions import (
    calendar_sort_keys, compact_money_label, money_label, percent_label, signed_money_label,
)
from payline.sources.workspace import checkpointed

EMP = ("emp_id", "name", "region", "role")


def with_position(df: DataFrame, order, name: str = "position") -> DataFrame:
    """Add ``name`` = 1 ... n in the order of ``order`` (a list of sort columns)."""
    ordered = checkpointed(df.orderBy(*order))
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
                     .withColumn("_rid", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_rid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
                  .drop("_pid", "_rid", "_offset"))


def _ties() -> list:
    return [F.col(c).asc() for c in EMP]


def rank_by_payout(by_employee: DataFrame) -> DataFrame:
    """Employees by annual payout, largest first; ties by the employee columns."""
    ranked = with_position(by_employee, [F.col("total_payout").desc(), *_ties()])
    return ranked.select(*EMP, "total_payout", "position")


def rank_by_abs_variance(by_employee_recon: DataFrame) -> DataFrame:
    """Employees by absolute total variance, largest first."""
    ranked = with_position(by_employee_recon, [F.abs("total_variance").desc(), *_ties()])
    return ranked.select(*EMP, "total_variance", "position")


def top_performers(by_employee: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest annual payouts: a bounded top-k, no full sort."""
    order = [F.col("total_payout").desc(), *_ties()]
    top = by_employee.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def search_employees(by_employee: DataFrame, text: str) -> DataFrame:
    """Rows where id, name, region or role contains ``text``, case-insensitively.

    A literal substring test after lower-casing both sides; NULL never matches
    and the empty text matches every row.
    """
    if text == "":
        return by_employee
    needle = F.lower(F.lit(text))
    hits: Column = reduce(lambda a, b: a | b,
                          [F.coalesce(F.contains(F.lower(F.col(c)), needle), F.lit(False)) for c in EMP])
    return by_employee.filter(hits)


def sort_employees(by_employee: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """Sort by any column: numbers numerically, text by the Unicode collation.

    Adds ``position``; ties are broken by the employee columns.
    """
    dtype = dict(by_employee.dtypes)[column]
    key = F.collate(F.col(column), "UNICODE") if dtype == "string" else F.col(column)
    key = key.asc_nulls_last() if ascending else key.desc_nulls_last()
    return with_position(by_employee, [key, *_ties()])


def calendar_order(by_month: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Month rows numbered in calendar order; other labels after December."""
    return with_position(by_month, calendar_sort_keys("month", rules.months)).select("month", "position")


def display_columns(by_employee_recon: DataFrame) -> DataFrame:
    """Export labels for the employee reconciliation: '$1,234', '$1.2K',
    '+$5,678', '+7.4%'."""
    return by_employee_recon.select(
        *EMP,
        money_label("total_actual_payout").alias("actual_label"),
        money_label("total_expected_payout").alias("expected_label"),
        signed_money_label("total_variance").alias("variance_label"),
        compact_money_label("total_actual_payout").alias("compact_label"),
        percent_label("variance_pct").alias("pct_label"),
        "status",
    )


def _dash(c, dash: str = "–"):
    return F.coalesce(F.col(c), F.lit(dash))


def _plain_number(c):
    """A number as text without a trailing '.0': 10.0 -> '10', 7.5 -> '7.5'."""
    return F.regexp_replace(F.col(c).cast("string"), r"\.0$", "")


def employee_display_columns(by_employee: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Export labels for the annual employee summary: money, bonus rate and
    months above target out of the months analysed ('7/12')."""
    return by_employee.select(
        *EMP,
        money_label("total_sales").alias("sales_label"),
        money_label("total_target").alias("target_label"),
        money_label("total_payout").alias("payout_label"),
        F.concat(_plain_number("avg_bonus_pct"), F.lit("%")).alias("bonus_label"),
        F.concat(F.coalesce(F.col("months_above").cast("string"), F.lit("–")),
                 F.lit(f"/{rules.months_analyzed}")).alias("months_label"),
    )


def anomaly_display_columns(anomalies: DataFrame) -> DataFrame:
    """Export labels for the anomaly list: type names, dashes for missing
    values, money for amounts."""
    names = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in ANOMALY_TYPE_LABELS.items()))
    money_or_dash = {c: F.when(F.col(c).isNull(), F.lit("—")).otherwise(money_label(c)) for c in ("sales", "payout")}
    return anomalies.select(
        _dash("severity").alias("severity_label"),
        F.coalesce(F.try_element_at(names, F.col("anomaly_type")), F.col("anomaly_type"), F.lit("–"))
         .alias("type_label"),
        _dash("emp_id").alias("emp_id"), _dash("name").alias("name"), _dash("region").alias("region"),
        _dash("role").alias("role"), _dash("month").alias("month"),
        money_or_dash["sales"].alias("sales_label"), money_or_dash["payout"].alias("payout_label"),
        F.coalesce(F.col("anomaly_detail"), F.lit("")).alias("anomaly_detail"),
    )
