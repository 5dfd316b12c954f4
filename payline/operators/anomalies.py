"""Anomaly detectors: payout outliers per role, month-over-month spikes, and
raw rows with missing or negative amounts.

Outliers and spikes score ``actual_payout`` (rate applied first). Raw-row
detectors look at the submissions before any deduplication, so one row can be
reported once per matching employee row.

The role statistics are exact: payouts are whole cents, so their count, sum
and sum of squares are summed as decimals and the z-score is
``(n*c - S1) / sqrt(n*S2 - S1^2)``. The result does not depend on summation
order, and the three roles never become three giant window partitions: the
statistics are a small grouped aggregate joined back by broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from payline.config import ANOMALY_TYPE_LABELS, DEFAULT_RULES, PayoutRules
from payline.functions import fixed, grouped_whole, month_number, round_even
from payline.operators.joins import attach_employees_exact, join_small_side
from payline.operators.quality import negative_sales
from payline.operators.reconciliation import with_actual_payout

FACT = ("emp_id", "name", "region", "role", "month", "sales", "target")
ANOMALY_COLUMNS = ("emp_id", "name", "region", "role", "month", "sales", "target", "payout",
                   "anomaly_type", "anomaly_detail", "severity")

_WHOLE = DecimalType(38, 0)


def scored_facts(facts: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Facts with ``payout`` replaced by the actual payout."""
    return with_actual_payout(facts, rules).select(*FACT, F.col("actual_payout").alias("payout"))


def group_moments(df: DataFrame, value: str, by: str, scale: int = 100) -> DataFrame:
    """Per non-NULL ``by`` label: count, sum and sum of squares of ``value * scale``
    as exact whole numbers (``value`` is a multiple of ``1 / scale``, cents here)."""
    units = F.rint(F.col(value) * scale).cast(_WHOLE)
    return (df.filter(F.col(by).isNotNull())
              .groupBy(by)
              .agg(F.count(F.lit(1)).cast(_WHOLE).alias("_n"),
                   F.sum(units).alias("_s1"),
                   F.sum(units * units).alias("_s2")))


def group_zscore(df: DataFrame, value: str, by: str, out: str = "zscore", digits: int = 3,
                 scale: int = 100) -> DataFrame:
    """``out = round((value - mean) / population sd, digits)`` within each ``by`` label.

    The moments are exact (``group_moments``), so the score does not depend on
    summation order; the small per-label aggregate is joined back by a
    size-checked broadcast. NULL for a NULL label or a label whose values are
    all equal.
    """
    units = F.rint(F.col(value) * scale).cast(_WHOLE)
    joined = join_small_side(df, group_moments(df, value, by, scale), by, "left")
    numer = (F.col("_n") * units - F.col("_s1")).cast("double")
    spread = (F.col("_n") * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    z = F.when(spread > 0, numer / F.sqrt(spread))
    return joined.withColumn(out, round_even(z, digits)).drop("_n", "_s1", "_s2")


def role_payout_zscore(scored: DataFrame) -> DataFrame:
    """``zscore = r3((payout - mean) / population sd)`` within the role label."""
    return group_zscore(scored, "payout", "role").select(*FACT, "payout", "zscore")


def period_change(df: DataFrame, value: str, key: str, order, prev: str, change: str,
                  digits: int = 3) -> DataFrame:
    """Previous row's ``value`` within ``key`` in the given order, and the
    relative change ``round((value - prev) / prev, digits)``.

    Rows without a key get no previous; the change is NULL when the previous
    value is NULL or zero. Gaps in the order are not filled.
    """
    # Rows without a key need no order among themselves, so they are spread out.
    w = Window.partitionBy(key, F.when(F.col(key).isNull(), F.xxhash64(value))).orderBy(*order)
    found = df.withColumn(prev, F.when(F.col(key).isNotNull(), F.lag(value).over(w)))
    ratio = F.try_divide(F.col(value) - F.col(prev), F.col(prev))
    return found.withColumn(change, round_even(ratio, digits))


def payout_change(scored: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Previous surviving fact of the same employee and the relative change.

    Facts are ordered by month number (other labels after December, by label),
    then payout, then target; copies of a fact made by a repeated employee id
    are ordered by name, region and role, so the result is deterministic. Gaps
    are not filled: April after a rejected March compares with February. Facts
    without an employee id get no previous.
    """
    order = [F.coalesce(month_number("month", rules.months), F.lit(len(rules.months) + 1)).asc(),
             *[F.col(c).asc_nulls_first() for c in ("month", "payout", "target", "name", "region", "role")]]
    return period_change(scored, "payout", "emp_id", order, "prev_payout", "mom_change")


def _label(threshold: float) -> str:
    return f"{threshold:g}"


def payout_outliers(zscored: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Facts with ``|zscore| > 2.5``, tested on the rounded score."""
    detail = F.concat(F.lit("Z-score = "), fixed("zscore", 2),
                      F.lit(f" (threshold ±{_label(rules.z_threshold)})"))
    return (zscored.filter(F.abs("zscore") > rules.z_threshold)
                   .select(*FACT, "payout",
                           F.lit("PAYOUT_OUTLIER").alias("anomaly_type"),
                           detail.alias("anomaly_detail"),
                           F.lit("HIGH").alias("severity")))


def mom_spikes(changed: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Facts whose payout rose more than 150% over the previous one (rises only).

    The message text, doubled percent signs included, is fixed: consumers of
    the anomaly list match on it.
    """
    pct = _label(rules.spike_threshold * 100)
    detail = F.concat(F.lit("Month-over-Month jump = +"), fixed(F.col("mom_change") * 100, 1),
                      F.lit(f"%% (threshold +{pct}%%)"))
    return (changed.filter(F.col("mom_change") > rules.spike_threshold)
                   .select(*FACT, "payout",
                           F.lit("MOM_SPIKE").alias("anomaly_type"),
                           detail.alias("anomaly_detail"),
                           F.lit("MEDIUM").alias("severity")))


def missing_value_anomalies(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Every raw row without an amount, before deduplication."""
    rows = sales.filter(F.col("sales").isNull() | F.isnan("sales")).select("emp_id", "month")
    return (attach_employees_exact(rows, employees)
            .select("emp_id", "name", "region", "role", "month",
                    F.lit(None).cast("double").alias("sales"),
                    F.lit(None).cast("double").alias("target"),
                    F.lit(0.0).alias("payout"),
                    F.lit("MISSING_VALUE").alias("anomaly_type"),
                    F.lit("Sales value is NULL/missing").alias("anomaly_detail"),
                    F.lit("LOW").alias("severity")))


def negative_sale_anomalies(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Every raw negative sale, with the amount in the message."""
    rows = negative_sales(sales).select("emp_id", "month", "sales")
    return (attach_employees_exact(rows, employees)
            .select("emp_id", "name", "region", "role", "month", "sales",
                    F.lit(None).cast("double").alias("target"),
                    F.lit(0.0).alias("payout"),
                    F.lit("NEGATIVE_SALE").alias("anomaly_type"),
                    F.concat(F.lit("Invalid sales = $"), grouped_whole("sales")).alias("anomaly_detail"),
                    F.lit("HIGH").alias("severity")))


def all_anomalies(facts: DataFrame, sales: DataFrame, employees: DataFrame,
                  rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Outliers, spikes, missing and negative rows as one list, in that order.

    A bag union: a fact can be both an outlier and a spike.
    """
    scored = scored_facts(facts, rules)
    parts = [payout_outliers(role_payout_zscore(scored), rules),
             mom_spikes(payout_change(scored, rules), rules),
             missing_value_anomalies(sales, employees),
             negative_sale_anomalies(sales, employees)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*ANOMALY_COLUMNS)


def in_list_order(anomalies: DataFrame) -> DataFrame:
    """A stored anomaly list by type, in the order of ``all_anomalies``: files are
    read back in any order, so each type is read in turn."""
    return reduce(DataFrame.unionByName, [anomalies.where(F.col("anomaly_type") == kind) for kind in ANOMALY_TYPE_LABELS])


def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Counts by type and severity, zeros included."""
    t, s = F.col("anomaly_type"), F.col("severity")

    def n(cond):
        return F.count_if(cond).cast("long")

    return (anomalies.agg(
        F.count(F.lit(1)).cast("long").alias("total_anomalies"),
        n(t == "PAYOUT_OUTLIER").alias("payout_outliers"),
        n(t == "MOM_SPIKE").alias("mom_spikes"),
        n(t == "MISSING_VALUE").alias("missing_values"),
        n(t == "NEGATIVE_SALE").alias("negative_sales"),
        n(s == "HIGH").alias("high"),
        n(s == "MEDIUM").alias("medium"),
        n(s == "LOW").alias("low"))
        .withColumn("data_quality_issues", F.col("missing_values") + F.col("negative_sales")))


def filter_anomalies(anomalies: DataFrame, severity: str = "ALL") -> DataFrame:
    """Anomalies of one severity; ``ALL`` keeps every row."""
    if severity == "ALL":
        return anomalies
    return anomalies.filter(F.col("severity") == severity)
