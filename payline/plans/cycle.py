"""The payout cycle: validate, pay, reconcile and flag, writing four reports.

The stages share work through storage rather than recomputation: the payout
ledger is written once as a parquet table and every later stage reads it
back, so the clean-and-join work runs once per cycle and lineage is cut at a
table that survives the loss of any executor. Failed validation does not stop
the later stages.

An output folder holds ``ledger/`` and one report each in ``validation/``,
``incentives/``, ``reconciliation/`` and ``anomalies/``. Running again into the same
folder replaces each of them once its new version is complete.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES, PayoutRules
from payline.operators import anomalies as anom
from payline.operators import incentives as inc
from payline.operators import quality as qa
from payline.operators import reconciliation as rec
from payline.sources.reports import write_report
from payline.sources.tables import RawTables
from payline.sources.versions import replace_table
from payline.sources.workspace import checkpointed


def validation_sections(t: RawTables, rules: PayoutRules = DEFAULT_RULES) -> dict:
    """The summary, missing-value and duplicate sections all come from one
    small per-table count, materialised once, so each table is grouped once."""
    counts = checkpointed(qa.table_counts(t, rules, rules.duplicate_sample_size))
    return {
        "summary": qa.summary_from_totals(qa.totals_from_counts(counts)),
        "missing_values": qa.missing_from_counts(counts),
        "duplicates": qa.duplicates_from_counts(counts),
        "duplicate_samples": qa.sample_from_counts(t, counts, rules.duplicate_sample_size),
        "negative_sales": qa.negative_sales(t.sales),
        "invalid_regions": qa.invalid_regions(t.employees, rules),
        "invalid_roles": qa.invalid_roles(t.employees, rules),
        "invalid_months_sales": qa.invalid_months(t.sales, rules),
    }


def validate_inputs(t: RawTables, out_dir: str, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Write the validation report; return its summary as stored."""
    stored = write_report(validation_sections(t, rules), f"{out_dir}/validation",
                          bounded={"summary", "missing_values", "duplicates", "duplicate_samples"})
    return stored["summary"]


def store_ledger(t: RawTables, out_dir: str, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Replace the stored payout ledger and return it."""
    return replace_table(inc.payout_ledger(t.sales, t.targets, t.employees, rules), f"{out_dir}/ledger")


def incentive_sections(ledger: DataFrame, employees: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> dict:
    return {
        "kpis": inc.incentive_kpis(ledger, employees, rules),
        "by_employee": inc.incentives_by_employee(ledger, rules),
        "by_region": inc.incentives_by_region(ledger),
        "by_month": inc.incentives_by_month_stored(ledger, rules),
        "by_role": inc.incentives_by_role(ledger),
    }


def calculate_incentives(t: RawTables, out_dir: str, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Write the ledger and the incentives report; return the stored ledger."""
    ledger = store_ledger(t, out_dir, rules)
    write_report(incentive_sections(ledger, t.employees, rules), f"{out_dir}/incentives",
                 bounded={"kpis", "by_region", "by_month", "by_role"})
    return ledger


def reconciliation_sections(ledger: DataFrame, rules: PayoutRules = DEFAULT_RULES) -> dict:
    """Employees first; the summary totals the stored employee section."""
    detail = rec.reconciliation_detail(ledger, rules)
    return {
        "by_employee": rec.reconciliation_by_employee(detail),
        "by_month": rec.reconciliation_by_month(detail, rules),
        "summary": lambda stored: rec.reconciliation_summary(stored["by_employee"]),
    }


def reconcile_payouts(ledger: DataFrame, out_dir: str, rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Write the reconciliation report; return its employee section, largest variance first."""
    stored = write_report(reconciliation_sections(ledger, rules), f"{out_dir}/reconciliation",
                          bounded={"summary", "by_month"})
    return rec.largest_variance_first(stored["by_employee"])


def anomaly_sections(ledger: DataFrame, sales: DataFrame, employees: DataFrame,
                     rules: PayoutRules = DEFAULT_RULES) -> dict:
    """The full list first, then its summary counted from the stored list."""
    return {"anomalies": anom.all_anomalies(ledger, sales, employees, rules),
            "summary": lambda stored: anom.anomaly_summary(stored["anomalies"])}


def detect_anomalies(ledger: DataFrame, t: RawTables, out_dir: str,
                     rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Write the anomalies report; return the stored list in its order."""
    stored = write_report(anomaly_sections(ledger, t.sales, t.employees, rules), f"{out_dir}/anomalies",
                          bounded={"summary"})
    return anom.in_list_order(stored["anomalies"])


def run_payout_cycle(spark: SparkSession, t: RawTables, out_dir: str,
                     rules: PayoutRules = DEFAULT_RULES) -> DataFrame:
    """Run all four stages on one input and return one row of headline figures.

    Validation and the ledger run side by side; once the ledger is stored, the
    incentives, reconciliation and anomaly reports are written concurrently
    from it. Failed validation does not stop the later stages.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        validation = pool.submit(validate_inputs, t, out_dir, rules)
        ledger = store_ledger(t, out_dir, rules)
        stages = [
            pool.submit(write_report, incentive_sections(ledger, t.employees, rules), f"{out_dir}/incentives",
                        {"kpis", "by_region", "by_month", "by_role"}),
            pool.submit(write_report, reconciliation_sections(ledger, rules), f"{out_dir}/reconciliation", {"summary", "by_month"}),
            pool.submit(write_report, anomaly_sections(ledger, t.sales, t.employees, rules), f"{out_dir}/anomalies", {"summary"}),
        ]
        summary = validation.result()
        incentives, recon, flagged = (stage.result() for stage in stages)
    kpis, recon, flagged = incentives["kpis"], recon["summary"], flagged["summary"]
    one = [f.withColumn("_one", F.lit(1)) for f in (kpis, summary, recon, flagged)]
    joined = one[0].join(one[1], "_one").join(one[2], "_one").join(one[3], "_one")
    return joined.select(
        "total_employees", "grand_total_payout", "avg_bonus_pct", "pct_above_target",
        "total_missing_values", "total_duplicate_rows", "total_invalid_entries",
        "grand_variance", "overpaid_count", "underpaid_count",
        "total_anomalies", F.col("high").alias("high_anomalies"))
