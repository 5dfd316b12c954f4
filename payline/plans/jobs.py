"""Ready-made jobs over a folder of raw tables.

Each job takes a session and the folder that holds ``employees``,
``monthly_sales`` and ``monthly_targets`` (one parquet dataset each) and
returns a DataFrame. Jobs that write tables or reports put them under the session's
shared folder (``spark.checkpoint.dir``), in one place per job and input folder, and
replace there what the run before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.config import DEFAULT_RULES
from payline.operators import anomalies as anom
from payline.operators import deliveries, forecast, id_repair
from payline.operators import incentives as inc
from payline.operators import level_shifts, planning
from payline.operators import quality as qa
from payline.operators import ranking as rank
from payline.operators import reconciliation as rec
from payline.operators import settlements, statements
from payline.operators import synthetic as syn
from payline.operators import timeliness
from payline.operators.cleaning import clean_sales as _clean_sales
from payline.operators.cleaning import dedupe_keep_first as _dedupe_keep_first
from payline.operators.cleaning import drop_missing, drop_negative
from payline.operators.joins import enrich_employees as _enrich
from payline.operators.joins import join_strict as _join_strict
from payline.operators.joins import join_targets as _join_targets
from payline.plans import cycle, ledger_refresh, views
from payline.sources import schemas
from payline.sources.csv import read_sales_csv, replace_tables_csv
from payline.sources.incentives_table import write_incentives_table as _write_incentives_table
from payline.sources.reports import read_report
from payline.sources.schemas import SALES_OUT
from payline.sources.tables import (
    RawTables, load_tables, read_employees, read_sales_as_delivered, table_path,
)
from payline.sources.versions import replace_table
from payline.sources.workspace import job_folder


def _ledger(t: RawTables) -> DataFrame:
    return inc.payout_ledger(t.sales, t.targets, t.employees, DEFAULT_RULES)


def _stored_ledger(spark: SparkSession, base_dir: str, t: RawTables) -> DataFrame:
    """The ledger written once and read back, for jobs that use it in several
    branches: the clean-and-join work then runs once instead of per branch."""
    return cycle.store_ledger(t, job_folder(spark, "ledger", base_dir))


# ---------------------------------------------------------------- incentives

def payout_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The row-level payout ledger."""
    return _ledger(load_tables(spark, base_dir))


def incentives_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    return inc.incentives_by_employee(_ledger(load_tables(spark, base_dir)))


def incentives_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return inc.incentives_by_region(_ledger(load_tables(spark, base_dir)))


def incentives_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return inc.incentives_by_month(_ledger(load_tables(spark, base_dir)))


def incentives_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return inc.incentives_by_role(_ledger(load_tables(spark, base_dir)))


def incentive_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return inc.incentive_kpis(_ledger(t), t.employees)


def approx_headcount_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return inc.approx_headcount_by_region(_ledger(load_tables(spark, base_dir)))


def approx_employees_paid_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return inc.approx_employees_paid_by_month(_ledger(load_tables(spark, base_dir)))


# ------------------------------------------------------------- reconciliation

def _recon(t: RawTables) -> DataFrame:
    return rec.reconciliation_detail(_ledger(t))


def actual_payout(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.actual_payout(_ledger(load_tables(spark, base_dir)))


def expected_payout(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.expected_payout(_ledger(load_tables(spark, base_dir)))


def reconciliation_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recon(load_tables(spark, base_dir))


def reconciliation_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.reconciliation_by_employee(_recon(load_tables(spark, base_dir)))


def reconciliation_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.reconciliation_by_month(_recon(load_tables(spark, base_dir)))


def reconciliation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.reconciliation_summary(rec.reconciliation_by_employee(_recon(load_tables(spark, base_dir))))


# ------------------------------------------------------------------ anomalies

def role_payout_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return anom.role_payout_zscore(anom.scored_facts(_stored_ledger(spark, base_dir, t)))


def payout_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return anom.payout_change(anom.scored_facts(_ledger(load_tables(spark, base_dir))))


def payout_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    scored = anom.scored_facts(_stored_ledger(spark, base_dir, t))
    return anom.payout_outliers(anom.role_payout_zscore(scored))


def mom_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = anom.scored_facts(_ledger(load_tables(spark, base_dir)))
    return anom.mom_spikes(anom.payout_change(scored))


def missing_value_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return anom.missing_value_anomalies(t.sales, t.employees)


def negative_sale_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return anom.negative_sale_anomalies(t.sales, t.employees)


def all_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return anom.all_anomalies(_stored_ledger(spark, base_dir, t), t.sales, t.employees)


def anomaly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return anom.anomaly_summary(all_anomalies(spark, base_dir))


def high_severity_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomalies of severity HIGH."""
    return anom.filter_anomalies(all_anomalies(spark, base_dir), "HIGH")


# -------------------------------------------------------------------- quality

def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.null_profile(load_tables(spark, base_dir))


def duplicate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.duplicate_counts(load_tables(spark, base_dir))


def duplicate_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.duplicate_sample(load_tables(spark, base_dir), DEFAULT_RULES.duplicate_sample_size)


def negative_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.negative_sales(load_tables(spark, base_dir).sales)


def invalid_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.invalid_regions(load_tables(spark, base_dir).employees)


def invalid_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.invalid_roles(load_tables(spark, base_dir).employees)


def _delivered_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with their amounts as stored: a NaN stays a NaN."""
    return read_sales_as_delivered(spark, table_path(base_dir, "monthly_sales"))


def invalid_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.invalid_months(_delivered_sales(spark, base_dir))


def validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.validation_summary(load_tables(spark, base_dir))


def invalid_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.invalid_preview(load_tables(spark, base_dir), DEFAULT_RULES.invalid_preview_size)


def validation_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.validation_actions(load_tables(spark, base_dir))


def discarded_resubmissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Later submissions that keep-first drops, beside the kept row."""
    return qa.discarded_resubmissions(load_tables(spark, base_dir).sales)


def submission_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months between each row's sales month and its submission."""
    return qa.submission_lag(load_tables(spark, base_dir).sales)


def sales_without_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned sales that no target matches."""
    t = load_tables(spark, base_dir)
    return qa.sales_without_target(t.sales, t.targets, t.employees)


def payout_by_source_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows loaded, rows paid and payout per inbound file."""
    t = load_tables(spark, base_dir)
    return inc.payout_by_source_file(t.sales, t.targets, t.employees)


def primary_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.primary_key_violations(load_tables(spark, base_dir))


def not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.not_null_violations(load_tables(spark, base_dir))


def check_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_violations(load_tables(spark, base_dir))


def foreign_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.foreign_key_violations(load_tables(spark, base_dir))


# ------------------------------------------------------------ cleaning, joins

def dedupe_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dedupe_keep_first(_delivered_sales(spark, base_dir), order_by="sale_id").select(*SALES_OUT)


def drop_missing_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_missing(load_tables(spark, base_dir).sales).select(*SALES_OUT)


def drop_negative_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_negative(load_tables(spark, base_dir).sales).select(*SALES_OUT)


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_sales(load_tables(spark, base_dir).sales).select(*SALES_OUT)


def join_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return _join_targets(_clean_sales(t.sales), t.targets).select("sale_id", "emp_id", "month", "sales", "target")


def enrich_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    pairs = _join_targets(_clean_sales(t.sales), t.targets).select("sale_id", "emp_id", "month", "sales", "target")
    return _enrich(pairs, t.employees)


def join_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return _join_strict(_delivered_sales(spark, base_dir), t.targets, t.employees).select(
        "sale_id", "emp_id", "month", "sales", "target", "name", "region", "role")


# -------------------------------------------------------------------- ranking

def rank_by_payout(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank.rank_by_payout(incentives_by_employee(spark, base_dir))


def rank_by_abs_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank.rank_by_abs_variance(reconciliation_by_employee(spark, base_dir))


def top_performers(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank.top_performers(incentives_by_employee(spark, base_dir), DEFAULT_RULES.top_k)


def search_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose id, name, region or role contains 'ren'."""
    return rank.search_employees(incentives_by_employee(spark, base_dir), "ren")


def sort_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """The employee summary sorted by name in Unicode collation order."""
    return rank.sort_employees(incentives_by_employee(spark, base_dir), "name", ascending=True)


def calendar_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank.calendar_order(incentives_by_month(spark, base_dir))


def display_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank.display_columns(reconciliation_by_employee(spark, base_dir))


def employee_display_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export labels of the annual employee summary."""
    return rank.employee_display_columns(incentives_by_employee(spark, base_dir))


def anomaly_display_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export labels of the anomaly list."""
    return rank.anomaly_display_columns(all_anomalies(spark, base_dir))


# ---------------------------------------------------------------- SQL reports

def sql_incentive_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.incentive_view(load_tables(spark, base_dir))


def sql_reconciliation_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.reconciliation_view(load_tables(spark, base_dir))


def sql_employee_payout(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.employee_payout(load_tables(spark, base_dir))


def sql_region_payout(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.region_payout(load_tables(spark, base_dir))


def sql_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.monthly_trend(load_tables(spark, base_dir))


def sql_top_performers(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.top_performers(load_tables(spark, base_dir))


def sql_employee_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.employee_reconciliation(load_tables(spark, base_dir))


def sql_monthly_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.monthly_reconciliation(load_tables(spark, base_dir))


# ------------------------------------------------- stages that write reports

def validate_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the raw tables, write the validation report, return its summary."""
    return cycle.validate_inputs(load_tables(spark, base_dir), job_folder(spark, "validate", base_dir))


def calculate_incentives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ledger and the incentives report; return the stored ledger."""
    ledger = cycle.calculate_incentives(load_tables(spark, base_dir), job_folder(spark, "incentives", base_dir))
    return ledger.select(*inc.LEDGER_COLUMNS)


def reconcile_payouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the reconciliation report; return its employee section."""
    t = load_tables(spark, base_dir)
    return cycle.reconcile_payouts(_stored_ledger(spark, base_dir, t), job_folder(spark, "reconcile", base_dir))


def detect_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the anomalies report; return the full anomaly list."""
    t = load_tables(spark, base_dir)
    return cycle.detect_anomalies(_stored_ledger(spark, base_dir, t), t, job_folder(spark, "anomalies", base_dir))


def run_payout_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, pay, reconcile and flag; write the four reports; one headline row."""
    return cycle.run_payout_cycle(spark, load_tables(spark, base_dir), job_folder(spark, "cycle", base_dir))


# ----------------------------------------------------------- sources, sinks

def ingest_raw_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales with the declared schema, NaN as NULL, and load order."""
    return load_tables(spark, base_dir).sales


def write_incentives_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ledger as the incentives table and return it as stored."""
    path = job_folder(spark, "incentives_table", base_dir)
    return _write_incentives_table(_ledger(load_tables(spark, base_dir)), path)


def csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the three raw tables as CSV, read them back; return the sales."""
    folder = replace_tables_csv({
        "employees": read_employees(spark, table_path(base_dir, "employees")),
        "monthly_sales": read_sales_as_delivered(spark, table_path(base_dir, "monthly_sales")),
        "monthly_targets": spark.read.schema(schemas.TARGETS).parquet(table_path(base_dir, "monthly_targets")),
    }, job_folder(spark, "csv", base_dir))
    sales, _rejects = read_sales_csv(spark, f"{folder}/monthly_sales")
    return sales.select(*SALES_OUT)


def load_saved_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the reconciliation report, then read its employee section back."""
    folder = job_folder(spark, "saved_reports", base_dir)
    t = load_tables(spark, base_dir)
    cycle.reconcile_payouts(_stored_ledger(spark, base_dir, t), folder)
    return rec.largest_variance_first(read_report(spark, f"{folder}/reconciliation")["by_employee"])


# ------------------------------------------------------------ synthetic data

SEED = 42


def _raw_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_sales_as_delivered(spark, table_path(base_dir, "monthly_sales"))


def generate_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """A synthetic master as large as the real one."""
    return syn.generate_employees_like(load_tables(spark, base_dir).employees, SEED)


def generate_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return syn.generate_targets(generate_employees(spark, base_dir), SEED)


def generate_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return syn.generate_sales(generate_employees(spark, base_dir), SEED)


def inject_spike(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with 245,000 planted where sale_id % 1000 = 7."""
    return syn.inject_spike(_raw_sales(spark, base_dir), F.col("sale_id") % 1000 == 7, 245_000.0)


def inject_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with -5,000 planted where sale_id % 1000 = 11."""
    return syn.inject_negative(_raw_sales(spark, base_dir), F.col("sale_id") % 1000 == 11, -5_000.0)


def inject_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with exactly three present amounts blanked."""
    return syn.inject_missing(_raw_sales(spark, base_dir), 3, SEED)


def inject_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales plus one copy of each row with sale_id % 500 = 1."""
    return syn.inject_duplicates(_raw_sales(spark, base_dir), F.col("sale_id") % 500 == 1)


def target_coverage_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of employee-months with a sale but no target, by region and month."""
    t = load_tables(spark, base_dir)
    return timeliness.target_coverage_by_region(t.sales, t.targets, t.employees)


def late_submission_payouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payouts of three years for figures submitted more than one month late."""
    sales, targets = (spark.read.parquet(table_path(base_dir, name)) for name in ("sales_history", "target_history"))
    return timeliness.late_submission_payouts(sales, targets, load_tables(spark, base_dir).employees)


def compare_commission_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost of nine plans: bonus rates of 8, 10 and 12% from 90, 100 and 110% of target."""
    t = load_tables(spark, base_dir)
    return settlements.compare_commission_plans(inc.paid_facts(t.sales, t.targets, t.employees))


def repeated_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee-months paid more than once because a target or employee record is repeated."""
    t = load_tables(spark, base_dir)
    return settlements.repeated_payments(t.sales, t.targets, t.employees)


def settle_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """What corrected figures still owe or were overpaid."""
    t = load_tables(spark, base_dir)
    return settlements.settle_corrections(t.sales, t.targets)


def multi_year_payouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ledger of all years; return annual totals beside the year before."""
    sales, targets = (spark.read.parquet(table_path(base_dir, name)) for name in ("sales_history", "target_history"))
    ledger = settlements.multi_year_ledger(sales, targets, load_tables(spark, base_dir).employees)
    return settlements.multi_year_payouts(replace_table(ledger, job_folder(spark, "multi_year_ledger", base_dir)))


def recover_malformed_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the list of malformed employee ids with their matches; return what repairing them changes."""
    t = load_tables(spark, base_dir)
    ids = replace_table(id_repair.malformed_ids(t.sales, t.employees), job_folder(spark, "malformed_ids", base_dir))
    return id_repair.owed_after_repair(t.sales, t.targets, t.employees, ids)


def refresh_ledger_by_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ledger without its latest file, add that file, and return what each file changes."""
    t, path = load_tables(spark, base_dir), job_folder(spark, "refreshed_ledger", base_dir)
    latest = t.sales.agg(F.max_by("source_file", "row_seq")).first()[0]
    earlier = RawTables(employees=t.employees, targets=t.targets, sales=t.sales.where(~F.col("source_file").eqNullSafe(latest)))
    ledger_refresh.store_ledger(earlier, path)
    if latest is not None:
        ledger_refresh.add_delivery(t, latest, path)
    return deliveries.effect_of_each_file(t.sales, t.targets, t.employees)


def sales_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasting changes of level in three years of monthly sales."""
    return level_shifts.sales_level_shifts(spark.read.parquet(table_path(base_dir, "sales_history")))


def commission_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store what each cycle changed and the statements of three years; return the statements."""
    sales, targets = (spark.read.parquet(table_path(base_dir, name)) for name in ("sales_history", "target_history"))
    folder = job_folder(spark, "commission_statements", base_dir)
    changes = replace_table(statements.changes_by_cycle(sales, targets), f"{folder}/changes")
    return replace_table(statements.commission_statements(changes), f"{folder}/statements")


def allocate_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targets that grow the sales of 2026 by 5% within the bands of the roles."""
    sales = spark.read.parquet(table_path(base_dir, "sales_history"))
    return planning.allocate_targets(sales, load_tables(spark, base_dir).employees, year=2026)


def forecast_payouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store what was paid per employee and month in three years; return the forecast of 2026 beside it."""
    sales, targets = (spark.read.parquet(table_path(base_dir, name)) for name in ("sales_history", "target_history"))
    employees = load_tables(spark, base_dir).employees
    paid = forecast.monthly_payouts(settlements.multi_year_ledger(sales, targets, employees), targets)
    return forecast.forecast_payouts(replace_table(paid, job_folder(spark, "monthly_payouts", base_dir)), employees, year=2026)
