"""Physical plans: the batch jobs stay inside the JVM, keep-first cuts each key
before the shuffle, and per-role statistics are joined back by broadcast."""

import pytest

from payline.operators.cleaning import KEY_PARTS
from payline.operators.deliveries import effect_of_each_file
from payline.plans import jobs
from payline.sources.tables import load_tables
from payline.streaming import ledger
from tests.conftest import scale_dir

BATCH_JOBS = ["payout_ledger", "incentives_by_employee", "reconciliation_by_employee", "all_anomalies",
              "validation_summary", "duplicate_sample", "sql_employee_payout", "payout_change"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, name):
    text = plan_text(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text


def test_keep_first_combines_each_key_before_the_shuffle(spark):
    df = jobs.dedupe_keep_first(spark, scale_dir("sf0.001"))
    df.count()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in text and "LeftSemi" in text


def test_role_statistics_are_broadcast(spark):
    df = jobs.role_payout_zscore(spark, scale_dir("sf0.001"))
    text = plan_text(df)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_scans_read_only_needed_columns(spark):
    df = jobs.negative_sales(spark, scale_dir("sf0.001"))
    text = plan_text(df)
    assert "IsNotNull(emp_id)" in text and "IsNotNull(month)" in text
    read_schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "submitted_at" not in read_schema and "source_file" not in read_schema


@pytest.mark.parametrize("name", ["sql_employee_payout", "sql_region_payout", "sql_top_performers", "sql_employee_reconciliation"])
def test_reports_join_employees_to_sums_not_to_sales(spark, name):
    """One account with most of the sales is a single row once employees are joined."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(jobs, name)(spark, scale_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    joins = [k for k, line in enumerate(lines) if "Join Inner" in line]
    assert len(joins) == 2
    assert any("Aggregate [emp_id" in line for line in lines[joins[0]:joins[1]])


def test_stream_decides_keys_with_spark_functions(spark):
    batch = spark.createDataFrame([(2, "E1", "Jan", 5.0), (1, "E1", "Jan", None), (3, None, None, 7.0)],
                                  "sale_id long, emp_id string, month string, sales double")
    first = ledger.first_arrivals(batch)
    assert "Pandas" not in plan_text(first)
    assert sorted((r.sale_id, r.sales) for r in first.collect()) == [(1, None), (3, 7.0)]


@pytest.fixture()
def large_employees(spark):
    """Joins as planned for tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def initial_exchanges(df) -> list[str]:
    return [line for line in plan_text(df).splitlines() if "Exchange hashpartitioning" in line]


@pytest.mark.parametrize("name", ["primary_key_violations", "target_coverage_by_region"])
def test_keys_are_dealt_over_a_fixed_number_of_parts(spark, large_employees, name):
    """A task holds the keys of its part, so parts must not grow to a core's share of the table."""
    dealt = [line for line in initial_exchanges(getattr(jobs, name)(spark, scale_dir("sf0.001"))) if "emp_id" in line and "month" in line]
    assert dealt and all(f", {KEY_PARTS})" in line for line in dealt)


def test_ledger_joins_targets_where_sales_were_grouped(spark, large_employees):
    text = plan_text(jobs.payout_ledger(spark, scale_dir("sf0.001")))
    assert "LeftSemi" not in text and "row_seq" not in "".join(line for line in text.splitlines() if "SortMergeJoin" in line)


def test_files_of_a_delivery_are_compared_after_one_exchange_of_sales(spark, large_employees):
    t = load_tables(spark, scale_dir("sf0.001"))
    two_rows = plan_text(effect_of_each_file(t.sales, t.targets, t.employees)).split("Window ", 1)[1]
    assert two_rows.split("Scan parquet")[0].count("Exchange hashpartitioning") == 1
