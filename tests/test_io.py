"""Sources and sinks: CSV round trips, rejected rows, the incentives table,
reports and row numbering."""

import json
import os
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from payline.config import ANOMALY_TYPE_LABELS
from payline.operators.ranking import with_position
from payline.plans import cycle, jobs
from payline.sources import csv, schemas
from payline.sources.csv import load_tables_csv, read_employees_csv, read_sales_csv, read_targets_csv, write_csv
from payline.sources.delivery import load_delivery
from payline.sources.incentives_table import read_incentives_table, write_incentives_table
from payline.sources.reports import read_report, write_report
from payline.sources.tables import load_tables, read_employees, table_path
from payline.sources.versions import newest_version, read_table, replace_table
from payline.sources.workspace import job_folder
from tests.compare import rows
from tests.conftest import scale_dir


def test_employees_and_targets_round_trip_through_csv(spark, scratch):
    base = scale_dir("odd")
    emp = read_employees(spark, table_path(base, "employees"))
    tgt = spark.read.schema(schemas.TARGETS).parquet(table_path(base, "monthly_targets"))
    write_csv(emp, f"{scratch}/employees")
    write_csv(tgt, f"{scratch}/monthly_targets")
    emp_back = read_employees_csv(spark, f"{scratch}/employees")
    tgt_back, rejects = read_targets_csv(spark, f"{scratch}/monthly_targets")
    assert rejects.count() == 0
    assert rows(emp_back.toPandas(), emp.columns) == rows(emp.toPandas(), emp.columns)
    want_tgt = tgt.withColumn("target", F.when(F.isnan("target"), None).otherwise(F.col("target")))
    assert rows(tgt_back.toPandas(), tgt.columns) == rows(want_tgt.toPandas(), tgt.columns)
    empties = emp.filter(F.col("region") == "").count()
    assert emp_back.filter(F.col("region") == "").count() == empties
    assert emp_back.filter(F.col("region").isNull()).count() == emp.filter(F.col("region").isNull()).count()


def test_unreadable_amounts_are_kept_aside(spark, scratch):
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    # made-up sales feed with one unreadable amount
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("sale_id,emp_id,month,sales,submitted_at,source_file\n")
        f.write("1,E1,Jan,100.5,2026-02-01T10:00:00.000001,in/a.csv\n")
        f.write("2,E2,Feb,12O.00,2026-03-01T10:00:00.000000,in/b.csv\n")
        for i, amount in enumerate(["12d", "4120F", "1f", "0x1p3", "1_000", "--5", "."], 3):
            f.write(f"{i},E2,Feb,{amount},,in/b.csv\n")
        for i, amount in enumerate([" 7 ", "-1.5e3", ".5", "+2.", "Infinity", "-Infinity", "NaN"], 20):
            f.write(f"{i},E3,Mar,{amount},,in/c.csv\n")
    good, rejects = read_sales_csv(spark, folder)
    assert {r.sale_id: r.sales for r in good.collect()} == {
        1: 100.5, 20: 7.0, 21: -1500.0, 22: 0.5, 23: 2.0, 24: float("inf"), 25: float("-inf"), 26: None}
    bad = rejects.collect()
    assert len(bad) == 8 and {r.source_file for r in bad} == {"in/b.csv"}
    assert {"12O.00", "12d", "4120F"} < {json.loads(r.raw_record)["sales"] for r in bad}


def test_incentives_table_ids_are_unique_and_rewrite_replaces(spark, scratch):
    base = scale_dir("odd")
    t = load_tables(spark, base)
    ledger = jobs.payout_ledger(spark, base)
    path = f"{scratch}/incentives"
    write_incentives_table(ledger, path)
    stored = write_incentives_table(ledger, path)
    n = ledger.count()
    assert stored.count() == n
    assert stored.filter(F.col("incentive_id").isNull()).count() == 0
    assert stored.select("incentive_id").distinct().count() == n
    cols = ["emp_id", "month", "sales", "target", "bonus_pct", "payout"]
    assert rows(stored.toPandas(), cols) == rows(ledger.toPandas(), cols)
    assert t.sales.count() > 0


def test_a_second_run_replaces_the_first(spark, scratch):
    """The same input has one place per job, also once its figures have changed."""
    for name in ("employees", "monthly_sales", "monthly_targets"):
        spark.read.parquet(table_path(scale_dir("sf0.001"), name)).write.parquet(table_path(scratch, name))
    first = jobs.run_payout_cycle(spark, scratch).first()
    table = jobs.write_incentives_table(spark, scratch)
    jobs.csv_round_trip(spark, scratch)
    n = table.count()
    less = spark.read.parquet(table_path(scale_dir("sf0.001"), "monthly_sales")).where("month = 'Jan'")
    less.write.mode("overwrite").parquet(table_path(scratch, "monthly_sales"))
    second = jobs.run_payout_cycle(spark, scratch).first()
    assert second.grand_total_payout < first.grand_total_payout
    folder = job_folder(spark, "cycle", scratch)
    reports = {name: read_report(spark, f"{folder}/{name}") for name in ("validation", "incentives", "reconciliation", "anomalies")}
    assert reports["incentives"]["kpis"].first().grand_total_payout == second.grand_total_payout
    assert reports["validation"]["summary"].first().total_invalid_entries == second.total_invalid_entries
    assert {r.month for r in read_table(spark, f"{folder}/ledger").select("month").distinct().collect()} == {"Jan"}
    assert jobs.csv_round_trip(spark, scratch).count() == less.count()
    csv, _ = newest_version(spark, job_folder(spark, "csv", scratch))
    assert load_tables_csv(spark, csv)[0].sales.count() == less.count()
    jobs.write_incentives_table(spark, scratch)
    assert read_incentives_table(spark, job_folder(spark, "incentives_table", scratch)).count() < n == table.count()


def test_a_table_that_stops_halfway_leaves_the_old_one(spark, scratch):
    replace_table(spark.range(3), f"{scratch}/t")
    with pytest.raises(Exception, match="stopped for the test"):
        replace_table(spark.range(50).select(F.when(F.col("id") < 40, F.col("id")).otherwise(
            F.raise_error(F.lit("stopped for the test"))).alias("id")), f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t").count() == 3
    replace_table(spark.range(4), f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t").count() == 4


def test_report_round_trip_keeps_nulls_and_text(spark, scratch):
    # made-up report rows
    df = spark.createDataFrame([("E1", " Zoë ", None, 1.5), ("E2", "名前", 2.0, None)],
                               "emp_id string, name string, a double, b double")
    write_report({"rows": df, "total": lambda s: s["rows"].agg(F.count("*").alias("n"))}, f"{scratch}/r",
                 bounded={"total"})
    back = read_report(spark, f"{scratch}/r")
    assert sorted(back["rows"].collect()) == sorted(df.collect())
    assert back["total"].first().n == 2
    text = "".join(open(os.path.join(dp, f)).read() for dp, _, fs in os.walk(f"{scratch}/r/versions")
                   for f in fs if f.endswith(".json"))
    assert '"a":null' in text


def test_a_report_that_stops_halfway_leaves_the_old_one(spark, scratch):
    old, new = (spark.range(n).select(F.col("id").alias("n")) for n in (2, 3))
    write_report({"a": old, "b": old}, f"{scratch}/r")

    def stops(stored):
        raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        write_report({"a": new, "b": stops}, f"{scratch}/r")
    assert {name: df.count() for name, df in read_report(spark, f"{scratch}/r").items()} == {"a": 2, "b": 2}
    write_report({"a": new}, f"{scratch}/r")
    assert {name: df.count() for name, df in read_report(spark, f"{scratch}/r").items()} == {"a": 3}


def test_stored_sections_come_back_in_order(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        variances = [abs(r.total_variance) for r in jobs.reconcile_payouts(spark, scale_dir("sf0.001")).collect()]
        kinds = [r.anomaly_type for r in jobs.detect_anomalies(spark, scale_dir("sf0.001")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert variances == sorted(variances, reverse=True) and len(variances) > 1
    assert [k for k, _ in groupby(kinds)] == [k for k in ANOMALY_TYPE_LABELS if k in kinds]


def test_delivered_files_spell_missing_values_and_set_unreadable_amounts_aside(spark, scratch):
    # made-up delivery
    files = {"employees": 'emp_id,name,region,role\nE1,"NA", NA,\nE2,"Ann\nB",null,AE\n',
             "monthly_sales": "emp_id,month,sales\nE1,Jan,4120O\nE1,Jan,N/A\nE1,NA,5\n",
             "monthly_targets": "emp_id,month,target\nE1,Jan,1.5\n"}
    for name, text in files.items():
        os.makedirs(f"{scratch}/in/{name}")
        with open(f"{scratch}/in/{name}/part.csv", "w") as f:
            f.write(text)
    found = {tuple(r) for r in load_delivery(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert found == {
        ("employees", "E1", None, " NA", None, None, None, "loaded"), ("employees", "E2", "Ann\nB", None, "AE", None, None, "loaded"),
        ("monthly_sales", "E1", None, None, None, "Jan", None, "rejected"), ("monthly_sales", "E1", None, None, None, "Jan", None, "loaded"),
        ("monthly_sales", "E1", None, None, None, None, 5.0, "loaded"), ("monthly_targets", "E1", None, None, None, "Jan", 1.5, "loaded")}
    bad = spark.read.parquet(f"{scratch}/out/rejected").collect()
    assert len(bad) == 1 and "4120O" in bad[0].raw_record and bad[0].csv_file.endswith("part.csv")
    assert dict(map(tuple, spark.read.parquet(f"{scratch}/out/rejected_counts").collect())) == {"monthly_sales": 1, "monthly_targets": 0}


def test_unreadable_targets_are_returned(spark, scratch):
    base = scale_dir("sf0.001")
    write_csv(read_employees(spark, table_path(base, "employees")), f"{scratch}/employees")
    write_csv(spark.read.parquet(table_path(base, "monthly_sales")).select(*schemas.SALES.names), f"{scratch}/monthly_sales")
    # made-up target with a letter in the amount
    write_csv(spark.createDataFrame([("E1", "Jan", "12O.00"), ("E1", "Feb", "1.0")], "emp_id string, month string, target string"),
              f"{scratch}/monthly_targets")
    t, rejects = load_tables_csv(spark, scratch)
    assert [tuple(r) for r in t.targets.collect()] == [("E1", "Feb", 1.0)]
    assert [(r.dataset, "12O.00" in r.raw_record) for r in rejects.collect()] == [("monthly_targets", True)]


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 5000)
    ranked = with_position(df.repartition(5), [F.col("k").desc()])
    got = [(r.k, r.position) for r in ranked.collect()]
    assert sorted(p for _, p in got) == list(range(1, 5001))
    assert all(k == 5000 - p for k, p in got)


def test_validation_report_sections_agree_with_the_queries(spark, scratch):
    base = scale_dir("odd")
    t = load_tables(spark, base)
    cycle.validate_inputs(t, scratch)
    report = read_report(spark, f"{scratch}/validation")
    for section, job in (("summary", jobs.validation_summary), ("missing_values", jobs.null_profile),
                         ("duplicates", jobs.duplicate_counts), ("negative_sales", jobs.negative_sales),
                         ("invalid_months_sales", jobs.invalid_months), ("duplicate_samples", jobs.duplicate_sample)):
        want = job(spark, base)
        got = report[section]
        assert rows(got.toPandas(), want.columns) == rows(want.toPandas(), want.columns), section


def test_csv_files_have_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    csv.write_csv(spark.range(25).selectExpr("CAST(id AS STRING) AS emp_id").coalesce(1), f"{scratch}/rows")
    stored = spark.read.option("header", "true").csv(f"{scratch}/rows")
    assert len(stored.inputFiles()) == 3 and stored.count() == 25
