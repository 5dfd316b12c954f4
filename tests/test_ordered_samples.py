"""Samples that depend on table order, against a plain pandas reading of the
parquet files in file order."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from payline.operators import quality
from payline.plans import jobs
from payline.sources.tables import load_tables, with_file_order
from tests.compare import rows
from tests.conftest import scale_dir

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _tables(base):
    emp = pq.read_table(f"{base}/employees.parquet").to_pandas()
    sales = pq.read_table(f"{base}/monthly_sales.parquet").to_pandas().sort_values("sale_id", kind="stable")
    tgt = pq.read_table(f"{base}/monthly_targets.parquet").to_pandas()
    return emp, sales, tgt


def _repeated(df, cols):
    key = df[cols].astype(object).where(df[cols].notna(), "\0null")
    return df[key.duplicated(keep=False)]


def _expected_duplicate_sample(base):
    emp, sales, tgt = _tables(base)
    out = []
    for name, df, cols, amount in (("employees", emp, ["emp_id", "name", "region", "role"], None),
                                   ("monthly_sales", sales, ["emp_id", "month", "sales"], "sales"),
                                   ("monthly_targets", tgt, ["emp_id", "month", "target"], "target")):
        first = _repeated(df, cols).head(10)
        for seq, r in enumerate(first.itertuples(index=False), start=1):
            d = r._asdict()
            emp_table = name == "employees"
            out.append({"dataset": name, "seq": seq, "emp_id": d["emp_id"],
                        "name": d["name"] if emp_table else None,
                        "region": d["region"] if emp_table else None,
                        "role": d["role"] if emp_table else None,
                        "month": None if emp_table else d["month"],
                        "amount": None if emp_table else d[amount]})
    return pd.DataFrame(out, columns=["dataset", "seq", "emp_id", "name", "region", "role", "month", "amount"])


def _expected_preview(base):
    emp, sales, _ = _tables(base)
    out = []
    neg = sales[(sales.sales < 0) & sales.emp_id.notna() & sales.month.notna()].head(5)
    out += [("negative_sales", i, r.emp_id, r.month, f"{r.sales:.2f}") for i, r in enumerate(neg.itertuples(), 1)]
    reg = emp[~emp.region.isin(["North", "South", "East", "West"])].head(5)
    out += [("invalid_regions", i, r.emp_id, None, r.region) for i, r in enumerate(reg.itertuples(), 1)]
    rol = emp[~emp.role.isin(["SDR", "AE", "Manager"])].head(5)
    out += [("invalid_roles", i, r.emp_id, None, r.role) for i, r in enumerate(rol.itertuples(), 1)]
    mon = sales[~sales.month.isin(MONTHS)].head(5)
    out += [("invalid_months_sales", i, r.emp_id, r.month, r.month) for i, r in enumerate(mon.itertuples(), 1)]
    return pd.DataFrame(out, columns=["rule", "n", "emp_id", "month", "value"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_duplicate_sample_follows_table_order(spark, folder):
    base = scale_dir(folder)
    got = jobs.duplicate_sample(spark, base)
    want = _expected_duplicate_sample(base)
    assert rows(got.toPandas(), got.columns) == rows(want, got.columns)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_invalid_preview_follows_table_order(spark, folder):
    base = scale_dir(folder)
    got = jobs.invalid_preview(spark, base)
    want = _expected_preview(base)
    assert rows(got.toPandas(), got.columns) == rows(want, got.columns)


def test_positions_follow_files_and_rows(spark, scratch):
    folder = f"{scratch}/with space%"
    spark.range(1000).repartitionByRange(6, "id").sortWithinPartitions("id").write.parquet(folder)
    placed = with_file_order(spark.read.parquet(folder))
    assert [r.id for r in placed.orderBy("row_pos").collect()] == list(range(1000))
    assert placed.select("row_pos").distinct().count() == 1000


def test_the_report_groups_each_table_once(spark):
    counts = quality.table_counts(load_tables(spark, scale_dir("odd")), samples=10)
    assert counts.where("n_rows is not null").count() == 3
    counts.collect()
    plan = counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 3 and "SortAggregate" not in plan

