"""Generators and injectors against DuckDB statements of the same draws, and
the laws they promise: partition independence and exact counts."""

import pytest
from pyspark.sql import functions as F

from payline.operators import reference_sql
from payline.operators import synthetic as syn
from payline.plans import jobs
from tests.compare import assert_same_rows, duckdb_result, rows
from tests.conftest import scale_dir

NAMES = ["generate_employees", "generate_targets", "generate_sales", "inject_spike", "inject_negative",
         "inject_duplicates", "inject_missing"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    base = scale_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, base), duckdb_result(base, reference_sql(name)))


def test_same_rows_whatever_the_partitioning(spark):
    a = syn.generate_sales(syn.generate_employees(spark, 500, seed=7, partitions=1), seed=7)
    b = syn.generate_sales(syn.generate_employees(spark, 500, seed=7, partitions=13), seed=7).repartition(5)
    assert rows(a.toPandas(), a.columns) == rows(b.toPandas(), b.columns)


def test_ids_are_padded_not_truncated(spark):
    ids = [r.emp_id for r in syn.generate_employees(spark, 1200).orderBy("emp_id").collect()]
    assert "E007" in ids and "E1200" in ids and len(set(ids)) == 1200


def test_targets_stay_in_band(spark):
    t = syn.generate_targets(syn.generate_employees(spark, 300))
    e = syn.generate_employees(spark, 300)
    j = t.join(e, "emp_id")
    bad = j.filter(((F.col("role") == "SDR") & ((F.col("target") < 20000) | (F.col("target") >= 35000)))
                   | ((F.col("role") == "AE") & ((F.col("target") < 40000) | (F.col("target") >= 70000)))
                   | ((F.col("role") == "Manager") & ((F.col("target") < 80000) | (F.col("target") >= 120000))))
    assert bad.count() == 0 and t.count() == 300 * 12


def test_inject_missing_blanks_exactly_n(spark):
    base = scale_dir("odd")
    before = jobs._raw_sales(spark, base)
    after = jobs.inject_missing(spark, base)
    present = F.col("sales").isNotNull() & ~F.isnan("sales")
    assert before.filter(present).count() - after.filter(present).count() == 3
    assert after.count() == before.count()
