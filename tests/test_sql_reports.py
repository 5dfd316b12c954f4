"""The SQL reports against DuckDB statements of them."""

import pytest

from payline.plans import jobs, views
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import scale_dir

REPORTS = ["sql_incentive_view", "sql_reconciliation_view", "sql_employee_payout", "sql_region_payout",
           "sql_monthly_trend", "sql_top_performers", "sql_employee_reconciliation",
           "sql_monthly_reconciliation"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, name, folder):
    base = scale_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, base), duckdb_result(base, views.reference_sql(name)))
