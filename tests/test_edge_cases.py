"""Edge cases of the business rules on small hand-made tables.

All names, ids and amounts here are made up for the tests.
"""

import math

from pyspark.sql import functions as F

from payline.operators import anomalies as anom
from payline.operators import incentives as inc
from payline.operators import quality as qa
from payline.operators import reconciliation as rec
from payline.operators.cleaning import clean_sales
from payline.operators.joins import join_strict, join_targets, join_targets_to_grouped
from payline.plans import views
from payline.sources.tables import RawTables
from tests.tables import make_tables

AE = [("E1", "Ana", "North", "AE")]


def ledger(t):
    return inc.payout_ledger(t.sales, t.targets, t.employees)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_exactly_on_target_is_a_miss(spark):
    t = make_tables(spark, AE, [("E1", "Jan", 1000.0)], [("E1", "Jan", 1000.0)])
    r = one(ledger(t))
    assert (r.hit_target, r.bonus_pct, r.payout) == (False, 5.0, 50.0)


def test_just_over_target_pays_the_high_rate_on_all_sales(spark):
    t = make_tables(spark, AE, [("E1", "Jan", 1001.0)], [("E1", "Jan", 1000.0)])
    r = one(ledger(t))
    assert (r.hit_target, r.bonus_pct, r.payout) == (True, 10.0, 100.1)


def test_zero_variance_is_underpaid_but_counted_exact(spark):
    t = make_tables(spark, AE, [("E1", "Jan", 1000.0)], [("E1", "Jan", 1000.0)])
    by_emp = rec.reconciliation_by_employee(rec.reconciliation_detail(ledger(t)))
    assert one(by_emp).status == "UNDERPAID"
    s = one(rec.reconciliation_summary(by_emp))
    assert (s.exact_count, s.underpaid_count, s.overpaid_count) == (1, 0, 0)


def test_rounding_tie_goes_to_even_in_ledger_and_away_in_sql(spark):
    t = make_tables(spark, AE, [("E1", "Jan", 2.5)], [("E1", "Jan", 10.0)])
    assert one(ledger(t)).payout == 0.12
    assert one(views.incentive_view(t)).payout == 0.13


def test_annual_tier_against_true_mean(spark):
    t = make_tables(spark, AE, [("E1", "Jan", 300.0), ("E1", "Feb", 50.0)],
                    [("E1", "Jan", 100.0), ("E1", "Feb", 100.0)])
    assert one(inc.incentives_by_employee(ledger(t))).avg_bonus_pct == 10.0
    assert one(views.employee_payout(t)).avg_bonus_pct == 7.5


def test_nan_amount_is_missing_and_never_paid(spark):
    t = make_tables(spark, AE, [("E1", "Jan", float("nan"))], [("E1", "Jan", 10.0)])
    assert ledger(t).count() == 0
    assert one(anom.missing_value_anomalies(t.sales, t.employees)).anomaly_type == "MISSING_VALUE"
    assert {(r.column_name, r.n_missing) for r in qa.null_profile(t).collect()} == {("sales", 1)}


def test_bad_first_submission_blocks_a_later_valid_one(spark):
    t = make_tables(spark, AE, [("E1", "Jan", None), ("E1", "Jan", 500.0)], [("E1", "Jan", 10.0)])
    assert ledger(t).count() == 0
    dups = {r.dataset: r.n_duplicates for r in qa.duplicate_counts(t).collect()}
    assert dups["monthly_sales"] == 0


def test_conflicting_resubmission_keeps_the_first_in_ledger_both_in_sql(spark):
    t = make_tables(spark, AE, [("E1", "Jan", 100.0), ("E1", "Jan", 200.0)], [("E1", "Jan", 1000.0)])
    assert [r.sales for r in clean_sales(t.sales).collect()] == [100.0]
    assert sorted(r.sales for r in views.incentive_view(t).collect()) == [100.0, 200.0]


def test_null_region_is_missing_and_invalid_and_leaves_region_groups(spark):
    t = make_tables(spark, [("E1", "Ana", None, "AE")], [("E1", "Jan", 100.0)], [("E1", "Jan", 50.0)])
    detail = ledger(t)
    assert inc.incentives_by_employee(detail).count() == 0
    assert inc.incentives_by_region(detail).count() == 0
    assert one(inc.incentives_by_role(detail)).role == "AE"
    assert qa.invalid_regions(t.employees).count() == 1
    assert one(qa.validation_summary(t)).total_invalid_entries == 1


def test_orphan_sale_counts_in_months_and_kpis_not_in_employees(spark):
    t = make_tables(spark, AE, [("E9", "Jan", 100.0)], [("E9", "Jan", 50.0)])
    detail = ledger(t)
    assert one(inc.incentives_by_month(detail)).monthly_payout == 10.0
    assert one(inc.incentive_kpis(detail, t.employees)).grand_total_payout == 10.0
    assert inc.incentives_by_employee(detail).count() == 0
    recon = rec.reconciliation_detail(detail)
    assert one(rec.reconciliation_by_month(recon)).total_actual == 10.0
    assert rec.reconciliation_by_employee(recon).count() == 0
    assert views.incentive_view(t).count() == 0


def test_null_month_pairs_in_ledger_not_in_strict_join(spark):
    t = make_tables(spark, AE, [("E1", None, 100.0)], [("E1", None, 50.0)])
    assert join_targets(clean_sales(t.sales), t.targets).count() == 1
    assert join_strict(t.sales, t.targets, t.employees).count() == 0


def test_repeated_target_pays_twice(spark):
    t = make_tables(spark, AE, [("E1", "Jan", 100.0)], [("E1", "Jan", 50.0), ("E1", "Jan", 50.0)])
    assert ledger(t).count() == 2


def test_null_target_pays_base_rate_with_null_variance(spark):
    t = make_tables(spark, AE, [("E1", "Jan", 1000.0)], [("E1", "Jan", None)])
    r = one(rec.reconciliation_detail(ledger(t)))
    assert (r.actual_payout, r.expected_payout, r.variance) == (50.0, None, None)


def test_zero_target_pays_high_rate_with_null_percent(spark):
    t = make_tables(spark, AE, [("E1", "Jan", 1000.0)], [("E1", "Jan", 0.0)])
    r = one(rec.reconciliation_detail(ledger(t)))
    assert (r.actual_payout, r.expected_payout, r.variance_pct) == (100.0, 0.0, None)
    assert one(rec.reconciliation_by_employee(rec.reconciliation_detail(ledger(t)))).variance_pct is None


def _spikes(t):
    return anom.mom_spikes(anom.payout_change(anom.scored_facts(ledger(t))))


def test_spike_boundary_is_tested_after_rounding(spark):
    high = [("E1", "Jan", 1e9), ("E1", "Feb", 1e9)]
    below = make_tables(spark, AE, [("E1", "Jan", 20000.0), ("E1", "Feb", 50008.0)], high)
    above = make_tables(spark, AE, [("E1", "Jan", 20000.0), ("E1", "Feb", 50020.0)], high)
    assert _spikes(below).count() == 0
    r = one(_spikes(above))
    assert r.anomaly_detail == "Month-over-Month jump = +150.1%% (threshold +150%%)"


def test_zero_previous_payout_is_no_spike(spark):
    t = make_tables(spark, AE, [("E1", "Jan", 0.0), ("E1", "Feb", 10000.0)],
                    [("E1", "Jan", 1e9), ("E1", "Feb", 1e9)])
    changes = {r.month: r.mom_change for r in anom.payout_change(anom.scored_facts(ledger(t))).collect()}
    assert changes == {"Jan": None, "Feb": None}


def test_gap_compares_with_the_previous_surviving_month(spark):
    t = make_tables(spark, AE, [("E1", "Feb", 20000.0), ("E1", "Mar", -5000.0), ("E1", "Apr", 60000.0)],
                    [("E1", m, 1e9) for m in ("Feb", "Mar", "Apr")])
    rows = {r.month: r for r in anom.payout_change(anom.scored_facts(ledger(t))).collect()}
    assert rows["Apr"].prev_payout == 1000.0 and rows["Apr"].mom_change == 2.0


def test_constant_role_has_no_zscore(spark):
    emps = [("E1", "Ana", "North", "AE"), ("E2", "Bo", "South", "AE")]
    t = make_tables(spark, emps, [("E1", "Jan", 100.0), ("E2", "Jan", 100.0)],
                    [("E1", "Jan", 1e9), ("E2", "Jan", 1e9)])
    assert {r.zscore for r in anom.role_payout_zscore(anom.scored_facts(ledger(t))).collect()} == {None}


def test_population_sigma_flags_the_outlier(spark):
    emps = [(f"E{i}", f"N{i}", "North", "SDR") for i in range(8)]
    sales = [(f"E{i}", "Jan", 2000.0) for i in range(7)] + [("E7", "Jan", 18000.0)]
    t = make_tables(spark, emps, sales, [(f"E{i}", "Jan", 1e9) for i in range(8)])
    z = {r.emp_id: r.zscore for r in anom.role_payout_zscore(anom.scored_facts(ledger(t))).collect()}
    assert math.isclose(z["E7"], 2.646)
    out = one(anom.payout_outliers(anom.role_payout_zscore(anom.scored_facts(ledger(t)))))
    assert out.anomaly_detail == "Z-score = 2.65 (threshold ±2.5)" and out.severity == "HIGH"


def test_negative_sale_message(spark):
    t = make_tables(spark, AE, [("E1", "Jan", -12345.0), ("E1", "Feb", -5000.0)], [])
    details = sorted(r.anomaly_detail for r in anom.negative_sale_anomalies(t.sales, t.employees).collect())
    assert details == ["Invalid sales = $-12,345", "Invalid sales = $-5,000"]


def test_clean_input_is_clean(spark):
    t = make_tables(spark, AE, [("E1", "Jan", 100.0)], [("E1", "Jan", 50.0)])
    s = one(qa.validation_summary(t))
    assert (s.total_missing_values, s.total_duplicate_rows, s.total_invalid_entries, s.overall_status) == \
        (0, 0, 0, "CLEAN")
    assert qa.null_profile(t).count() == 0 and qa.duplicate_sample(t).count() == 0


def test_keep_first_is_idempotent_and_unique(spark):
    t = make_tables(spark, AE, [("E1", "Jan", 5.0), ("E1", "Jan", 6.0), (None, None, 7.0), (None, None, 8.0)],
                    [])
    once = clean_sales(t.sales)
    twice = clean_sales(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 2


def test_generic_audits_with_a_group_holding_a_third_of_rows(spark):
    # made-up table: 100 identical copies, 190 distinct rows and 5 repeated pairs
    data = [(i, "HOT", "Jan", 1.0) for i in range(0, 300, 3)]
    data += [(i, f"K{i}", "Feb", float(i)) for i in range(1, 300, 3)]
    data += [(i, f"K{i}", "Mar", None) for i in range(2, 300, 3)]
    data += [(1000 + j, f"K{3 * j + 1}", "Feb", float(3 * j + 1)) for j in range(5)]
    df = spark.createDataFrame(data, "pos long, emp_id string, month string, sales double").repartition(7)
    cols = ["emp_id", "month", "sales"]
    assert qa.repeated_rows(df, "t", cols).first().n_duplicates == 99 + 5
    first = [(r.seq, r.pos) for r in qa.first_repeated_rows(df, cols, "pos", 10).collect()]
    rows = sorted(data)
    repeated = [r for r in rows if sum(1 for o in rows if o[1:] == r[1:]) > 1]
    assert first == [(i + 1, r[0]) for i, r in enumerate(repeated[:10])]
    hot = {tuple(r)[:2]: r.n for r in qa.key_violations(df, ["emp_id", "month"]).collect()}
    assert hot[("HOT", "Jan")] == 100 and len(hot) == 6
    missing = {r.column_name: r.n_missing for r in qa.missing_cells(df, "t", cols).collect()}
    assert missing == {"sales": 100}


def test_rows_of_one_unknown_account_are_dealt_out(spark):
    sales = spark.range(4000).selectExpr("id AS sale_id", "'X1' AS emp_id", "'Jan' AS month")
    none = sales.limit(0)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = qa.foreign_key_violations(RawTables(employees=none.select("emp_id"), sales=sales, targets=none.select("emp_id", "month")))
        parts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(parts) == 4000 and max(parts) < 2000


def test_grouped_sales_without_id_or_month_find_their_targets(spark):
    sales = spark.createDataFrame([("E1", "Jan", 1.0), ("E1", None, 2.0), (None, "Jan", 3.0), (None, None, 4.0)],
                                  "emp_id string, month string, sales double")
    targets = spark.createDataFrame([("E1", "Jan", 10.0), ("E1", None, 20.0), (None, "Jan", 30.0), (None, None, 40.0), (None, None, 41.0)],
                                    "emp_id string, month string, target double")
    found = sorted((r.sales, r.target) for r in join_targets_to_grouped(sales, targets).collect())
    assert found == [(1.0, 10.0), (2.0, 20.0), (3.0, 30.0), (4.0, 40.0), (4.0, 41.0)]
