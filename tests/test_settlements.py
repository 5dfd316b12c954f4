"""Commission plans, repeated payments, corrections and several years, by hand."""

from payline.operators import incentives, settlements
from tests.tables import make_tables

STAFF = [("E1", "a", "North", "AE"), ("E2", "b", "South", "AE"), ("E2", "b", "East", "AE")]


def test_plans_differ_by_rate_and_threshold(spark):
    t = make_tables(spark, STAFF[:1], [("E1", "Jan", 105.0), (None, "Jan", 300.0), ("E1", "Feb", 50.0)],
                    [("E1", "Jan", 100.0), (None, "Jan", 100.0), ("E1", "Feb", None)])
    plans = settlements.compare_commission_plans(incentives.paid_facts(t.sales, t.targets, t.employees))
    found = {(r.bonus_rate, r.target_pct): tuple(r)[2:] for r in plans.collect()}
    assert len(found) == 9
    assert found[10, 100] == (43.0, 0.0, 0, 0)
    assert found[12, 100] == (51.1, 8.1, 1, 0)
    assert found[10, 110] == (37.75, -5.25, 0, 1)


def test_plans_of_no_facts(spark):
    t = make_tables(spark, STAFF, [], [])
    plans = settlements.compare_commission_plans(incentives.paid_facts(t.sales, t.targets, t.employees)).collect()
    assert len(plans) == 9 and {tuple(r)[2:] for r in plans} == {(0.0, 0.0, 0, 0)}


def test_payments_repeat_with_targets_and_employee_records(spark):
    t = make_tables(spark, STAFF, [("E1", "Jan", 100.0), ("E1", "Jan", 100.0), ("E2", "Jan", 100.0), ("E9", None, 100.0), ("E1", "Feb", 1.0)],
                    [("E1", "Jan", 50.0), ("E2", "Jan", 50.0), ("E2", "Jan", 200.0), ("E9", None, 1.0), ("E9", None, 1.0), ("E1", "Feb", 1.0)])
    found = settlements.repeated_payments(t.sales, t.targets, t.employees).collect()
    assert sorted(tuple(r) for r in found) == [("E2", "Jan", 2, 2, 4, 30.0, 20.0), ("E9", None, 2, 0, 2, 20.0, 10.0)]


def test_corrections_are_settled_against_the_first_figure(spark):
    t = make_tables(spark, STAFF, [
        ("E1", "Jan", None), ("E1", "Jan", 100.0), ("E1", "Jan", -5.0),   # first one missing
        ("E1", "Feb", 100.0), ("E1", "Feb", 100.0),                       # sent twice
        ("E2", "Jan", 200.0), ("E2", "Jan", 80.0),                        # lowered below target
        ("E2", "Feb", 1.0), ("E2", "Feb", -1.0), ("E2", "Mar", 1.0), ("E2", "Mar", 500.0)],
        [("E1", "Jan", 50.0), ("E1", "Feb", 50.0), ("E2", "Jan", 100.0), ("E2", "Feb", 1.0)])
    found = settlements.settle_corrections(t.sales, t.targets).collect()
    assert sorted(tuple(r) for r in found) == [("E1", "Jan", None, 100.0, 0.0, 10.0, 10.0), ("E2", "Jan", 200.0, 80.0, 20.0, 4.0, -16.0)]


def test_years_stay_apart_and_gaps_are_not_bridged(spark):
    sales = spark.createDataFrame([
        (1, "E1", 2023, "Jan", 100.0), (2, "E1", 2024, "Jan", 200.0), (3, "E1", 2024, "Jan", 999.0), (4, "E1", 2026, "Jan", 10.0)],
        "sale_id long, emp_id string, year long, month string, sales double")
    targets = spark.createDataFrame([("E1", 2023, "Jan", 50.0), ("E1", 2024, "Jan", 500.0), ("E1", 2026, "Jan", float("nan"))],
                                    "emp_id string, year long, month string, target double")
    staff = spark.createDataFrame(STAFF, "emp_id string, name string, region string, role string")
    found = settlements.multi_year_payouts(settlements.multi_year_ledger(sales, targets, staff)).collect()
    assert sorted(tuple(r)[4:] for r in found) == [
        (2023, 100.0, 50.0, 10.0, 1, 10.0, None), (2024, 200.0, 500.0, 10.0, 0, 5.0, 10.0), (2026, 10.0, 0.0, 0.5, 0, 10.0, None)]
