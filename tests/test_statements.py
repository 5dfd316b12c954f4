"""Commission statements and next year's targets, by hand and by plain search."""

import datetime

import pytest

from payline.operators import planning, statements
from payline.plans import jobs
from tests.conftest import scale_dir

HISTORY = "sale_id long, emp_id string, year long, month string, sales double, submitted_at timestamp_ntz"


def test_overpayments_are_held_back_from_later_cycles(spark):
    def at(month):
        return datetime.datetime(2025, month, 5)

    sales = spark.createDataFrame([
        (1, "E1", 2025, "Jan", 1000.0, at(2)),
        (2, "E1", 2025, "Jan", 400.0, at(3)),                                  # corrected down
        (3, "E1", 2025, "Feb", 400.0, at(3)),
        (4, "E1", 2025, "Mar", 2000.0, at(4)), (5, "E1", 2025, "Mar", None, at(4)), (6, "E1", 2025, "Mar", -5.0, at(5)),
        (0, "E1", 2025, "Jan", 9000.0, at(5)),                                 # loaded first, dated late: outdated
        (7, "E2", 2025, None, 100.0, at(2)), (8, None, 2025, "Jan", 100.0, at(2)), (9, "E2", 2025, "Jan", 100.0, None)], HISTORY)
    targets = spark.createDataFrame([("E1", 2025, "Jan", 500.0), ("E1", 2025, "Feb", None), ("E1", 2025, "Mar", 100.0),
                                     ("E1", 2025, "Mar", 5000.0)], "emp_id string, year long, month string, target double")
    changes = statements.changes_by_cycle(sales, targets)
    found = {(r.emp_id, r.cycle): tuple(r)[2:] for r in statements.commission_statements(changes).collect()}
    assert found == {("E1", "2025-02"): (100.0, 100.0, 0.0), ("E1", "2025-03"): (-60.0, 0.0, -60.0),
                     ("E1", "2025-04"): (300.0, 240.0, 0.0), ("E1", "2025-05"): (0.0, 0.0, 0.0), ("E2", "2025-02"): (0.0, 0.0, 0.0)}
    moved = {(r.month, r.cycle): (float(r.old), float(r.new)) for r in changes.where("emp_id = 'E1' and old <> new").collect()}
    assert moved == {("Jan", "2025-02"): (0.0, 100.0), ("Jan", "2025-03"): (100.0, 20.0), ("Feb", "2025-03"): (0.0, 20.0),
                     ("Mar", "2025-04"): (0.0, 300.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_paid_and_the_last_balance_add_up_to_all_earned(spark, folder):
    rows = jobs.commission_statements(spark, scale_dir(folder)).orderBy("emp_id", "cycle").collect()
    totals = {}
    for r in rows:
        earned, paid, _ = totals.get(r.emp_id, (0, 0, 0))
        totals[r.emp_id] = (earned + r.earned, paid + r.paid, r.balance)
        assert r.paid >= 0 >= r.balance
    assert totals and all(abs(earned - paid - balance) < 0.01 for earned, paid, balance in totals.values())


def plain_targets(staff, goal):
    """Targets by halving the range of the factor until it no longer changes."""
    def targets(f):
        return [min(high, max(low, f * sales)) for sales, low, high in staff]

    low, high = 0.0, 1e9
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(targets(middle)) <= goal else (low, middle)
    return targets(low)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_proposed_targets_reach_the_goal_within_the_bands(spark, folder):
    found = jobs.allocate_targets(spark, scale_dir(folder)).collect()
    roles = {}
    for r in spark.read.parquet(f"{scale_dir(folder)}/employees.parquet").collect():
        if r.role in planning.TARGET_BANDS:
            roles.setdefault(r.emp_id, []).append(planning.TARGET_BANDS[r.role])
    staff = [(r.average_sales, min(b[0] for b in roles[r.emp_id]), max(b[1] for b in roles[r.emp_id])) for r in found]
    goal = 1.05 * sum(s for s, _, _ in staff)
    assert found and sum(low for _, low, _ in staff) < goal < sum(high for _, _, high in staff)
    assert sum(r.proposed_target for r in found) == pytest.approx(goal, rel=1e-9)
    assert [r.proposed_target for r in found] == pytest.approx(plain_targets(staff, goal), rel=1e-6)


def test_goals_out_of_reach_and_no_sales(spark):
    employees = spark.createDataFrame([("E1", "SDR"), ("E1", "AE"), ("E2", "SDR"), ("E3", "sdr")], "emp_id string, role string")
    for sales, expected in ((1e6, {"E1": 70_000.0, "E2": 35_000.0}), (1.0, {"E1": 20_000.0, "E2": 20_000.0}), (None, {})):
        history = spark.createDataFrame([(i, e, 2026, "Jan", sales, None) for i, e in enumerate(("E1", "E2", "E3"))], HISTORY)
        assert {r.emp_id: r.proposed_target for r in planning.allocate_targets(history, employees, 2026).collect()} == expected
