"""Repaired ids, single deliveries and level shifts, by hand and by brute force."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from payline.operators import deliveries, id_repair, level_shifts
from payline.operators.incentives import payout_ledger
from payline.plans import jobs, ledger_refresh
from payline.sources.tables import RawTables, load_tables
from tests.tables import make_tables
from tests.conftest import scale_dir

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def test_malformed_ids_match_one_employee_or_none(spark):
    staff = [(i, "a", "North", "AE") for i in ("E000000012", "E000000013", "E000000100", "X1", "E000000012")]
    # Made-up ids: lower case, a blank too many, prefix lost, between two employees, far off, unknown but well-formed, known though odd.
    sales = [(i, "Jan", 100.0) for i in ("e000000012", "E000000100 ", "000000013", "E00000001", "?", "E999999999", "X1", "", None, "e000000012")]
    t = make_tables(spark, staff, sales, [("E000000012", "Jan", 50.0)])
    found = {r.emp_id: (r.n_sales, r.fits, r.match) for r in id_repair.malformed_ids(t.sales, t.employees).collect()}
    assert found == {"e000000012": (2, "one", "E000000012"), "E000000100 ": (1, "one", "E000000100"), "000000013": (1, "one", "E000000013"),
                     "E00000001": (1, "several", None), "?": (1, "none", None), "": (1, "none", None)}


def test_a_repaired_row_decides_only_if_loaded_first(spark):
    staff = [("E000000001", "a", "North", "AE"), ("E000000002", "b", "North", "AE")]
    t = make_tables(spark, staff, [("e000000001", "Jan", 100.0), ("E000000001", "Jan", 300.0), ("E000000002", "Jan", 100.0),
                                   ("e000000002", "Jan", 900.0), ("e000000002", "Feb", 10.0), ("E-000000002", None, 10.0)],
                    [(e, m, 50.0) for e in ("E000000001", "E000000002", "e000000002") for m in ("Jan", "Feb", None)])
    ids = id_repair.malformed_ids(t.sales, t.employees)
    found = id_repair.owed_after_repair(t.sales, t.targets, t.employees, ids).collect()
    assert {tuple(r) for r in found} == {
        ("E000000001", "Jan", 30.0, 10.0, -20.0), ("e000000002", "Jan", 90.0, 0.0, -90.0), ("e000000002", "Feb", 0.5, 0.0, -0.5),
        ("E000000002", "Feb", 0.0, 0.5, 0.5), ("E000000002", None, 0.0, 0.5, 0.5)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adding_and_withdrawing_a_file_equals_paying_all(spark, scratch, folder):
    t, path = load_tables(spark, scale_dir(folder)), f"{scratch}/ledger"
    files = sorted(r[0] for r in t.sales.select("source_file").distinct().collect())
    late, gone = files[-1], files[len(files) // 2]

    def without(*names):
        return RawTables(employees=t.employees, targets=t.targets, sales=t.sales.where(~F.col("source_file").isin(*names)))

    def assert_stored(present):
        stored, whole = ledger_refresh.current_ledger(spark, path), payout_ledger(present.sales, present.targets, present.employees)
        assert stored.columns == whole.columns
        assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()

    ledger_refresh.store_ledger(without(late), path)
    ledger_refresh.add_delivery(t, late, path)
    assert_stored(t)
    ledger_refresh.withdraw_delivery(t, gone, path)
    assert_stored(without(gone))
    ledger_refresh.withdraw_delivery(without(gone), late, path)
    ledger_refresh.add_delivery(without(late), gone, path)
    assert_stored(without(late))


def test_a_file_that_decides_nothing_has_zeros(spark):
    t = make_tables(spark, [("E1", "a", "North", "AE")], [("E1", "Jan", None), ("E1", "Jan", 100.0), ("E1", "Feb", 40.0)],
                    [("E1", "Jan", 50.0), ("E1", "Feb", 50.0)])
    files = F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit("a")), F.col("row_seq").cast("int"))
    found = deliveries.effect_of_each_file(t.sales.withColumn("source_file", files), t.targets, t.employees)
    assert {tuple(r) for r in found.collect()} == {("a", 2, 1, 2.0, 10.0, -8.0), ("b", 0, 0, 0.0, 0.0, 0.0)}


def all_divisions(figures, shortest):
    """The best division found by trying all of them."""
    n, best = len(figures), None
    price = 3 * math.log(n) * sum((a - b) ** 2 for a, b in zip(figures, figures[1:])) / (n - 1) / 2
    for k in range(n // shortest):
        for at in itertools.combinations(range(shortest, n - shortest + 1), k):
            runs = [figures[a:b] for a, b in zip((0, *at), (*at, n))]
            if min(map(len, runs)) >= shortest:
                total = sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs) + k * price
                if best is None or total < best[0] - 1e-6:
                    best = (total, at)
    return best[1]


def test_cuts_equal_the_best_of_all_divisions():
    rng, cut = random.Random(4), 0
    for _ in range(150):
        n, shortest = rng.randint(12, 20), rng.choice([3, 6])
        level = [rng.choice([100, 200, 500]) for _ in range(4)]
        figures = [level[i * 4 // n] + rng.choice([0, 3, 20]) for i in range(n)]
        expected = all_divisions(figures, shortest)
        assert level_shifts.cuts(figures, shortest) == expected
        assert level_shifts.cuts([x * 0.37 for x in figures], shortest) == expected
        cut += len(expected)
    assert cut > 50
    assert level_shifts.cuts([0.1] * 36) == () and level_shifts.cuts([0.1] * 6 + [0.3] * 6) in ((), (6,))


def test_level_shifts_use_the_first_valid_figures_in_calendar_order(spark):
    figures = [100.0, 101.0] * 6 + [500.0, 501.0] * 6
    rows = [(i, "E1", 2024 + i // 12, MONTHS[i % 12], x) for i, x in enumerate(figures)]
    rows += [(100, "E1", 2024, "Jan", 9e9), (101, "E1", 2024, "jan", 9e9), (102, "E2", 2024, "Jan", 1.0), (103, None, 2024, "Jan", 1.0)]
    random.Random(1).shuffle(rows)
    sales = spark.createDataFrame(rows, "sale_id long, emp_id string, year long, month string, sales double")
    assert [tuple(r) for r in level_shifts.sales_level_shifts(sales).collect()] == [("E1", 2025, "Jan", 100.5, 500.5)]
    assert level_shifts.sales_level_shifts(sales.limit(0)).count() == 0


def test_level_shifts_over_the_given_history(spark):
    found = jobs.sales_level_shifts(spark, scale_dir("sf0.001"))
    assert found.columns == ["emp_id", "year", "month", "level_before", "level_after"]
    assert found.count() == found.select("emp_id", "year", "month").distinct().count() > 0
