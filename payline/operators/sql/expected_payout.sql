-- Expected payout per fact, 5% of target (DuckDB).
-- include: paid_facts
SELECT emp_id, name, region, role, month, sales, target, expected_payout FROM facts
