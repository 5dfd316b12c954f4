-- Actual payout per fact, rate applied first (DuckDB).
-- include: paid_facts
SELECT emp_id, name, region, role, month, sales, target, actual_payout FROM facts
