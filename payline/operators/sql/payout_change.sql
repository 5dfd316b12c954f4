-- Previous surviving payout per employee and relative change (DuckDB).
-- include: paid_facts
-- include: anomaly_parts
SELECT emp_id, name, region, role, month, sales, target, payout, prev_payout, mom_change FROM changed
