-- Exact per-role z-score of the actual payout (DuckDB).
-- include: paid_facts
-- include: anomaly_parts
SELECT emp_id, name, region, role, month, sales, target, payout, zscore FROM zscored
