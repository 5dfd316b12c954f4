-- The payout ledger (DuckDB): one row per paid fact.
-- include: paid_facts
SELECT emp_id, name, region, role, month, sales, target, bonus_pct, payout, hit_target
FROM facts
