-- Employee reconciliation with status (DuckDB).
-- include: paid_facts
-- include: recon_facts
SELECT emp_id, name, region, role, total_actual_payout, total_expected_payout, total_variance,
       variance_pct, status
FROM recon_by_emp
