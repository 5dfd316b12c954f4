-- Employees ranked by absolute payout variance (DuckDB).
-- include: paid_facts
-- include: recon_facts
SELECT emp_id, name, region, role, total_variance,
       row_number() OVER (ORDER BY abs(total_variance) DESC, emp_id, name, region, role)::BIGINT AS position
FROM recon_by_emp
