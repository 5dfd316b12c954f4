-- Employees ranked by annual payout (DuckDB).
-- include: paid_facts
-- include: emp_summary
SELECT emp_id, name, region, role, total_payout,
       row_number() OVER (ORDER BY total_payout DESC, emp_id, name, region, role)::BIGINT AS position
FROM by_emp
