-- Sales and target rows credited to an id missing from the master (DuckDB).
SELECT 'monthly_sales' AS dataset, sale_id, emp_id, month FROM monthly_sales s
WHERE emp_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_id = s.emp_id)
UNION ALL SELECT 'monthly_targets', NULL::BIGINT, emp_id, month FROM monthly_targets t
WHERE emp_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_id = t.emp_id)
