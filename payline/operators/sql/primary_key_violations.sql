-- Business keys occurring more than once (DuckDB).
SELECT 'employees' AS dataset, emp_id, NULL::VARCHAR AS month, count(*)::BIGINT AS n
FROM employees GROUP BY emp_id HAVING count(*) > 1
UNION ALL SELECT 'monthly_sales', emp_id, month, count(*)::BIGINT FROM monthly_sales GROUP BY emp_id, month HAVING count(*) > 1
UNION ALL SELECT 'monthly_targets', emp_id, month, count(*)::BIGINT FROM monthly_targets GROUP BY emp_id, month HAVING count(*) > 1
