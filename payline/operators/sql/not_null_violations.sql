-- Required values that are missing, one row per row and column (DuckDB).
-- include: sales_in
SELECT 'employees' AS dataset, NULL::BIGINT AS sale_id, emp_id, NULL::VARCHAR AS month, 'name' AS column_name FROM employees WHERE name IS NULL
UNION ALL SELECT 'employees', NULL, emp_id, NULL, 'region' FROM employees WHERE region IS NULL
UNION ALL SELECT 'employees', NULL, emp_id, NULL, 'role' FROM employees WHERE role IS NULL
UNION ALL SELECT 'monthly_sales', sale_id, emp_id, month, 'emp_id' FROM sales_in WHERE emp_id IS NULL
UNION ALL SELECT 'monthly_sales', sale_id, emp_id, month, 'month' FROM sales_in WHERE month IS NULL
UNION ALL SELECT 'monthly_targets', NULL, emp_id, month, 'emp_id' FROM targets_in WHERE emp_id IS NULL
UNION ALL SELECT 'monthly_targets', NULL, emp_id, month, 'month' FROM targets_in WHERE month IS NULL
UNION ALL SELECT 'monthly_targets', NULL, emp_id, month, 'target' FROM targets_in WHERE target IS NULL
