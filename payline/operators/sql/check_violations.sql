-- Rows failing a declared value rule; NULL passes (DuckDB).
-- include: sales_in
SELECT 'employees' AS dataset, 'region' AS rule, NULL::BIGINT AS sale_id, emp_id, NULL::VARCHAR AS month
FROM employees WHERE region IS NOT NULL AND region NOT IN ('North', 'South', 'East', 'West')
UNION ALL SELECT 'employees', 'role', NULL, emp_id, NULL FROM employees
  WHERE role IS NOT NULL AND role NOT IN ('SDR', 'AE', 'Manager')
UNION ALL SELECT 'monthly_sales', 'sales_non_negative', sale_id, emp_id, month FROM sales_in WHERE sales < 0
UNION ALL SELECT 'monthly_targets', 'target_positive', NULL, emp_id, month FROM targets_in WHERE target <= 0
