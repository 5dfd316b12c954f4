-- Missing cells per table and business column (DuckDB).
-- include: sales_in
SELECT * FROM (
  SELECT 'employees' AS dataset, 'emp_id' AS column_name, count(*) FILTER (WHERE emp_id IS NULL) AS n_missing FROM employees
  UNION ALL SELECT 'employees', 'name', count(*) FILTER (WHERE name IS NULL) FROM employees
  UNION ALL SELECT 'employees', 'region', count(*) FILTER (WHERE region IS NULL) FROM employees
  UNION ALL SELECT 'employees', 'role', count(*) FILTER (WHERE role IS NULL) FROM employees
  UNION ALL SELECT 'monthly_sales', 'emp_id', count(*) FILTER (WHERE emp_id IS NULL) FROM sales_in
  UNION ALL SELECT 'monthly_sales', 'month', count(*) FILTER (WHERE month IS NULL) FROM sales_in
  UNION ALL SELECT 'monthly_sales', 'sales', count(*) FILTER (WHERE sales IS NULL) FROM sales_in
  UNION ALL SELECT 'monthly_targets', 'emp_id', count(*) FILTER (WHERE emp_id IS NULL) FROM targets_in
  UNION ALL SELECT 'monthly_targets', 'month', count(*) FILTER (WHERE month IS NULL) FROM targets_in
  UNION ALL SELECT 'monthly_targets', 'target', count(*) FILTER (WHERE target IS NULL) FROM targets_in
) WHERE n_missing > 0
