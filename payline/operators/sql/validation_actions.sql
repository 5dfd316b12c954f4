-- Five-row validation audit (DuckDB).
-- include: sales_in
-- include: validation_counts
SELECT 'Missing Values' AS check_name, 'monthly_sales' AS dataset, total_missing_values AS n,
       'Rows excluded from incentive calculation' AS action FROM totals
UNION ALL SELECT 'Duplicate Rows', 'monthly_sales', total_duplicate_rows, 'Duplicates dropped (keep first occurrence)' FROM totals
UNION ALL SELECT 'Negative Sales', 'monthly_sales',
  (SELECT count(*) FROM sales_in WHERE sales < 0 AND emp_id IS NOT NULL AND month IS NOT NULL)::BIGINT,
  'Flagged as anomaly, excluded from payout'
UNION ALL SELECT 'Invalid Regions', 'employees',
  (SELECT count(*) FROM employees WHERE region IS NULL OR region NOT IN ('North', 'South', 'East', 'West'))::BIGINT,
  'Checked against: North/South/East/West'
UNION ALL SELECT 'Invalid Roles', 'employees',
  (SELECT count(*) FROM employees WHERE role IS NULL OR role NOT IN ('SDR', 'AE', 'Manager'))::BIGINT,
  'Checked against: SDR/AE/Manager'
