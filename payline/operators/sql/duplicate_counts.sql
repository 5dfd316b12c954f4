-- Fully repeated rows per table (DuckDB).
-- include: sales_in
SELECT 'employees' AS dataset,
       ((SELECT count(*) FROM employees) - (SELECT count(*) FROM (SELECT DISTINCT emp_id, name, region, role FROM employees)))::BIGINT AS n_duplicates
UNION ALL SELECT 'monthly_sales',
       ((SELECT count(*) FROM sales_in) - (SELECT count(*) FROM (SELECT DISTINCT emp_id, month, sales FROM sales_in)))::BIGINT
UNION ALL SELECT 'monthly_targets',
       ((SELECT count(*) FROM targets_in) - (SELECT count(*) FROM (SELECT DISTINCT emp_id, month, target FROM targets_in)))::BIGINT
