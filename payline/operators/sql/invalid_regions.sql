-- Employee rows with a missing or unknown region (DuckDB).
SELECT emp_id, name, region, role FROM employees
WHERE region IS NULL OR region NOT IN ('North', 'South', 'East', 'West')
