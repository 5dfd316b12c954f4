-- Employee rows with a missing or unknown role (DuckDB).
SELECT emp_id, name, region, role FROM employees
WHERE role IS NULL OR role NOT IN ('SDR', 'AE', 'Manager')
