-- First-loaded row per employee and month (DuckDB).
SELECT sale_id, emp_id, month, sales, submitted_at, source_file FROM monthly_sales
QUALIFY row_number() OVER (PARTITION BY emp_id, month ORDER BY sale_id) = 1
