-- Raw negative sales with both key parts (DuckDB).
SELECT sale_id, emp_id, month, sales FROM monthly_sales
WHERE sales < 0 AND emp_id IS NOT NULL AND month IS NOT NULL
