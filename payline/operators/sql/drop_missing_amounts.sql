-- Raw sales rows with an amount (DuckDB).
-- include: sales_in
SELECT sale_id, emp_id, month, sales, submitted_at, source_file FROM sales_in WHERE sales IS NOT NULL
