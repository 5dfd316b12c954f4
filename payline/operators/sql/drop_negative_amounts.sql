-- Raw sales rows with an amount of zero or more (DuckDB).
-- include: sales_in
SELECT sale_id, emp_id, month, sales, submitted_at, source_file FROM sales_in WHERE sales >= 0
