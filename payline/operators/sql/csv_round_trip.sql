-- Raw sales as they read back from CSV: every value kept, NaN as NULL (DuckDB).
-- include: sales_in
SELECT sale_id, emp_id, month, sales, submitted_at, source_file FROM sales_in
