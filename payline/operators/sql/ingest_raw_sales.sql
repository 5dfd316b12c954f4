-- Raw sales, NaN as NULL, with the load sequence as row_seq (DuckDB).
-- include: sales_in
SELECT sale_id, emp_id, month, sales, submitted_at, source_file, sale_id AS row_seq FROM sales_in
