-- Sales with -5000 planted where sale_id % 1000 = 11 (DuckDB).
SELECT sale_id, emp_id, month, CASE WHEN sale_id % 1000 = 11 THEN -5000.0::DOUBLE ELSE sales END AS sales,
       submitted_at, source_file FROM monthly_sales
