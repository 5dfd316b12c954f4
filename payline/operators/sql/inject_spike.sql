-- Sales with 245000 planted where sale_id % 1000 = 7 (DuckDB).
SELECT sale_id, emp_id, month, CASE WHEN sale_id % 1000 = 7 THEN 245000.0::DOUBLE ELSE sales END AS sales,
       submitted_at, source_file FROM monthly_sales
