-- Sales plus copies of sale_id % 500 = 1 under new ids above every original (DuckDB).
SELECT * FROM monthly_sales
UNION ALL
SELECT sale_id - (SELECT min(sale_id) FROM monthly_sales) + (SELECT max(sale_id) FROM monthly_sales) + 1,
       emp_id, month, sales, submitted_at, source_file
FROM monthly_sales WHERE sale_id % 500 = 1
