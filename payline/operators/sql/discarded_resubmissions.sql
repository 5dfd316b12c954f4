-- Later submissions dropped by keep-first, beside the kept row (DuckDB).
-- include: sales_in
, kept AS (
  SELECT emp_id, month, sale_id AS kept_sale_id, sales AS kept_sales FROM sales_in
  QUALIFY row_number() OVER (PARTITION BY emp_id, month ORDER BY sale_id) = 1
)
SELECT s.sale_id, s.emp_id, s.month, s.sales, k.kept_sale_id, k.kept_sales,
       s.sales IS DISTINCT FROM k.kept_sales AS amount_changed
FROM sales_in s JOIN kept k ON s.emp_id IS NOT DISTINCT FROM k.emp_id AND s.month IS NOT DISTINCT FROM k.month
WHERE s.sale_id <> k.kept_sale_id
