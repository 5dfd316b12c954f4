-- Payout of the last valid figure less that of the first one (DuckDB).
-- include: sales_in
, first_figure AS (
  SELECT emp_id, month, sales FROM sales_in QUALIFY row_number() OVER (PARTITION BY emp_id, month ORDER BY sale_id) = 1
), final_figure AS (
  SELECT emp_id, month, sales FROM sales_in WHERE sales >= 0
  QUALIFY row_number() OVER (PARTITION BY emp_id, month ORDER BY sale_id DESC) = 1
), priced AS (
  SELECT a.emp_id, a.month, a.sales AS first_sales, b.sales AS final_sales,
         CASE WHEN a.sales >= 0 THEN round_even(a.sales * (CASE WHEN coalesce(a.sales > target, false) THEN 10.0::DOUBLE ELSE 5.0::DOUBLE END) / 100 * 100, 0) / 100
              ELSE 0 END AS paid,
         round_even(b.sales * (CASE WHEN coalesce(b.sales > target, false) THEN 10.0::DOUBLE ELSE 5.0::DOUBLE END) / 100 * 100, 0) / 100 AS due
  FROM first_figure a
  JOIN final_figure b ON a.emp_id IS NOT DISTINCT FROM b.emp_id AND a.month IS NOT DISTINCT FROM b.month
  JOIN targets_in t ON a.emp_id IS NOT DISTINCT FROM t.emp_id AND a.month IS NOT DISTINCT FROM t.month
)
SELECT emp_id, month, first_sales, final_sales, sum(paid::DECIMAL(30, 2))::DOUBLE AS paid, sum(due::DECIMAL(30, 2))::DOUBLE AS due,
       (sum(due::DECIMAL(30, 2)) - sum(paid::DECIMAL(30, 2)))::DOUBLE AS adjustment
FROM priced GROUP BY emp_id, month, first_sales, final_sales
HAVING sum(due::DECIMAL(30, 2)) <> sum(paid::DECIMAL(30, 2))
