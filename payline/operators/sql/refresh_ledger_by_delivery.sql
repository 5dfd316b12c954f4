-- The ledger with and without each inbound file (DuckDB): for every file, the
-- employee-months that it decides are paid from its rows and from all others.
-- include: sales_in
, decided AS (
  SELECT source_file AS file, emp_id, month FROM sales_in QUALIFY row_number() OVER (PARTITION BY emp_id, month ORDER BY sale_id) = 1
), figures AS (
  SELECT d.file, s.source_file = d.file AS own, s.emp_id, s.month, s.sales
  FROM decided d JOIN sales_in s ON d.emp_id IS NOT DISTINCT FROM s.emp_id AND d.month IS NOT DISTINCT FROM s.month
  QUALIFY row_number() OVER (PARTITION BY s.emp_id, s.month, s.source_file = d.file ORDER BY s.sale_id) = 1
), paid AS (
  SELECT f.file, f.own,
         round_even(f.sales * (CASE WHEN coalesce(f.sales > t.target, false) THEN 10.0::DOUBLE ELSE 5.0::DOUBLE END) / 100 * 100, 0) / 100 AS payout
  FROM figures f
  JOIN targets_in t ON f.emp_id IS NOT DISTINCT FROM t.emp_id AND f.month IS NOT DISTINCT FROM t.month
  LEFT JOIN employees e ON f.emp_id = e.emp_id
  WHERE f.sales >= 0
), counts AS (
  SELECT file, count(*) FILTER (own) AS decided, count(*) FILTER (NOT own) AS replaced FROM figures GROUP BY file
), sums AS (
  SELECT file, sum(payout::DECIMAL(30, 2)) FILTER (own) AS a, sum(payout::DECIMAL(30, 2)) FILTER (NOT own) AS b FROM paid GROUP BY file
)
SELECT f.source_file, coalesce(decided, 0)::BIGINT AS decided, coalesce(replaced, 0)::BIGINT AS replaced, coalesce(a, 0)::DOUBLE AS payout_with,
       coalesce(b, 0)::DOUBLE AS payout_without, (coalesce(a, 0) - coalesce(b, 0))::DOUBLE AS change
FROM (SELECT DISTINCT source_file FROM monthly_sales) f
LEFT JOIN counts c ON f.source_file = c.file LEFT JOIN sums s ON f.source_file = s.file
