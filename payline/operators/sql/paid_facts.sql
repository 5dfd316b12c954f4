-- Paid facts of the payout ledger, in DuckDB SQL over the raw tables
-- employees, monthly_sales and monthly_targets. Ends with the CTE "facts".
WITH sales_in AS (
  SELECT sale_id, emp_id, month,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales,
         submitted_at, source_file
  FROM monthly_sales
), targets_in AS (
  SELECT emp_id, month, CASE WHEN isnan(target) THEN NULL ELSE target END AS target
  FROM monthly_targets
), kept AS (
  SELECT * FROM sales_in
  QUALIFY row_number() OVER (PARTITION BY emp_id, month ORDER BY sale_id) = 1
), clean AS (
  SELECT * FROM kept WHERE sales IS NOT NULL AND sales >= 0
), paired AS (
  SELECT c.sale_id, c.emp_id, c.month, c.sales, t.target
  FROM clean c JOIN targets_in t
    ON c.emp_id IS NOT DISTINCT FROM t.emp_id AND c.month IS NOT DISTINCT FROM t.month
), enriched AS (
  SELECT p.*, e.name, e.region, e.role
  FROM paired p LEFT JOIN employees e ON p.emp_id IS NOT DISTINCT FROM e.emp_id
), facts AS (
  SELECT *,
         coalesce(sales > target, false) AS hit_target,
         CASE WHEN coalesce(sales > target, false) THEN 10.0::DOUBLE ELSE 5.0::DOUBLE END AS bonus_pct,
         round_even(sales * (CASE WHEN coalesce(sales > target, false) THEN 10.0::DOUBLE ELSE 5.0::DOUBLE END) / 100 * 100, 0) / 100 + 0.0 AS payout,
         round_even((CASE WHEN coalesce(sales > target, false) THEN sales * 0.10::DOUBLE ELSE sales * 0.05::DOUBLE END) * 100, 0) / 100 + 0.0 AS actual_payout,
         round_even(target * 0.05::DOUBLE * 100, 0) / 100 + 0.0 AS expected_payout
  FROM enriched
)
