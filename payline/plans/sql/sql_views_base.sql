-- The two SQL report views (DuckDB): CTEs inc_view and rec_view.
WITH sales_in AS (
  SELECT sale_id, emp_id, month, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales FROM monthly_sales
), targets_in AS (
  SELECT emp_id, month, CASE WHEN isnan(target) THEN NULL ELSE target END AS target FROM monthly_targets
), joined AS (
  SELECT s.emp_id, e.name, e.region, e.role, s.month, s.sales, t.target,
         s.sales * CASE WHEN s.sales > t.target THEN 0.10::DOUBLE ELSE 0.05::DOUBLE END AS actual_raw,
         t.target * 0.05::DOUBLE AS expected_raw
  FROM sales_in s
  JOIN targets_in t ON s.emp_id = t.emp_id AND s.month = t.month
  JOIN employees e ON s.emp_id = e.emp_id
  WHERE s.sales IS NOT NULL AND s.sales >= 0
), inc_view AS (
  SELECT emp_id, name, region, role, month, sales, target,
         CASE WHEN sales > target THEN 10.0::DOUBLE ELSE 5.0::DOUBLE END AS bonus_pct,
         sign(actual_raw) * floor(abs(actual_raw) * 100 + 0.5) / 100 + 0.0 AS payout
  FROM joined
), rec_view AS (
  SELECT emp_id, name, region, role, month, sales AS actual_sales, target AS target_sales,
         sign(actual_raw) * floor(abs(actual_raw) * 100 + 0.5) / 100 + 0.0 AS actual_payout,
         sign(expected_raw) * floor(abs(expected_raw) * 100 + 0.5) / 100 + 0.0 AS expected_payout,
         sign(actual_raw - expected_raw) * floor(abs(actual_raw - expected_raw) * 100 + 0.5) / 100 + 0.0 AS variance
  FROM joined
)
