-- Raw inputs with NaN amounts as NULL (DuckDB).
WITH sales_in AS (
  SELECT sale_id, emp_id, month, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales,
         submitted_at, source_file
  FROM monthly_sales
), targets_in AS (
  SELECT emp_id, month, CASE WHEN isnan(target) THEN NULL ELSE target END AS target FROM monthly_targets
)
