-- Next year's monthly targets (DuckDB): the sum of targets is worked out at every
-- factor where an employee meets a limit.
WITH kept AS (
  SELECT emp_id, month, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales FROM sales_history
  WHERE year = 2026 AND emp_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY emp_id, month ORDER BY sale_id) = 1
), average AS (
  SELECT emp_id, avg(sales) AS average_sales FROM kept
  WHERE sales >= 0 AND month IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec')
  GROUP BY emp_id HAVING avg(sales) > 0
), staff AS (
  SELECT a.emp_id, a.average_sales, min(lower) AS lower, max(upper) AS upper
  FROM average a JOIN employees e ON a.emp_id = e.emp_id
  JOIN (VALUES ('SDR', 20000.0::DOUBLE, 35000.0::DOUBLE), ('AE', 40000.0, 70000.0), ('Manager', 80000.0, 120000.0)) b(role, lower, upper) ON e.role = b.role
  GROUP BY a.emp_id, a.average_sales
), goal AS (
  SELECT 1.05 * sum(average_sales) AS goal FROM staff
), bends AS (
  SELECT DISTINCT lower / average_sales AS f FROM staff UNION SELECT DISTINCT upper / average_sales FROM staff
), totals AS (
  SELECT f, sum(greatest(lower, least(upper, f * average_sales))) AS total FROM bends, staff GROUP BY f
), around AS (
  SELECT max(f) FILTER (total <= goal) AS low, min(f) FILTER (total > goal) AS high FROM totals, goal
), line AS (
  SELECT sum(average_sales) FILTER (lower / average_sales <= low AND upper / average_sales >= high) AS slope,
         coalesce(sum(CASE WHEN lower / average_sales > low THEN lower WHEN upper / average_sales < high THEN upper END), 0) AS rest
  FROM staff, around
)
SELECT emp_id, average_sales,
       CASE WHEN low IS NULL THEN lower WHEN high IS NULL THEN upper
            ELSE greatest(lower, least(upper, average_sales * coalesce((goal - rest) / slope, low))) END AS proposed_target
FROM staff, goal, around, line
