-- Commission statements (DuckDB): at the end of every cycle, all figures so far are
-- looked up and paid anew.
WITH figures AS (
  SELECT sale_id, emp_id, year, month, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales, strftime(submitted_at, '%Y-%m') AS cycle
  FROM sales_history WHERE emp_id IS NOT NULL AND submitted_at IS NOT NULL
), valid AS (
  SELECT * FROM figures WHERE sales >= 0
), targets_in AS (
  SELECT emp_id, year, month, CASE WHEN isnan(target) THEN NULL ELSE target END AS target FROM target_history
), standing AS (
  SELECT c.emp_id, c.cycle, v.year, v.month, arg_max(v.sales, v.sale_id) AS sales
  FROM (SELECT DISTINCT emp_id, cycle FROM valid) c JOIN valid v ON v.emp_id = c.emp_id AND v.cycle <= c.cycle
  GROUP BY c.emp_id, c.cycle, v.year, v.month
), paid AS (
  SELECT s.emp_id, s.cycle,
         CASE WHEN t.emp_id IS NULL THEN 0 ELSE
           round_even(s.sales * (CASE WHEN coalesce(s.sales > t.target, false) THEN 10.0::DOUBLE ELSE 5.0::DOUBLE END) / 100 * 100, 0) / 100 END AS payout
  FROM standing s LEFT JOIN targets_in t ON s.emp_id = t.emp_id AND s.year = t.year AND s.month IS NOT DISTINCT FROM t.month
), earned AS (
  SELECT emp_id, cycle, sum(payout::DECIMAL(30, 2)) AS total FROM paid GROUP BY emp_id, cycle
), most AS (
  SELECT *, max(total) OVER (PARTITION BY emp_id ORDER BY cycle) AS most FROM earned
)
SELECT emp_id, cycle,
       (total - coalesce(lag(total) OVER (PARTITION BY emp_id ORDER BY cycle), 0))::DOUBLE AS earned,
       (most - coalesce(lag(most) OVER (PARTITION BY emp_id ORDER BY cycle), 0))::DOUBLE AS paid,
       (total - most)::DOUBLE AS balance
FROM most
