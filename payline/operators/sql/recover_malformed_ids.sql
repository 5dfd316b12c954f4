-- What repairing malformed employee ids would change (DuckDB): every id is compared
-- with every employee, and both ledgers are paid in full.
WITH master AS (
  SELECT DISTINCT emp_id FROM employees
), bad AS (
  SELECT DISTINCT emp_id FROM monthly_sales
  WHERE emp_id IS NOT NULL AND NOT regexp_full_match(emp_id, 'E[0-9]{9}') AND emp_id NOT IN (SELECT emp_id FROM master)
), matches AS (
  SELECT b.emp_id, min(m.emp_id) AS match FROM bad b JOIN master m ON abs(length(b.emp_id) - length(m.emp_id)) <= 1
    AND levenshtein(b.emp_id, m.emp_id) = 1
  GROUP BY b.emp_id HAVING count(*) = 1
), rows_in AS (
  SELECT 'paid' AS which, sale_id, emp_id, month, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales FROM monthly_sales
  UNION ALL
  SELECT 'due', sale_id, coalesce(match, s.emp_id), month, CASE WHEN isnan(sales) THEN NULL ELSE sales END
  FROM monthly_sales s LEFT JOIN matches m ON s.emp_id = m.emp_id
), first_rows AS (
  SELECT * FROM rows_in QUALIFY row_number() OVER (PARTITION BY which, emp_id, month ORDER BY sale_id) = 1
), facts AS (
  SELECT which, f.emp_id, f.month,
         round_even(sales * (CASE WHEN coalesce(sales > CASE WHEN isnan(target) THEN NULL ELSE target END, false) THEN 10.0::DOUBLE ELSE 5.0::DOUBLE END) / 100 * 100, 0) / 100 AS payout
  FROM first_rows f
  JOIN monthly_targets t ON f.emp_id IS NOT DISTINCT FROM t.emp_id AND f.month IS NOT DISTINCT FROM t.month
  LEFT JOIN employees e ON f.emp_id = e.emp_id
  WHERE sales >= 0
), sums AS (
  SELECT emp_id, month, coalesce(sum(payout::DECIMAL(30, 2)) FILTER (which = 'paid'), 0) AS paid,
         coalesce(sum(payout::DECIMAL(30, 2)) FILTER (which = 'due'), 0) AS due
  FROM facts GROUP BY emp_id, month
)
SELECT emp_id, month, paid::DOUBLE AS paid, due::DOUBLE AS due, (due - paid)::DOUBLE AS adjustment FROM sums WHERE due <> paid
