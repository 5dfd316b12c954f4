-- Cost of each plan, and employees who would get more or less (DuckDB).
-- include: paid_facts
, plans AS (
  SELECT r AS bonus_rate, p AS target_pct, CASE p WHEN 90 THEN 0.9::DOUBLE WHEN 100 THEN 1.0::DOUBLE ELSE 1.1::DOUBLE END AS f
  FROM (VALUES (8), (10), (12)) a(r), (VALUES (90), (100), (110)) b(p)
), by_employee AS (
  SELECT bonus_rate, target_pct, emp_id,
         sum((round_even(sales * (CASE WHEN coalesce(sales > target * f, false) THEN bonus_rate::DOUBLE ELSE 5.0::DOUBLE END)
              / 100 * 100, 0) / 100)::DECIMAL(30, 2)) AS paid
  FROM facts, plans GROUP BY ALL
)
SELECT p.bonus_rate::BIGINT AS bonus_rate, p.target_pct::BIGINT AS target_pct, sum(p.paid)::DOUBLE AS total_payout,
       (sum(p.paid) - sum(c.paid))::DOUBLE AS change,
       count(p.emp_id) FILTER (p.paid > c.paid) AS employees_gaining,
       count(p.emp_id) FILTER (p.paid < c.paid) AS employees_losing
FROM by_employee p JOIN by_employee c ON p.emp_id IS NOT DISTINCT FROM c.emp_id AND c.bonus_rate = 10 AND c.target_pct = 100
GROUP BY p.bonus_rate, p.target_pct
