-- Annual summary per employee (DuckDB), after paid_facts: CTE by_emp.
, emp_sums AS (
  SELECT emp_id, name, region, role,
         coalesce(sum(sales::DECIMAL(30,8)), 0) AS s,
         coalesce(sum(target::DECIMAL(30,8)), 0) AS t,
         coalesce(sum(payout::DECIMAL(30,8)), 0) AS p,
         count(*) FILTER (WHERE hit_target) AS m
  FROM facts
  WHERE emp_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL AND role IS NOT NULL
  GROUP BY emp_id, name, region, role
), by_emp AS (
  SELECT emp_id, name, region, role,
         round_even(s, 2)::DOUBLE AS total_sales,
         round_even(t, 2)::DOUBLE AS total_target,
         round_even(p, 2)::DOUBLE AS total_payout,
         m::BIGINT AS months_above,
         CASE WHEN s > t THEN 10.0::DOUBLE ELSE 5.0::DOUBLE END AS avg_bonus_pct
  FROM emp_sums
)
